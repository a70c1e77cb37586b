"""Removal of passages that occur more than once in a corpus.

The texts' suffixes are ordered by merging Burrows-Wheeler transforms: a round
takes the byte in front of every suffix and refines the interleaving of all
shards by it, stably, so nothing is sorted anew. Common prefix lengths follow
from the previous round's by range minima, and neighbours that share
``length`` bytes are repeated intervals.

Not all suffixes need a round. The lowest-hashed 32-byte gram inside a window
of ``length`` bytes depends on that window alone, so equal windows have equal
anchors at equal places. Only anchors that occur twice carry their
surroundings into a merge, which starts at their far end and walks back to the
first window that belongs to them.

An anchor with more surroundings than one merge takes is divided by window:
the windows that start nearer to it and those that start farther away share
more bytes among themselves than the anchor alone, and these bytes become the
new, finer keys. Halving ends at single windows, which are equal or apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.llm.flat_text import PAD, flat_bytes, mix, ragged, sorted_groups, text_blocks
from clicklens.llm.links import settled, stored

GRAM = 32
#: Surroundings merged at once; a key with more of them is divided.
MERGE_ROWS = 20_000
_LOW = np.uint64(0xFFFFFFFF)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(text, key, place, first, last)`` of every anchor: the places are
    relative to the text, ``first`` and ``last`` are the starts of the windows
    that have this anchor."""
    n, reach = int(offsets[-1]), length - GRAM + 1
    count = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = ragged(offsets[:-1], count)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    padded = np.concatenate([data[:n], np.zeros(GRAM + PAD, np.uint8)])
    eight = np.ndarray((n + GRAM + 1,), "<u8", padded, strides=(1,))
    gram = mix(eight[:n].copy())
    for k in range(8, GRAM, 8):
        gram = mix(gram ^ eight[k:n + k])
    lowest = (gram & ~_LOW) | np.arange(n, dtype=np.uint64)  # ties: the first of equal grams
    size = 1
    while size < reach:
        step = min(size, reach - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    at = (lowest[starts] & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(count)), count)
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(new[1:], len(starts)) - 1
    base = offsets[text[new]]
    return text[new], gram[at[new]].view(np.int64), at[new] - base, starts[new] - base, starts[last] - base


def merge_repeats(context: np.ndarray, valid_from: np.ndarray, valid_to: np.ndarray, length: int,
                  copies: np.ndarray, rank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of aligned surroundings occur in another row too.

    ``context`` has a row of bytes per anchor occurrence, all aligned at the
    anchor; windows that start in columns ``valid_from .. valid_to`` of a row
    hold text. A row stands for so many ``copies``. Returns two flags per row
    and window start: whether the window repeats, and whether it does so and
    its row has the lowest ``rank`` of all that hold it (never without ranks).
    """
    rows, width = context.shape
    flags, firsts = np.zeros((2, rows, width - length + 1), bool)
    order = np.arange(rows)
    common = np.zeros(rows + 1, np.int64)  # of each place with the one before; the last is a stop
    columns = np.ascontiguousarray(context.T)
    for column in range(width - 1, -1, -1):
        front = columns[column][order]
        turn = np.argsort(front, kind="stable")
        same = np.flatnonzero(front[turn[1:]] == front[turn[:-1]]) + 1
        grown = np.zeros(rows + 1, np.int64)
        if len(same):
            between = np.column_stack([turn[same - 1] + 1, turn[same] + 1]).ravel()
            grown[same] = 1 + np.minimum.reduceat(common, between)[::2]
        order, common = order[turn], grown
        if column < flags.shape[1]:
            long = common >= length
            repeats = (long[:-1] | long[1:]) | (copies[order] > 1)
            repeats &= (valid_from[order] <= column) & (column <= valid_to[order])
            flags[order[repeats], column] = True
            if rank is None:
                continue
            starts = np.flatnonzero(~long[:-1])
            lowest = np.repeat(np.minimum.reduceat(rank[order], starts), np.diff(np.append(starts, rows)))
            firsts[order[repeats & (rank[order] == lowest)], column] = True
    return flags, firsts


def _emit_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            text, key, place, _, _ = anchors(*flat_bytes(block.column("text")), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), block.column("text_id").take(pa.array(text)), pa.array(place)],
                ["key", "text_id", "place"])
    return run


def _surroundings(length: int):
    """Per repeated anchor: its key, where its windows start, and their text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            data, offsets = flat_bytes(block.column("text"))
            text, key, place, first, last = anchors(data, offsets, length)
            wanted = block.column("places")
            mine = np.repeat(np.arange(len(offsets) - 1), np.diff(wanted.offsets.to_numpy())) << 40
            use = np.isin((text << 40) | place, mine | wanted.flatten().to_numpy())
            text, key, place, first, last = (x[use] for x in (text, key, place, first, last))
            size = last + length - first
            cut = data[ragged(offsets[text] + first, size)]
            ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), block.column("text_id").take(pa.array(text)), pa.array(first, pa.int32()),
                 pa.array(place - first, pa.int32()),
                 pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(cut)])],
                ["key", "text_id", "first", "lead", "around"])
    return run


def _repeated_spans(length: int, keep_first: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = length - GRAM
        for table in sorted_groups(batches, "key", MERGE_ROWS):
            table = table.combine_chunks()
            lead, copies = table.column("lead").to_numpy(), table.column("copies").to_numpy()
            data, at = flat_bytes(table.column("around").chunk(0))
            size = np.diff(at)
            # 0xFF and 0xFE are no UTF-8 bytes, so what is missing never equals text.
            context = np.full((len(lead), before + length), 0xFF, np.uint8)
            context[:, :before] = 0xFE
            shift = before - lead
            context[np.repeat(np.arange(len(lead)), size), ragged(shift, size)] = data[:at[-1]]
            place = table.column("place").to_numpy()
            rank = None
            if keep_first:
                _, owner = np.unique(table.column("owner").to_numpy(), return_inverse=True)
                rank = np.empty(len(lead), np.int64)
                rank[np.lexsort((place, owner))] = np.arange(len(lead))
            shares = [table.column(c).chunk(0) for c in ("key", "context", "owner", "place")]
            for first, flags in enumerate(merge_repeats(context, shift, shift + size - length, length, copies, rank)):
                edge = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                row, begin = np.nonzero(edge == 1)
                end = np.nonzero(edge == -1)[1] - 1 + length
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row)) for c in shares), pa.array(begin - shift[row]), pa.array(end - shift[row]),
                     pa.array(np.full(len(row), first == 1))],
                    ["merged_key", "same", "owner", "place", "begin", "stop", "stays"])
    return run


def _divided(around: DataFrame, length: int) -> DataFrame:
    """Every surrounding as two: its windows that start ``low .. middle`` bytes
    in front of the anchor, and those up to ``high``. The new key is a hash of
    the bytes that all windows of a half have in common."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    least = F.col("lead") - F.octet_length("around") + length
    halves = F.explode(F.array(F.struct(F.col("low").alias("from"), middle.alias("to")),
                               F.struct((middle + 1).alias("from"), F.col("high").alias("to"))))
    near, far = F.greatest(least, F.col("half.from")), F.least("lead", F.col("half.to"))
    shared = F.substring("around", F.col("lead") - F.col("half.from") + 1,
                         length - F.col("half.to") + F.col("half.from"))
    return (around.withColumn("half", halves).where(near <= far)
            .select(F.xxhash64("key", "half.from", shared).alias("key"), "text_id",
                    (F.col("first") + F.col("lead") - far).alias("first"), far.alias("lead"),
                    F.col("half.from").alias("low"), F.col("half.to").alias("high"),
                    F.substring("around", F.col("lead") - far + 1, far - near + length).alias("around")))


def _with_context(around: DataFrame) -> DataFrame:
    """Surroundings with a digest that equal ones share."""
    return around.withColumn("context", F.substring(F.unhex(F.sha2(
        F.concat("around", F.col("lead").cast("string").cast("binary")), 256)), 1, 16))


def _spans(around: DataFrame, length: int, merge_rows: int, keep_first: bool) -> DataFrame:
    """``(text_id, start, stop, stays)`` of the repeated runs in all stored
    surroundings, and, where first copies are kept, of those among them."""
    anchor = (F.col("first") + F.col("lead")).cast("long")
    found = []
    while True:
        # Equal surroundings are merged once, however many texts hold them.
        distinct = around.groupBy("key", "context").agg(
            F.first("around").alias("around"), F.first("lead").alias("lead"), F.count("*").alias("copies"),
            F.min(F.struct("text_id", anchor.alias("place"))).alias("earliest"))
        distinct = distinct.select("*", F.col("earliest.text_id").alias("owner"), "earliest.place").drop("earliest")
        large = stored(around.groupBy("key", "context").agg(F.lit(1).alias("one")).groupBy("key")
                       .agg(F.count("*").alias("n")).where(F.col("n") > merge_rows).select("key"), "large-anchors")
        divide = not large.isEmpty()
        if divide:
            distinct = distinct.join(large, "key", "left_anti")
        merged = (distinct.repartition("key").sortWithinPartitions("key")
                  .mapInArrow(_repeated_spans(length, keep_first), "merged_key long, same binary, owner binary, place long, "
                                                            "begin long, stop long, stays boolean"))
        found.append(around.select("text_id", "key", "context", "first", anchor.alias("anchor"))
                     .join(merged, (F.col("context") == F.col("same")) & (F.col("key") == F.col("merged_key")))
                     .where(~F.col("stays") | (F.col("text_id") == F.col("owner")) & (F.col("anchor") == F.col("place")))
                     .select("text_id", (F.col("first") + F.col("begin")).alias("start"),
                             (F.col("first") + F.col("stop")).alias("stop"), "stays"))
        if not divide:
            return reduce(DataFrame.unionAll, found)
        around = stored(_with_context(_divided(around.join(large, "key", "left_semi"), length)), "surroundings")


def _covered(size: int, spans: list[dict]) -> np.ndarray:
    step = np.zeros(size + 1, np.int32)
    np.add.at(step, [s["start"] for s in spans], 1)
    np.add.at(step, [s["stop"] for s in spans], -1)
    return np.cumsum(step[:-1]) > 0


def remove_repeats(texts: pa.Array, spans: pa.Array, whole_characters: bool = False) -> list:
    """``(kept bytes, removed, runs)`` of each text without its spans, except
    for what a span that stays covers. If characters are to be whole, a span
    takes those that it splits with it."""
    data, offsets = flat_bytes(texts)
    kept, removed, runs = [], [], []
    for i, found in enumerate(spans.to_pylist()):
        own = data[offsets[i]:offsets[i + 1]]
        if found:
            gone = _covered(len(own), found)
            stays = _covered(len(own), [s for s in found if s["stays"]])
            if whole_characters:
                character = np.cumsum((own & 0xC0) != 0x80)
                gone, stays = ((np.bincount(character, c) > 0)[character] for c in (gone, stays))
            gone &= ~stays
            removed.append(int(gone.sum()))
            runs.append(int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1)))
            own = own[~gone]
        else:
            removed.append(0)
            runs.append(0)
        kept.append(own.tobytes())
    return [kept, removed, runs]


def _repeated_places(distinct: DataFrame, length: int) -> DataFrame:
    """``(text_id, places)``: where each text has anchors that occur twice."""
    places = stored(distinct.mapInArrow(_emit_anchors(length), "key long, text_id binary, place long"), "anchors")
    # Written first, so that a join can divide the rows of a very common anchor.
    twice = stored(places.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-anchors")
    return places.join(twice, "key", "left_semi").groupBy("text_id").agg(F.collect_list("place").alias("places"))


def _repeated_surroundings(docs: DataFrame, text_id: Column, length: int, text: str) -> DataFrame:
    """The surroundings of all anchors that occur twice in distinct texts."""
    filled = docs.select(text_id.alias("text_id"), F.col(text).alias("text")).where(F.length("text") > 0)
    distinct = stored(filled.groupBy("text_id").agg(F.first("text").alias("text")), "distinct-texts")
    found = settled(docs.sparkSession, lambda: _repeated_places(distinct, length), "repeated-places")
    around = (distinct.join(found, "text_id")
              .mapInArrow(_surroundings(length), "key long, text_id binary, first int, lead int, around binary")
              .withColumns({"low": F.lit(0), "high": F.lit(length - GRAM)}))
    return _with_context(around)


def _repeats(docs: DataFrame, text_id: Column, length: int, text: str, merge_rows: int, keep_first: bool) -> DataFrame:
    """The spans of all distinct texts. Each step's tables go before the next
    step needs room for its own."""
    around = settled(docs.sparkSession, lambda: _repeated_surroundings(docs, text_id, length, text), "surroundings")
    return _spans(around, length, merge_rows, keep_first)


def remove_repeated_passages(docs: DataFrame, length: int = 200, text: str = "text",
                             merge_rows: int = MERGE_ROWS, whole_characters: bool = False,
                             keep_first_by: str | None = None) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``
    and ``n_spans``.

    A byte goes if a run of ``length`` bytes that covers it also starts
    elsewhere, in the same text or another, overlapping or not; texts are
    judged as they came in. So of a passage that repeats no copy stays, and of
    two equal texts of that length neither. ``kept`` may begin or end within a
    character, unless ``whole_characters`` removes those that a cut splits. A null text counts as empty. Repeated rows count as copies.

    ``keep_first_by`` names a column of numbers that tell all rows apart; then
    one copy of every passage stays whole. Of equal texts it is in the row
    with the lowest number, and otherwise in the text with the lowest digest,
    at its first place there. A copy that overlaps the first copy of another
    passage loses only the rest.

    Columns already named like a new one are replaced. ``merge_rows`` bounds
    the surroundings of one key that a task merges; results do not depend on it.
    """
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    text_id = F.substring(F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)), 1, 16)
    copied = (docs.select(text_id.alias("text_id"), F.octet_length(text).cast("long").alias("size"),
                          (F.col(keep_first_by) if keep_first_by else F.lit(None)).cast("long").alias("row"))
              .where(F.col("size") >= length).groupBy("text_id", "size")
              .agg(F.count("*").alias("copies"), F.min("row").alias("first_row")).where("copies > 1"))

    found = settled(docs.sparkSession, lambda: _repeats(docs, text_id, length, text, merge_rows, keep_first_by is not None),
                    "repeated-spans")
    span = F.struct("start", "stop", "stays")
    spans = (found.select("text_id", span.alias("span"), F.lit(None).cast("long").alias("size"), F.lit(None).cast("long").alias("first_row"))
             .unionAll(copied.select("text_id", F.lit(None), "size", "first_row")).groupBy("text_id")
             .agg(F.collect_list("span").alias("_spans"), F.max("size").alias("_size"), F.max("first_row").alias("_first_row")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("_size").alias("stop"), F.lit(False).alias("stays")))
    is_first = F.col("_first_row") == F.col(keep_first_by) if keep_first_by else F.lit(False)

    rest = docs.drop(*new)
    schema = StructType([*rest.schema.fields, *StructType.fromDDL(
        "kept binary, n_bytes long, n_removed long, n_spans long").fields])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            kept, removed, runs = remove_repeats(block.column(text), block.column("_spans"), whole_characters)
            size = [len(k) + n for k, n in zip(kept, removed, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in schema.names[:-4]), pa.array(kept, pa.binary()), pa.array(size, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], schema.names)

    return (rest.withColumn("_text_id", text_id)
            .join(spans.withColumnRenamed("text_id", "_same"), F.col("_text_id") == F.col("_same"), "left")
            .withColumn("_spans", F.when(F.col("_size").isNull() | is_first, F.col("_spans")).otherwise(whole))
            .drop("_text_id", "_same", "_size", "_first_row").mapInArrow(keep, schema))
