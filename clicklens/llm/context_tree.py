"""Scoring texts with a context-tree weighted language model.

Each byte is eight binary decisions, and each decision has a node for the last
0, 1, ... ``order`` bytes. A node estimates its bit from the corpus counts by
the Krichevsky-Trofimov rule; the weights that mix the depths follow from how
well each node coded the corpus against its deeper contexts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clicklens.llm.flat_text import LOWER, PART_BYTES, flat_bytes, sorted_groups, span_hashes, text_blocks, word_spans
from clicklens.llm.links import stored

ORDER = 5
#: Grams whose contexts are worked out together.
GROUP_GRAMS = 50_000
#: Text that looks up its distinct grams together: the more, the fewer repeat.
LOOKUP_BYTES = 32 << 20
#: At most this many frequent words go to every task; the others are joined.
FREQUENT_WORDS = 1 << 20


def byte_grams(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """``(grams, offsets)``: every byte of the lower-cased texts with the
    ``order`` bytes before it, packed with the byte itself lowest. A text has
    one more byte, 0, as its end, and zeros before its start."""
    data, offsets = flat_bytes(texts)
    size = np.diff(offsets) + 1
    at = np.concatenate([[0], np.cumsum(size)])
    own = np.zeros(at[-1], np.uint64)
    inside = np.ones(at[-1], bool)
    inside[at[1:] - 1] = False
    own[inside] = LOWER[data[:offsets[-1]]]
    grams = own.copy()
    since = np.arange(at[-1]) - np.repeat(at[:-1], size)
    for k in range(1, order + 1):
        before = np.zeros_like(own)
        before[k:] = own[:-k]
        before[since < k] = 0
        grams |= before << np.uint64(8 * k)
    return grams, at


def distinct_grams(block: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of all texts and how often each occurs, found part
    by part, so that memory follows the parts and not the block."""
    parts = [np.unique(byte_grams(part.column(text))[0], return_counts=True)
             for part in text_blocks([block], text, PART_BYTES)]
    grams, n = (np.concatenate(c) for c in zip(*parts, strict=True))
    del parts
    order = np.argsort(grams, kind="stable")
    grams, n = grams[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first].astype(np.int64), np.add.reduceat(n, first)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """For x >= 0.5: Stirling's series after eight steps up."""
    steps = np.zeros_like(x)
    for k in range(8):
        steps += np.log(x + k)
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) - steps


def code_length(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of such bits."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
            - math.log(math.pi))


def _summed(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    distinct, back = np.unique(key, return_inverse=True)
    return distinct, *(np.bincount(back, v, len(distinct)).astype(np.float64, copy=False) for v in values)


def _estimates(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """The nodes' chance of a one, their weight and weighted log probability."""
    own = code_length(zeros, ones)
    mixed = own if deeper is None else np.logaddexp(own, deeper) - math.log(2)
    weight = np.ones(len(own)) if deeper is None else np.exp(own - math.log(2) - mixed)
    return (ones + 0.5) / (zeros + ones + 1), weight, mixed


def _nodes(grams: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Each gram's node for one bit of its last byte, below the whole context,
    and whether that bit is a one."""
    byte = grams & 255
    return (grams >> 8 << 8) | (1 << bit) | (byte >> (8 - bit)), (byte >> (7 - bit)) & 1


def _cut(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The same nodes below the last ``depth`` bytes of their context."""
    return nodes & ((1 << 8 * (depth + 1)) - 1)


def _deep_chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every asked gram, what the contexts of two and more bytes say of its
    eight bits, NaN where the corpus lacks them; and the sums that the shorter
    contexts need, with ``top`` as their node."""
    for table in sorted_groups(batches, "last_two", GROUP_GRAMS):
        gram, n = table["gram"].to_numpy(), table["n"].to_numpy().astype(np.float64)
        asked, known = gram[table["asked"].to_numpy()], n > 0
        gram, n = gram[known], n[known]
        deep, tops = np.zeros((len(asked), 8)), []
        for bit in range(8):
            key, is_one = _nodes(gram, bit)
            key, zeros, ones = _summed(key, n * (1 - is_one), n * is_one)
            levels, deeper = [], None
            for depth in range(ORDER, 1, -1):
                if depth < ORDER:
                    key, zeros, ones, deeper = _summed(_cut(key, depth), zeros, ones, mixed)
                one, weight, mixed = _estimates(zeros, ones, deeper)
                levels.append((depth, key, one, weight))
            tops.append(_summed(_cut(key, 1), zeros, ones, mixed))
            wanted, _ = _nodes(asked, bit)
            chance, left, last = np.zeros(len(asked)), np.ones(len(asked)), np.full(len(asked), np.nan)
            for depth, key, one, weight in reversed(levels if len(gram) else []):
                want = _cut(wanted, depth)
                place = np.minimum(np.searchsorted(key, want), len(key) - 1)
                found = key[place] == want
                last = np.where(found, one[place], last)
                share = np.where(found, weight[place], 0.0)
                chance += left * share * last
                left *= 1 - share
            # A context that the corpus lacks has no say: the last known one stands for it.
            deep[:, bit] = chance + left * last
        top, zeros, ones, mixed = (np.concatenate(c) for c in zip(*tops, strict=True))
        for size, columns in ((len(asked), (asked, deep, np.full(len(asked), -1), *np.zeros((3, len(asked))))),
                              (len(top), (np.zeros(len(top), np.int64), np.zeros((len(top), 0)), top, zeros, ones, mixed))):
            lists = pa.ListArray.from_arrays(pa.array(np.arange(size + 1) * columns[1].shape[1], pa.int32()),
                                             pa.array(columns[1].ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), lists, *map(pa.array, columns[2:])],
                                             ["gram", "deep", "top", "zeros", "ones", "mixed"])


def gram_scores(learn_from: DataFrame, asked: DataFrame, text: str = "text") -> DataFrame:
    """``(gram, score)``: log10 probability of the last byte of every distinct
    asked ``gram`` after the others, under the model of all texts.

    Asked grams meet the corpus grams that end in the same context, so every
    context of the corpus counts and none has to fit in a table of fixed size.
    Null texts count as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            grams, n = distinct_grams(block, text)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    counted = learn_from.select(text).mapInArrow(count, "gram long, n long").withColumn("asked", F.lit(False))
    grams = (counted.unionAll(asked.select("gram", F.lit(0).cast("long"), F.lit(True)))
             .groupBy("gram").agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
             .withColumn("last_two", F.shiftright("gram", 8).bitwiseAND(0xFFFF)))
    chances = stored(grams.repartition("last_two").sortWithinPartitions("last_two").mapInArrow(
        _deep_chances, "gram long, deep array<double>, top long, zeros double, ones double, mixed double"), "gram-chances")

    # One and no byte of context: at most 65,536 nodes, whatever the corpus.
    tops = chances.where("top >= 0").groupBy("top").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "mixed"))).toArrow()
    last = _summed(*(tops[c].to_numpy() for c in ("top", "zeros", "ones", "mixed")))
    one, weight, mixed = _estimates(*last[1:])
    first = _summed(_cut(last[0], 0), *last[1:3], mixed)
    shallow = np.zeros((2, 2, 1 << 16))  # chance and weight; a weight of 0 stands for no node
    shallow[1][:, last[0]] = one, weight
    shallow[0][:, first[0]] = _estimates(*first[1:])[:2]
    shipped = learn_from.sparkSession.sparkContext.broadcast(shallow)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = batch.column("gram").to_numpy()
            deep = batch.column("deep").flatten().to_numpy().reshape(-1, 8)
            total = np.zeros(len(gram))
            for bit in range(8):
                node, is_one = _nodes(gram, bit)
                chance, left, final = np.zeros(len(gram)), np.ones(len(gram)), np.full(len(gram), 0.5)
                for depth in (0, 1):
                    one, weight = shipped.value[depth][:, _cut(node, depth)]
                    final = np.where(weight > 0, one, final)
                    chance += left * weight * final
                    left *= 1 - weight
                chance += left * np.where(np.isnan(deep[:, bit]), final, deep[:, bit])
                total += np.log10(np.where(is_one == 1, chance, 1 - chance))
            yield pa.RecordBatch.from_arrays([batch.column("gram"), pa.array(total)], ["gram", "score"])

    return chances.where("top < 0").select("gram", "deep").mapInArrow(finish, "gram long, score double")


def _known_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(texts)
    data[:] = LOWER[data]
    starts, ends, at = word_spans(data, offsets)
    return span_hashes(data, starts, ends).view(np.int64), at


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: hashed words of all texts with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            words, n = np.unique(_known_words(block.column(text))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learn_from: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte)`` of every row.

    ``score`` is the model's log10 probability of the whole lower-cased text
    and its end. ``base_score`` is that of its words under add-one word
    frequencies, for comparison; tokens are words without ASCII white space
    and one end per text. A null text counts as empty: only its end is scored.
    Repeated rows are scored each; ``key`` and ``text`` alone are read.
    """
    sc = docs.sparkSession.sparkContext
    source = (docs.select(F.col(key).alias("id"), F.col(text).alias("_text"))
              .withColumn("row", F.monotonically_increasing_id()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with the number of their block; its first row has its grams."""
        first = TaskContext.get().partitionId() << 33
        for number, block in enumerate(text_blocks(batches, "_text", LOOKUP_BYTES), first):
            grams, _ = distinct_grams(block, "_text")
            ends = np.full(len(block) + 1, len(grams), np.int32)
            ends[0] = 0
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(np.full(len(block), number)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(grams))], [*block.schema.names, "block", "grams"])

    rows = stored(source.mapInArrow(blocks, StructType([*source.schema.fields, *StructType.fromDDL(
        "block long, grams array<long>").fields])), "text-blocks")
    asked = rows.select("block", F.explode("grams").alias("gram"))
    looked_up = (asked.join(gram_scores(learn_from, asked, text), "gram")
                 .select(F.col("block").alias("for_block"), "gram", "score"))
    counts = stored(word_counts(learn_from, text), "word-counts")
    ends = learn_from.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = words + ends, distinct + (ends > 0)
    floor, held = 1, distinct
    for n, of in sorted(counts.groupBy("n").agg(F.count("*").alias("of")).where(F.col("of") > 0).collect()):
        if held <= FREQUENT_WORDS:
            break
        floor, held = n + 1, held - of
    common = counts.where(F.col("n") >= floor).toArrow().sort_by("word")
    frequent = sc.broadcast((common["word"].to_numpy(), common["n"].to_numpy()))

    out = StructType([*rows.select("id", "row").schema.fields, *StructType.fromDDL(
        "score double, n_bytes long, n_words long, found long, logs double, rare array<long>").fields])

    def score(block: pa.Table, scores: pa.Table) -> pa.Table:
        scores = scores.sort_by("gram")
        names, found = scores["gram"].to_numpy(), scores["score"].to_numpy()
        return pa.Table.from_batches([score_part(part, names, found)
                                      for part in text_blocks(block.to_batches(), "_text", PART_BYTES)])

    def score_part(part: pa.RecordBatch, known_grams: np.ndarray, gram_logs: np.ndarray) -> pa.RecordBatch:
        texts = part.column("_text")
        grams, at = byte_grams(texts)
        scores = np.add.reduceat(gram_logs[np.searchsorted(known_grams, grams.astype(np.int64))], at[:-1])
        word, of = _known_words(texts)
        names, n = frequent.value
        place = np.minimum(np.searchsorted(names, word), max(len(names) - 1, 0))
        known = names[place] == word if len(names) else np.zeros(len(word), bool)
        logs = np.zeros(len(word) + 1)
        logs[:-1][known] = np.log10(n[place[known]] + 1)
        sums = np.concatenate([[0], np.cumsum(logs)])[of]
        found = np.concatenate([[0], np.cumsum(known)])[of]
        columns = [scores, np.diff(at), np.diff(of), np.diff(found), np.diff(sums),
                   [word[a:b][~known[a:b]] for a, b in zip(of[:-1], of[1:], strict=True)]]
        return pa.RecordBatch.from_arrays(
            [part.column("id"), part.column("row"),
             *(pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, out.fields[2:], strict=True))], out.names)

    scored = stored(rows.select("id", "row", "_text", "block").groupBy("block").cogroup(looked_up.groupBy("for_block"))
                    .applyInArrow(score, out), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    tokens = F.col("n_words") + 1
    return (scored.join(rare, "row", "left").fillna(0, ["more", "more_logs"])
            .select(F.col("id").alias(key), tokens.alias("n_tokens"),
                    (F.col("found") + F.col("more") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("logs") + F.col("more_logs") + math.log10(ends + 1)
                     - tokens * math.log10(total + kinds + 1)).alias("base_score"), "score",
                    (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte")))
