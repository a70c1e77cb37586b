"""Aligning what two tokenizers make of the same text.

Both cut a text's bytes into tokens. Where tokens of both end together, the
text falls into groups that correspond as a whole; inside a group, tokens
whose bytes overlap are linked. To find both, the two sorted lists of token
ends are merged. The merge is cut into pieces of equal work before it starts:
a binary search along a diagonal finds how many ends of each list the first
``d`` steps take. The pieces then advance side by side.

Which tokens correspond in general shows in how often the corpus links them.
Texts are aligned in blocks, and a block asks for the counts of its distinct
pairs once, so frequent pairs don't travel with every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from clicklens.llm.flat_text import flat_bytes, ragged, text_blocks
from clicklens.llm.links import stored
from clicklens.llm.piece_codec import SPACE, PieceIds
from clicklens.llm.token_ids import TokenIds

#: Steps of one piece of the merge.
WORK = 128
#: Distinct pieces that each of the two tokenizers keeps in a worker.
KEEP_PIECES = 400_000
#: Bytes of text aligned together; a task's memory follows it.
BLOCK_BYTES = 1 << 20


def split_merge(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many items of ``a`` are among the first ``steps`` of the merged
    lists; of equal items, that of ``a`` comes first."""
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (todo := low < high).any():
        middle = (low + high)[todo] // 2
        taken = a[middle] <= b[steps[todo] - 1 - middle]
        low[todo] = np.where(taken, middle + 1, low[todo])
        high[todo] = np.where(taken, high[todo], middle)
    return low


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(left, right, a_group, b_group)`` for two rising lists of ends with
    the same last end: the overlapping pairs of tokens in order, and the
    number of each token's group.

    A step of the merge ends the stretch that the two current tokens share.
    Only where both end together, the second step ends an empty stretch; it
    closes the group instead.
    """
    total = len(a) + len(b)
    first = np.arange(0, total, WORK)
    i = split_merge(a, b, first)
    j = first - i
    far = np.iinfo(np.int64).max
    a_next, b_next = np.append(a, far), np.append(b, far)
    before = np.append(a, -1)  # a[i - 1]; at i = 0 the last place, which no end equals
    left, right = (np.zeros((WORK, len(first)), np.int64) for _ in range(2))
    from_a, closes = (np.zeros((WORK, len(first)), bool) for _ in range(2))
    for step in range(WORK):
        left[step], right[step] = i, j
        takes = a_next[i] <= b_next[j]
        from_a[step] = takes
        closes[step] = ~takes & (b_next[j] == before[i - 1])
        i = np.minimum(i + takes, len(a))
        j = np.minimum(j + ~takes, len(b))
    # Stitched: groups closed by earlier pieces count before a piece's own.
    left, right, from_a, closes = (x.T.ravel()[:total] for x in (left, right, from_a, closes))
    group = np.cumsum(closes) - closes
    return left[~closes], right[~closes], group[from_a], group[~from_a]


class ByteIds(TokenIds):
    """A byte-level tokenizer for whole columns, with its tokens' bytes.
    Special strings inside texts are plain text."""

    keep = KEEP_PIECES

    def __init__(self, definition: str):
        super().__init__(definition)
        self.tokenizer.encode_special_tokens = True
        # Byte-level vocabularies write a visible Latin-1 byte as itself and
        # the others, in order, as the characters from U+0100 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in visible]
        value = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
        vocabulary = self.tokenizer.get_vocab()
        names = [""] * (max(vocabulary.values()) + 1)
        for name, number in vocabulary.items():
            names[number] = name
        self.piece_size = np.array([len(n) for n in names])
        self.piece_start = np.cumsum(self.piece_size) - self.piece_size
        self.piece_bytes = np.array([value.get(c, 0x20) for n in names for c in n], np.uint8)


class ModelPieces(PieceIds):
    """A SentencePiece model's own segmentation for whole columns. Texts come
    with the leading space that the model puts in front of them."""

    keep = KEEP_PIECES

    def __init__(self, definition: bytes):
        self.model = SentencePieceProcessor(model_proto=definition)
        super().__init__(definition)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Nothing is put in front of an empty text: a lone space is a piece.
        found = [ids or [self.number[SPACE]] for ids in self.model.encode([t[1:] for t in texts], num_threads=1)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found])


def _faithful(codec: ByteIds | ModelPieces, ids: np.ndarray, at: np.ndarray, data: np.ndarray,
              offsets: np.ndarray) -> np.ndarray:
    """Which texts their tokens' bytes give back."""
    sizes = codec.piece_size[ids]
    joined = codec.piece_bytes[ragged(codec.piece_start[ids], sizes)]
    if len(joined) == offsets[-1] and (joined == data[:len(joined)]).all():
        return np.ones(len(at) - 1, bool)
    ends = np.concatenate([[0], np.cumsum(sizes)])[at]
    return np.array([np.array_equal(joined[ends[k]:ends[k + 1]], data[offsets[k]:offsets[k + 1]])
                     for k in range(len(at) - 1)], bool)


def _digits(ids: np.ndarray) -> np.ndarray:
    """The decimal digits of each id as a row of characters, zeros in front."""
    powers = 10 ** np.arange(9, -1, -1)
    rows = (ids[:, None].astype(np.int64) // powers % 10 + 0x30).astype(np.uint8)
    rows[(ids[:, None] < powers) & (powers > 1)] = 0
    return rows[:, rows.any(0)]


def group_texts(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                tokens: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2``; ``tokens``: its number of
    tokens of both kinds."""
    total = len(a) + len(b)
    a_at = np.arange(len(a)) + np.searchsorted(b_group, a_group)
    b_at = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
    ids = np.zeros(total, np.int64)
    ids[a_at], ids[b_at] = a, b
    after = np.full(total, ord(","), np.uint8)
    after[a_at[np.append(np.diff(a_group) > 0, True)[:len(a)]]] = ord("|")
    after[b_at[np.append(np.diff(b_group) > 0, True)[:len(b)]]] = ord(";")
    ends = np.cumsum(tokens)
    after[ends[tokens > 0] - 1] = 0
    distinct, place = np.unique(ids, return_inverse=True)
    rows = np.column_stack([_digits(distinct)[place], after]) if total else np.zeros((0, 1), np.uint8)
    written = rows != 0
    offsets = np.concatenate([[0], np.cumsum(written.sum(1))])[np.concatenate([[0], ends])]
    return pa.StringArray.from_buffers(len(tokens), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(rows[written]))


ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, block long, "
           "slots array<int>, times array<int>, pairs array<long>, pair_links array<long>")


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def align_block(texts: pa.Array, left: ByteIds, right: ModelPieces) -> list[pa.Array]:
    """The columns of ``ALIGNED`` but for the block's number."""
    data, offsets = flat_bytes(texts)
    (a, a_at), (b, b_at) = left.ids_of(texts), right.ids_of(texts)
    good = _faithful(left, a, a_at, data, offsets) & _faithful(right, b, b_at, data, offsets)
    n_a, n_b = np.diff(a_at), np.diff(b_at)
    a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
    n_a, n_b = n_a * good, n_b * good
    count = len(texts)
    if not len(a):
        none = np.zeros(0, np.int64)
        zero, empty = pa.array(np.zeros(count, np.int64)), _lists(none.astype(np.int32), np.zeros(count, np.int64))
        first = _lists(none, np.zeros(count, np.int64))
        return [zero, zero, zero, zero, pa.array([""] * count), empty, empty, first, first]
    i, j, a_group, b_group = overlaps(np.cumsum(left.piece_size[a]), np.cumsum(right.piece_size[b]))
    owner = np.repeat(np.arange(count), n_a)
    new_group = np.append(True, np.diff(a_group) > 0)
    pairs, slot, pair_links = np.unique(a[i].astype(np.int64) << 32 | b[j], return_inverse=True, return_counts=True)
    own, times = np.unique(owner[i] * len(pairs) + slot, return_counts=True)
    ends = np.searchsorted(own, np.arange(1, count + 1) * len(pairs))
    first = np.full(count, len(pairs))  # the block's pairs stand in its first row
    return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(owner[new_group], minlength=count)),
            pa.array(np.bincount(owner[i], minlength=count)), group_texts(a, b, a_group, b_group, n_a + n_b),
            _lists((own % len(pairs)).astype(np.int32), ends), _lists(times.astype(np.int32), ends),
            _lists(pairs, first), _lists(pair_links, first)]


def align_texts(docs: DataFrame, byte_definition: str, piece_definition: bytes, text: str = "text") -> DataFrame:
    """``docs`` with its texts replaced by their alignment.

    A text is encoded behind a space by the byte-level tokenizer of the first
    definition (the file's content) and by the SentencePiece model of the
    second, which adds that space itself. New columns: tokens of both (``n_a``,
    ``n_b``), groups, links, and the ``groups`` as text, such as
    ``a1,a2|b1;a3|b2,b3``; the others of ``ALIGNED`` serve ``link_counts``.
    Null and empty texts, and those that either tokenizer would not give back
    byte for byte, have no tokens. Rows stay one for one; columns named like
    new ones are replaced.
    """
    sc = docs.sparkSession.sparkContext
    files = sc.broadcast((byte_definition, piece_definition))  # two tokenizer files, whatever the data
    new = StructType.fromDDL(ALIGNED).fields
    spaced = F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise("")
    source = docs.drop(*[f.name for f in new]).withColumn("_spaced", spaced).drop(text)
    kept = source.drop("_spaced").schema.fields
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = ByteIds.shared(files.value[0]), ModelPieces.shared(files.value[1])
        first = TaskContext.get().partitionId() << 33
        for number, block in enumerate(text_blocks(batches, "_spaced", BLOCK_BYTES), first):
            columns = align_block(block.column("_spaced"), left, right)
            columns.insert(5, pa.array(np.full(len(block), number)))
            yield pa.RecordBatch.from_arrays(
                [*(block.column(f.name) for f in kept), *(c.cast(t) for c, t in zip(columns, types, strict=True))],
                [*(f.name for f in kept), *(f.name for f in new)])

    return source.mapInArrow(run, StructType([*kept, *new]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Aligned texts with ``n_best`` and ``count_sum``.

    A pair of ids counts as often as the whole corpus links it. ``count_sum``
    adds up the counts of a text's links; ``n_best`` is how many of them have
    the highest count that their second id reaches with any first id.
    """
    rows = stored(aligned, "aligned-texts")
    asked = (rows.where(F.size("pairs") > 0).select(F.col("block").alias("of"), F.arrays_zip("pairs", "pair_links").alias("p"))
             .select("of", F.inline("p").alias("pair", "links")))
    second = F.col("pair").bitwiseAND((1 << 32) - 1)
    counts = stored(asked.groupBy("pair").agg(F.sum("links").alias("n")), "pair-counts").withColumn("second", second)
    highest = counts.groupBy("second").agg(F.max("n").alias("most"))
    known = counts.join(highest, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    found = asked.join(known, "pair").select("of", "pair", "n", "best")
    kept = [f for f in rows.schema.fields if f.name not in ("block", "slots", "times", "pairs", "pair_links")]

    def look_up(block: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")  # the order that slots count in
        n, best = pairs["n"].to_numpy(), pairs["best"].to_numpy()
        slots, times = (block[c].combine_chunks() for c in ("slots", "times"))
        ends = np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy())]).astype(np.int64)
        slots, times = slots.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * values[slots])])[ends]) for values in (best, n)]
        return pa.table([*(block[f.name] for f in kept), *map(pa.array, sums)],
                        [*(f.name for f in kept), "n_best", "count_sum"])

    out = StructType([*kept, *StructType.fromDDL("n_best long, count_sum long").fields])
    return (rows.drop("pairs", "pair_links").groupBy("block").cogroup(found.groupBy("of")).applyInArrow(look_up, out))
