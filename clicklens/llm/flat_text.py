"""Whole texts as flat byte arrays, so that words and n-grams are found and
hashed by numpy instead of one Python object per word.

Arrow already stores a text column as one run of UTF-8 bytes with offsets;
these helpers work on that form. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20
#: Text whose bytes are worked on at once: arrays over them take many times as much.
PART_BYTES = 1 << 20
#: Spare zero bytes after the text, so that eight bytes can be read anywhere.
PAD = 8

#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= _M1
    h ^= h >> np.uint64(29)
    h *= _M2
    h ^= h >> np.uint64(32)
    return h


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text,
    or a single longer row; memory then follows the limit, not the batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat_bytes(batch.column(column), copy=False)
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def flat_bytes(column: pa.Array, copy: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column: text ``i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``; ``PAD`` zero bytes follow the last."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    if places is None or not len(column):
        return np.zeros(PAD, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    if not copy:
        return np.zeros(0, np.uint8), offsets - first
    out = np.zeros(last - first + PAD, np.uint8)
    if last > first:
        out[:last - first] = np.frombuffer(data, np.uint8)[first:last]
    return out, offsets - first


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, per_text)`` of the runs of bytes that are not ASCII
    white space; words ``per_text[i]:per_text[i + 1]`` belong to text ``i``."""
    n = int(offsets[-1])
    word = ~IS_SPACE[data[:n]]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.ones(n, bool)
    before[1:] = ~word[:-1]
    starts = np.flatnonzero(word & (before | edge[:-1]))
    after = np.ones(n, bool)
    after[:-1] = ~word[1:]
    ends = np.flatnonzero(word & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, eight bytes a step."""
    eight = np.ndarray((len(data) - PAD + 1,), "<u8", data, strides=(1,))
    at, left, todo = starts, ends - starts, None
    out = mix(left.astype(np.uint64) + _M2)
    while len(at):
        piece = eight[at]
        short = left < 8
        piece[short] &= (np.uint64(1) << (8 * left[short]).astype(np.uint64)) - np.uint64(1)
        if todo is None:
            out = mix(out ^ piece)
        else:
            out[todo] = mix(out[todo] ^ piece)
        more = np.flatnonzero(left > 8)
        todo = more if todo is None else todo[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many runs, one after another: ``start .. start + length``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def map_texts(docs: DataFrame, text: str, new: str, compute: Callable[[pa.Array], list],
              keep_text: bool = True, limit: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with new columns computed from whole texts, a block of at most
    ``limit`` bytes at a time.

    ``new`` is the DDL of the added columns and ``compute`` returns one array
    for each. Columns of ``docs`` that have a new column's name are replaced.
    """
    added = StructType.fromDDL(new)
    kept = [f for f in docs.schema.fields if f.name not in added.names]
    out = [f for f in kept if keep_text or f.name != text]
    arrow = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, limit):
            columns = [pa.array(c, kind) for c, kind in zip(compute(block.column(text)), arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([*(block.column(f.name) for f in out), *columns],
                                             [*(f.name for f in out), *added.names])

    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, StructType([*out, *added.fields]))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1) -> Iterator[pa.Table]:
    """Tables of whole groups from a partition sorted by ``key``: at least
    ``rows`` rows each where there are as many, and never part of a group."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        keys = batch.column(key)
        if count < rows or keys[0] == keys[-1]:
            continue
        table = pa.Table.from_batches(held)
        tail = table.column(key).to_numpy()
        end = int(np.flatnonzero(tail != tail[-1])[-1]) + 1
        yield table.slice(0, end)
        held, count = table.slice(end).combine_chunks().to_batches(), len(table) - end
    if held:
        yield pa.Table.from_batches(held)


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Connected groups of ``n`` items as the first member of each item's
    group. ``near(i, rest)`` tells which of ``rest`` link with ``i``. Items
    that a group has reached are not compared again."""
    root = np.arange(n)
    rest = np.arange(n)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        front = [first]
        while front and len(rest):
            linked = near(front.pop(), rest)
            found = rest[linked]
            root[found] = first
            front.extend(found.tolist())
            rest = rest[~linked]
    return root
