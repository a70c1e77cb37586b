"""Packing tokenized documents into fixed-length training sequences.

Bounded-space online best-fit: pieces go into sequences as they arrive. At
most ``open_bins`` unfinished sequences are kept; a bitset keyed by free space
finds the fullest one that a piece fits into, and when one more is needed the
fullest closes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.flat_text import text_blocks
from clicklens.llm.token_ids import TokenIds

COLUMNS = ("piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


class BestFit:
    """Places lengths into bins of ``capacity`` with at most ``open_bins``
    open. ``place`` returns ``(bin number, offset)``; there are no gaps."""

    def __init__(self, capacity: int, open_bins: int = 1024):
        self.capacity, self.open_bins = capacity, open_bins
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_bits = self.n_open = self.n_bins = 0

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.n_open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} does not fit {self.capacity}")
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.n_bins
            self.n_bins += 1
        rest = free - length
        if rest:
            if self.n_open == self.open_bins:
                fullest = (self.free_bits & -self.free_bits).bit_length() - 1
                if rest <= fullest:
                    return number, self.capacity - free
                self._take(fullest)
            self.by_free[rest].append(number)
            self.free_bits |= 1 << rest
            self.n_open += 1
        return number, self.capacity - free


def cut_lengths(total: int, capacity: int) -> list[int]:
    """A document within the capacity stays whole; a longer one is cut into
    full pieces with the remainder, if any, in front."""
    full, rest = divmod(total, capacity)
    return [rest] * bool(rest) + [capacity] * full


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                   open_bins: int = 1024, text: str = "text") -> DataFrame:
    """One row per piece of each document: the columns of ``docs`` without the
    text, and ``piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone. Every input row is packed, repeated rows once each.
    Columns of ``docs`` named like one of the new ones are replaced. Each task
    packs its own documents as a stream, so nothing is shuffled and memory is
    one block of text plus the open sequences; a task that is run again gives
    the same sequences. ``sequence_id`` numbers are unique but have gaps.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)  # a tokenizer file: a few MB
    new = [c.split()[0] for c in COLUMNS.split(", ")]
    kept = [c for c in docs.columns if c not in (text, *new)]
    frame = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields[:-1]), COLUMNS])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = TokenIds.shared(shipped.value), BestFit(capacity, open_bins)
        first = TaskContext.get().partitionId() << 36
        for block in text_blocks(batches, "_text"):
            ids, offsets = encoder.ids_of(block.column("_text"))
            rows: list[int] = []
            out: list[tuple] = []
            for row, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4").tobytes()
                start = 0
                for piece, length in enumerate(cut_lengths(len(own) // 4, capacity)):
                    number, offset = bins.place(length)
                    rows.append(row)
                    out.append((piece, start, length, zlib.crc32(own[4 * start:4 * (start + length)]),
                                first + number, offset))
                    start += length
            columns = zip(*out, strict=True)
            kinds = [pa.int32(), *[pa.int64()] * 5]
            same = block.select(kept).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*same.columns, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], [*kept, *new])

    return frame.mapInArrow(pack, schema)
