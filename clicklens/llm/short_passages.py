"""Removal of shared passages of many short words.

Passages that are told by their bytes miss a run such as a list of numbers or
one syllable over and over: it has as many words as others but few bytes. Only
such runs are looked at here, so nearly all text is passed by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.flat_text import flat_bytes, mix, ragged, span_hashes, text_blocks, word_spans
from clicklens.llm.links import settled, stored


def short_runs(data: np.ndarray, offsets: np.ndarray, words: int, below: int) -> tuple[np.ndarray, ...]:
    """``(text, key, check, start, stop)`` of all runs of ``words`` words that
    span fewer than ``below`` bytes. Equal words give equal numbers ``key`` and
    ``check``, whatever white space parts them."""
    starts, ends, per_text = word_spans(data, offsets)
    first = ragged(per_text[:-1], np.maximum(np.diff(per_text) - words + 1, 0))
    first = first[ends[first + words - 1] - starts[first] < below]
    key = np.zeros(len(first), np.uint64)
    check = key + np.uint64(1)
    if len(first):
        hashes = span_hashes(data, starts, ends)
        for k in range(words):
            key, check = mix(key ^ hashes[first + k]), mix(check + hashes[first + k])
    text = np.searchsorted(per_text, first, "right") - 1
    return text, key.view(np.int64), check.view(np.int64), starts[first], ends[first + words - 1]


def _emit_runs(text: str, row: str, words: int, below: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            owner, key, check, _, _ = short_runs(*flat_bytes(block.column(text)), words, below)
            once = np.unique(np.column_stack([owner, key, check]), axis=0)
            yield pa.RecordBatch.from_arrays(
                [block.column(row).take(pa.array(once[:, 0])), pa.array(once[:, 1]), pa.array(once[:, 2])],
                ["owner", "key", "check"])
    return run


def _runs_to_remove(docs: DataFrame, row: str, text: str, words: int, below: int) -> DataFrame:
    """``(owner, keys)``: the runs of each row that an earlier row has too."""
    runs = stored(docs.select(row, text).mapInArrow(_emit_runs(text, row, words, below),
                                                    "owner long, key long, check long"), "short-runs")
    # Written first, so that a join can divide the rows of a very common run.
    shared = stored(runs.groupBy("key", "check").agg(F.min("owner").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "shared-short-runs")
    return (runs.join(shared, ["key", "check"]).where(F.col("owner") > F.col("first"))
            .groupBy("owner").agg(F.collect_set("key").alias("_keys")))


def remove_short_passages(docs: DataFrame, row: str, text: str = "text", words: int = 50,
                          below: int = 200) -> DataFrame:
    """``docs`` in whose texts every run of ``words`` words that spans fewer
    than ``below`` bytes stands in one row only: that with the lowest ``row``, a
    column of numbers that tell all rows apart. ``docs`` is read twice."""
    found = settled(docs.sparkSession, lambda: _runs_to_remove(docs, row, text, words, below), "short-passages")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            texts, keys = block.column(text), block.column("_keys")
            touched = np.flatnonzero(keys.is_valid().to_numpy(zero_copy_only=False))
            if len(touched):
                values = texts.to_pylist()
                for i in touched:
                    data, offsets = flat_bytes(texts.slice(i, 1))
                    _, key, _, start, stop = short_runs(data, offsets, words, below)
                    gone = np.isin(key, keys[i].values.to_numpy())
                    step = np.zeros(offsets[-1] + 1, np.int64)
                    np.add.at(step, start[gone], 1)
                    np.add.at(step, stop[gone], -1)
                    values[i] = data[:offsets[-1]][np.cumsum(step[:-1]) == 0].tobytes().decode()
                texts = pa.array(values, texts.type)
            yield pa.RecordBatch.from_arrays([texts if n == text else block.column(n) for n in names], names)

    return docs.join(found, F.col(row) == F.col("owner"), "left").drop("owner").mapInArrow(cut, docs.schema)
