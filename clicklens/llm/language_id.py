"""Language identification: averaged hashed subword embeddings with a linear
softmax, trained by stochastic gradient descent.

A text is the average of the embeddings of its byte n-grams. The classifier is
linear in that average, so for prediction each n-gram's embedding is folded
into one score per language, and a whole text costs one table lookup per
n-gram. Scores are calibrated on sample rows that training did not see; a text
whose most likely language has less than ``reject_below`` is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.flat_text import LOWER, PAD, PART_BYTES, flat_bytes, map_texts

SIZES = (2, 3, 4)
BUCKET_BITS = 16
UNKNOWN = "und"

#: Lower-case letters and all bytes above ASCII stay; the rest reads as space.
_LETTERS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint8)


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    scores: np.ndarray  # per n-gram bucket and language
    bias: np.ndarray
    sharpness: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        buckets, offsets = subwords(texts)
        total = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets))
        for k in range(len(self.languages)):
            if len(filled):
                total[filled, k] = np.add.reduceat(self.scores[buckets, k], offsets[filled], dtype=np.float64)
        mean = total / np.maximum(np.diff(offsets), 1)[:, None]
        return _softmax(self.sharpness * (mean + self.bias))


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=-1, keepdims=True))
    return z / z.sum(axis=-1, keepdims=True)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(buckets, offsets)``: hashed byte n-grams of each whole text."""
    data, offsets = flat_bytes(texts)
    n = int(offsets[-1])
    data[:n] = _LETTERS[data[:n]]
    eight = np.ndarray((len(data) - PAD + 1,), "<u8", data, strides=(1,))[:n]
    lengths = np.diff(offsets)
    out = np.zeros((n, len(SIZES)), np.int32)
    left = np.repeat(offsets[1:], lengths) - np.arange(n)
    for k, size in enumerate(SIZES):
        gram = (eight << np.uint64(64 - 8 * size)) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
        gram ^= gram >> np.uint64(32)
        out[:, k] = (gram * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - BUCKET_BITS)
        out[left < size, k] = -1
    whole = out.ravel()
    at = np.concatenate([[0], np.cumsum((out >= 0).sum(axis=1))])[offsets]
    return whole[whole >= 0], at


def train(rows: DataFrame, per_language: int = 600, dimensions: int = 16, epochs: int = 6, rate: float = 0.5,
          seed: int = 7, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on at most ``per_language`` labelled rows of each language, drawn
    by a hash of the key; a fifth of them only calibrate. Rows with a null
    label or text take no part. Without any rows the model knows no language.
    """
    order = Window.partitionBy("_lang").orderBy(F.xxhash64("_key", F.lit(seed)), "_key")
    sample = (rows.select(F.col(lang).alias("_lang"), F.col(key).cast("string").alias("_key"), F.col(text).alias("_text"))
              .where(F.col("_lang").isNotNull() & F.col("_text").isNotNull())
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language))

    def features(texts: pa.Array) -> list:
        buckets, offsets = subwords(texts)
        counted = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return [[c[0] for c in counted], [c[1] for c in counted]]

    got = map_texts(sample, "_text", "buckets array<int>, counts array<int>", features, keep_text=False,
                    limit=PART_BYTES).toArrow()
    got = got.sort_by([("_n", "ascending"), ("_lang", "ascending")]).combine_chunks()
    labels = got.column("_lang").to_pylist()
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0)
    learn, check = [], []
    for n, label, buckets, counts in zip(got.column("_n").to_pylist(), labels, got.column("buckets"),
                                         got.column("counts"), strict=True):
        seen = counts.values.to_numpy().astype(np.float32)
        # Split within each language, from its second row on, so that none is left without rows to learn from.
        (check if n % 5 == 2 else learn).append((buckets.values.to_numpy(), seen / max(seen.sum(), 1), languages.index(label)))
    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    weight = random.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps = max(1, epochs * len(learn))
    for step in range(epochs * len(learn)):
        if step % len(learn) == 0:
            turn = random.permutation(len(learn))
        buckets, share, label = learn[turn[step % len(learn)]]
        mean = share @ embed[buckets]
        error = _softmax(mean @ weight + bias)
        error[label] -= 1
        pace = rate * (1 - step / steps)
        back = weight @ error
        weight -= pace * np.outer(mean, error)
        bias -= 0.1 * pace * error
        # Each n-gram holds a small share of a text; scaled up so that rare ones learn too.
        embed[buckets] -= pace * np.outer(np.minimum(50 * share, 1), back)
    table = embed @ weight
    if not check:
        return LanguageModel(languages, table, bias, 1.0)
    raw = np.array([share @ table[buckets] + bias for buckets, share, _ in check])
    right = (np.arange(len(check)), [d[2] for d in check])
    tried = np.geomspace(0.05, 50, 60)
    loss = [-np.log(_softmax(t * raw)[right] * 0.999 + 0.001 / len(languages)).mean() for t in tried]
    return LanguageModel(languages, table, bias, float(tried[int(np.argmin(loss))]))


def identify(docs: DataFrame, model: LanguageModel, reject_below: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its calibrated probability) and
    ``rejected``.

    A null text, or one without a letter, is ``und`` with score 0 and counts
    as rejected. Columns already named so are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # one fixed-size table

    def predict(texts: pa.Array) -> list:
        model = shipped.value
        if not model.languages:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
        chance = model.probabilities(texts)
        best = chance.argmax(axis=1)
        return [[model.languages[i] for i in best], chance[np.arange(len(best)), best]]

    letters: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (map_texts(docs, text, "lang_pred string, score double", predict, limit=PART_BYTES)
            .withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(F.col("lang_pred") == UNKNOWN, 0.0).otherwise(F.col("score")))
            .withColumn("rejected", F.col("score") < reject_below))
