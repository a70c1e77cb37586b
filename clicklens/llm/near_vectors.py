"""Near-duplicate vectors by locality-sensitive spherical-cap filters.

Filter directions form a structured random product code: after a random
rotation the space is cut into two halves with a small code each, and every
pair of code words is one direction. Sorting the inner products with each half
lists all directions that a vector exceeds without visiting the others.
Vectors that pass a common filter are verified by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.flat_text import sorted_groups, spread
from clicklens.llm.links import components, stored
from clicklens.llm.shingle_join import pairs_of_blocks
from clicklens.llm.vectors import is_finite, matrix

#: Vectors in a block of one filter.
BLOCK_ROWS = 1024
#: How far below a vector's best direction others still count as its best.
NEARLY = 0.02


def pairs_at(cosine: float, n: int, dimensions: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """``n`` pairs of random unit vectors with this cosine."""
    one, other = random.normal(size=(2, n, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    if dimensions == 1:
        return one, one
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return one, cosine * one + math.sqrt(max(0.0, 1 - cosine ** 2)) * other


class CapFilters:
    """Directions for so many vectors, and the height above which a vector
    passes them: low enough that two vectors with this cosine share one with a
    chance of ``recall``. More vectors get more directions, so that one keeps
    about as many, and then each vector passes more of them too."""

    def __init__(self, dimensions: int, vectors: int, cosine: float, recall: float, seed: int = 11):
        random = np.random.default_rng([seed, dimensions])
        code = max(16, math.ceil(math.sqrt(8 * vectors)))
        self.rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
        self.half = max(1, dimensions // 2)
        words = [random.normal(size=(code, n)) for n in (self.half, dimensions - self.half) if n]
        self.words = [w / np.linalg.norm(w, axis=1, keepdims=True) / math.sqrt(len(words)) for w in words]
        one, other = pairs_at(cosine, 1000, dimensions, random)
        share, found = 8 / code ** len(words), 0.0
        while found < recall and share < 0.5:
            share = min(0.5, 1.2 * share)
            self.height = NormalDist().inv_cdf(1 - share) / math.sqrt(dimensions)
            found = self.shared(one, other)

    def shared(self, one: np.ndarray, other: np.ndarray) -> float:
        """The share of pairs that pass a common filter."""
        return float(np.mean([len(np.intersect1d(a, b, assume_unique=True)) > 0
                              for a, b in zip(self.passed(one), self.passed(other), strict=True)]))

    def passed(self, unit: np.ndarray) -> list[np.ndarray]:
        """The sorted numbers of all filters that each unit vector exceeds; one
        far from all directions gets those nearly as close as its best."""
        turned = unit @ self.rotation
        first = turned[:, :self.half] @ self.words[0].T
        if len(self.words) == 1:
            return [np.flatnonzero(row >= min(self.height, row.max() - NEARLY)) for row in first]
        second = turned[:, self.half:] @ self.words[1].T
        out = []
        for a, b in zip(first, second, strict=True):
            height = min(self.height, a.max() + b.max() - NEARLY)
            able = np.flatnonzero(a >= height - b.max())
            order = np.argsort(-b)
            counts = np.searchsorted(-b[order], a[able] - height, "right")
            ends = np.cumsum(counts)
            rank = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
            out.append(np.sort(np.repeat(able, counts) * len(b) + order[rank]))
        return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "tile", 2_000):
            tile, ids, copies, block, number = (table.column(c).to_numpy() for c in
                                                ("tile", "id", "copies", "block", "filter"))
            filters = table.column("filters").to_pylist()
            vectors = table.column("vector").combine_chunks()
            edges = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]]))
            out: list[tuple[np.ndarray, ...]] = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                unit = _unit(matrix(vectors.slice(a, b - a), np.float64))
                close = unit @ unit.T >= cosine
                np.fill_diagonal(close, False)
                if block[a:b].min() != block[a:b].max():  # pairs inside a block have their own tile
                    close &= block[a:b, None] != block[None, a:b]
                some = np.flatnonzero(close.any(axis=1))
                if not len(some):
                    continue
                close = close[np.ix_(some, some)]
                root = spread(len(some), lambda i, rest, close=close: close[i, rest])
                # A pair counts under the first filter that both pass.
                lower = [[f for f in filters[a + i] if f < number[a]] for i in some]
                names = {f: k for k, f in enumerate(sorted({f for fs in lower for f in fs}))}
                passes = np.zeros((len(some), len(names)), np.float32)
                for i, fs in enumerate(lower):
                    passes[i, [names[f] for f in fs]] = 1
                counted = close & (passes @ passes.T == 0)
                out.append((ids[a + some], ids[a + some[root]], counted @ copies[a + some]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                                 ["id", "root", "links"])
    return run


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.95, recall: float = 0.98, key: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other rows found with at least that cosine, and
    ``component_id`` is the smallest id that a chain of links reaches; a row is
    kept if that is its own. Reported links are exact; ``recall`` is the chance
    to find a link of just that cosine, closer ones are found more often,
    however many vectors there are. Equal vectors are compared once. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, and vectors of different length never link.
    Other columns are ignored.
    """
    ids = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    usable = ids.where(is_finite("vector") & F.exists("vector", lambda x: x != 0))
    classes = stored(usable.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")),
                     "distinct-vectors")
    widths = classes.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).collect()
    built = rows.sparkSession.sparkContext.broadcast(
        {r.width: CapFilters(r.width, r.n, cosine, recall) for r in widths})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for n in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == n))
                for begin in range(0, len(part), 1000):
                    some = part.slice(begin, 1000)
                    found = built.value[n].passed(_unit(matrix(some.column("vector"), np.float64)))
                    yield pa.RecordBatch.from_arrays(
                        [some.column("first_id"), pa.array(found, pa.list_(pa.int64()))], ["id", "filters"])

    passed = stored(classes.select("first_id", "vector").mapInArrow(decode, "id long, filters array<long>"),
                    "vector-filters")
    held = classes.select(F.col("first_id").alias("id"), "vector", "copies", F.size("vector").alias("width"))
    listed = passed.select("id", F.explode("filters").alias("filter")).join(held.select("id", "width"), "id")
    shared = stored(listed.groupBy("filter", "width").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"),
                                                          F.count("*").alias("n")).where("n > 1"), "shared-filters")
    tiles = (listed.join(shared, ["filter", "width"])
             .withColumn("block", F.pmod(F.hash("id"), "blocks"))
             .withColumn("part", F.explode(pairs_of_blocks(F.col("block"), F.col("blocks"))))
             .select("id", "filter", "block", F.xxhash64("filter", "width", "part").alias("tile"))
             .join(held, "id").join(passed, "id")
             .select("tile", "id", "copies", "block", "filter", "filters", "vector"))
    found = stored(tiles.repartition("tile").sortWithinPartitions("tile")
                   .mapInArrow(_links(cosine), "id long, root long, links long")
                   .groupBy("id", "root").agg(F.sum("links").alias("links")), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = stored(classes.join(found.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links")),
                                 "first_id", "left")
                    .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
                    .select(F.col("vector").alias("same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                            F.coalesce("component", "first_id").alias("component_id")), "vector-groups")
    component = F.coalesce("component_id", "id")
    return (ids.join(linked, F.col("vector") == F.col("same"), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
