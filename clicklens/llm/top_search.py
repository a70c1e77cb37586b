"""Exact search for the vectors with the highest inner products.

Queries and data are indexed in cover trees and searched together: the
covering radii of a group of queries and a group of vectors bound every score
between them, and the pair is left out if that bound is below the worst kth
score that the queries already have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.links import stored
from clicklens.llm.vectors import is_finite

#: Vectors and queries that one task indexes.
DATA_BLOCK, QUERY_BLOCK = 8192, 1024
LEAF = 64


class CoverTree:
    """A node covers its points within ``radius`` of ``center``. Its children
    halve the radius, and their centers are more than that apart. Children
    with few points share one leaf."""

    def __init__(self, vectors: np.ndarray, points: np.ndarray | None = None, center: int | None = None):
        self.points = np.arange(len(vectors)) if points is None else points
        self.center = vectors[self.points[0] if center is None else center]
        away = np.sqrt(((vectors[self.points] - self.center) ** 2).sum(axis=1))
        self.radius = float(away.max())
        self.norm = float(np.sqrt((self.center ** 2).sum()))
        self.children: list[CoverTree] = []
        if len(self.points) <= LEAF or self.radius == 0:
            return
        rest, small, middle = self.points, [], self.points[int(away.argmin())]
        while len(rest):
            near = ((vectors[rest] - vectors[middle]) ** 2).sum(axis=1) <= (self.radius / 2) ** 2
            near |= rest == middle
            if near.sum() > LEAF // 4:
                self.children.append(CoverTree(vectors, rest[near], middle))
            else:
                small.append(rest[near])
            rest = rest[~near]
            middle = rest[0] if len(rest) else middle
        if not self.children:
            return
        if small:
            leaf = CoverTree.__new__(CoverTree)
            leaf.points, leaf.center, leaf.norm, leaf.children = np.concatenate(small), self.center, self.norm, []
            leaf.radius = float(np.sqrt(((vectors[leaf.points] - self.center) ** 2).sum(axis=1).max()))
            self.children.append(leaf)


def bound(queries: CoverTree, data: CoverTree) -> float:
    """No inner product between the two nodes' points is higher."""
    return (float(queries.center @ data.center) + queries.radius * data.norm + data.radius * queries.norm
            + queries.radius * data.radius)


class DualSearch:
    """Best ``k`` of the data for each query, ties to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int):
        self.query_ids, self.ids, self.k = query_ids, ids, k
        self.exact = [queries, data]
        self.real = [queries.astype(np.float64), data.astype(np.float64)]
        # Products of doubles are exact integers below 2 ** 53.
        biggest = [float(np.abs(x).max(initial=0)) for x in self.real]
        self.safe = biggest[0] * biggest[1] * queries.shape[1] < 2 ** 53
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        self.worst = np.full(len(queries), -np.inf)
        self._visit(CoverTree(self.real[0]), CoverTree(self.real[1]))

    def _visit(self, queries: CoverTree, data: CoverTree) -> None:
        slack = 1e-9 * (queries.norm + queries.radius) * (data.norm + data.radius)
        if bound(queries, data) + slack < self.worst[queries.points].min():
            return
        if data.children and (not queries.children or data.radius >= queries.radius):
            for child in sorted(data.children, key=lambda c: -bound(queries, c)):
                self._visit(queries, child)
        elif queries.children:
            for child in queries.children:
                self._visit(child, data)
        else:
            self._compare(queries.points, data.points)

    def _compare(self, queries: np.ndarray, data: np.ndarray) -> None:
        left, right = self.real if self.safe else self.exact
        scores = left[queries] @ right[data].T
        for row, q in enumerate(queries):
            good = np.flatnonzero((scores[row] >= self.worst[q]) & (self.ids[data] != self.query_ids[q]))
            if not len(good):
                continue
            score = np.concatenate([self.found[q][0], scores[row, good].astype(np.int64)])
            ids = np.concatenate([self.found[q][1], self.ids[data[good]]])
            best = np.lexsort((ids, -score))[:self.k]
            self.found[q] = score[best], ids[best]
            if len(best) == self.k:
                self.worst[q] = score[best[-1]]


def top_scores(rows: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id",
               vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``is_query``
    selects, the ``k`` other rows with the highest inner products, ties to the
    smaller id; fewer if there are fewer.

    Components are rounded down to ``1 / scale`` and scores are integers in
    that unit, so they are exact. Vectors that are null, empty or hold null or
    non-finite components take no part; only vectors of equal length are
    compared. Rows with the query's own id are never its results. Other
    columns are ignored.
    """
    whole = F.transform("_vector", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    vectors = stored(rows.select(F.col(key).cast("long").alias("id"), is_query.alias("query"), F.col(vector).alias("_vector"))
                     .where(is_finite("_vector"))
                     .select("id", "query", F.size("_vector").alias("width"), whole.alias("vector")), "scaled-vectors")
    n, n_queries = vectors.agg(F.count("*"), F.count_if("query")).first()
    blocks, query_blocks = max(1, -(-n // DATA_BLOCK)), max(1, -(-n_queries // QUERY_BLOCK))

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    data = vectors.select("id", "vector", "width", F.pmod(F.hash("id"), F.lit(blocks)).alias("block"),
                          each(query_blocks).alias("query_block"))
    queries = vectors.where("query").select("id", "vector", "width", each(blocks).alias("block"),
                                            F.pmod(F.hash("id"), F.lit(query_blocks)).alias("query_block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out: list[pd.DataFrame] = []
        if len(asked) and len(held):
            found = DualSearch(asked["id"].to_numpy(), np.stack(asked["vector"]), held["id"].to_numpy(),
                               np.stack(held["vector"]), k).found
            out = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": score})
                   for q, (score, ids) in zip(asked["id"], found, strict=True) if len(ids)]
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    tile = ["width", "block", "query_block"]
    best = (queries.groupBy(*tile).cogroup(data.groupBy(*tile))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
