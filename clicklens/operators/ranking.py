"""Ranking building blocks: global top-k, top-k per group and dense ranks of
sorted values.

Global top-k is an ``orderBy`` followed by ``limit``, which Spark runs as a
partial top-k in every task and a final merge of at most k rows per task.
Top-k per group filters ``row_number() <= k`` over a window; Spark inserts a
partial window-group limit before the shuffle, so a group holding a third of
all rows sends at most k rows per map task to its reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k (fewer if fewer rows)."""
    limited = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group_cols: list[str], k: int, order: list[Column],
                    rank_col: str = "rank", ties: bool = False) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, ranked 1..k; with
    ``ties`` every row tied with the k-th is kept too."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return (df.withColumn(rank_col, fn.over(w).cast("int"))
            .where(F.col(rank_col) <= k))
