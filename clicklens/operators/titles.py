"""Page titles seen in the silver clickstream: conflicts and the current
title of each id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.ranking import top_k_per_group


def page_titles(silver: DataFrame) -> DataFrame:
    """``(page_id, title, snapshot)`` from both ends of every edge row."""
    return (silver.select(F.col("prev_id").alias("page_id"), F.col("prev_title").alias("title"), "snapshot")
            .unionByName(silver.select(F.col("curr_id").alias("page_id"),
                                       F.col("curr_title").alias("title"), "snapshot")))


def title_conflicts(silver: DataFrame) -> DataFrame:
    """Ids seen with two or more distinct titles, titles sorted by code point.

    Titles are de-duplicated per id before they are gathered, so the list
    holds one entry per distinct title, not one per line.
    """
    distinct = page_titles(silver).select("page_id", "title").distinct()
    return (distinct.groupBy("page_id")
            .agg(F.array_sort(F.collect_list("title")).alias("titles"))
            .withColumn("n_titles", F.size("titles").cast("int"))
            .where(F.col("n_titles") >= 2))


def canonical_titles(silver: DataFrame) -> DataFrame:
    """One title per id: the most used title of the latest month in which the
    id appears, ties by the smallest title."""
    counts = page_titles(silver).groupBy("page_id", "snapshot", "title").agg(F.count(F.lit(1)).alias("uses"))
    best = top_k_per_group(counts, ["page_id"], 1,
                           [F.col("snapshot").desc(), F.col("uses").desc(), F.col("title").asc()])
    return best.select("page_id", "title", "snapshot")


def page_title_history(silver: DataFrame) -> DataFrame:
    """Per id and title: the first and last month the title was used and
    its rows, so renames can be dated."""
    return (page_titles(silver).groupBy("page_id", "title")
            .agg(F.min("snapshot").alias("first_snapshot"), F.max("snapshot").alias("last_snapshot"),
                 F.count(F.lit(1)).alias("rows")))
