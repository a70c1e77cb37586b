"""Reading the raw and lookup tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CLICK_EDGES = "click_edges"
ARTICLE_LINES = "article_lines"
ARCHIVE_LINES = "archive_lines"
WORD_VECTORS = "word_vectors"
TOPIC_LABELS = "topic_labels"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet scan of ``<folder>/<name>.parquet``; filters and column
    selections applied later are pushed into this scan by the optimizer."""
    return spark.read.parquet(table_path(folder, name))


def click_edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLICK_EDGES)


def article_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARTICLE_LINES)


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE_LINES)


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WORD_VECTORS)


def topic_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_LABELS)
