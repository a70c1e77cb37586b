"""The bronze and silver layers as DataFrames over a data folder's raw
tables; every job builds on these."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens import tables
from clicklens.operators.cleaning import clean_articles_detail, clean_clickstream
from clicklens.sources.articles import bronze_articles


def bronze_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return tables.click_edges(spark, folder)


def silver_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return clean_clickstream(bronze_clicks(spark, folder))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores
    (a dump delivered as one unsplittable file) round-robin over the cores,
    so parsing and tokenizing use them all. A scan of many files is already
    parallel and is left as it is."""
    sc = df.sparkSession.sparkContext
    if df.rdd.getNumPartitions() < sc.defaultParallelism:
        return df.repartition(sc.defaultParallelism)
    return df


def article_line_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spread_small_scan(tables.article_lines(spark, folder))


def bronze_article_rows(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_articles(article_line_rows(spark, folder))


def silver_article_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Silver articles with revision and line lineage columns."""
    return clean_articles_detail(bronze_article_rows(spark, folder))
