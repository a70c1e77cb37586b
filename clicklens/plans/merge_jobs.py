"""Incremental silver tables: the clickstream merged by month and edge, and
the latest revision of every article, both merged delivery by delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.values import parse_count
from clicklens.operators.cleaning import quarantine_article_lines
from clicklens.plans.layers import article_line_rows, silver_article_detail, silver_clicks
from clicklens.plans.merge import MergedTable
from clicklens.plans.sql_fragments import SILVER_ARTICLE_DETAIL_SQL, SILVER_CLICKS_SQL, VALID_N32
from clicklens.session import scratch_path
from clicklens.sources.parquet import write_parquet

CLICK_MERGE_KEY = ["snapshot", "prev_id", "curr_id", "type"]
CLICK_MERGE_COLUMNS = ["snapshot", "prev_id", "curr_id", "type", "n", "prev_title", "curr_title",
                       "loaded_at", "source_file"]
ARTICLE_COLUMNS = ["id", "title", "text", "rev_id", "rev_ts", "source_file", "line_no"]
# Article partitions: ids hash into this many buckets, so a small delivery
# rewrites only the buckets its ids fall in.
ARTICLE_BUCKETS = 16


def delivery_runs(rows: DataFrame, runs: int, file_col: str = "source_file",
                  time_col: str = "loaded_at") -> list[list[str]]:
    """Delivered files in delivery order, cut into ``runs`` consecutive
    groups. Only the file list (one row per file) reaches the driver."""
    order = (rows.groupBy(file_col).agg(F.min(time_col).alias("t"))
             .orderBy("t", file_col).collect())
    names = [r[0] for r in order]
    if not names:
        return []
    size = max(1, -(-len(names) // max(1, runs)))
    return [names[i:i + size] for i in range(0, len(names), size)]


def clickstream_winner() -> list[Column]:
    """Order of the rows of one edge and month; the first one counts."""
    return [F.col("loaded_at").desc(), F.col("n").desc(), F.col("prev_title").asc(), F.col("curr_title").asc()]


def clickstream_merge_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, root, CLICK_MERGE_KEY, clickstream_winner(), F.col("snapshot"), CLICK_MERGE_COLUMNS)


def merge_clickstream(spark: SparkSession, silver: DataFrame, root: str, runs: int = 3) -> DataFrame:
    """Merge silver rows with a valid 32-bit count into the keyed table at
    ``root``, delivered file by delivered file in delivery order, grouped
    into ``runs`` merges; returns the table."""
    rows = silver.withColumn("n", parse_count("n")).where(F.col("n").isNotNull())
    table = clickstream_merge_table(spark, root)
    for run in delivery_runs(rows, runs):
        table.merge(rows, run)
    return table.read().select(*CLICK_MERGE_COLUMNS[:-1])


MERGE_CLICKSTREAM_SNAPSHOT_SQL = f"""
SELECT snapshot, prev_id, curr_id, type, n, prev_title, curr_title, loaded_at FROM (
  SELECT snapshot, prev_id, curr_id, type, {VALID_N32} AS n, prev_title, curr_title, loaded_at,
         row_number() OVER (PARTITION BY snapshot, prev_id, curr_id, type
                            ORDER BY loaded_at DESC, {VALID_N32} DESC, prev_title, curr_title) AS r
  FROM ({SILVER_CLICKS_SQL}) s WHERE {VALID_N32} IS NOT NULL) x
WHERE r = 1
"""


def merge_clickstream_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The month-and-edge keyed silver clickstream after merging every
    delivered file."""
    return merge_clickstream(spark, silver_clicks(spark, folder),
                             root or scratch_path(spark, "silver_clickstream_merged"))


def article_merge_table(spark: SparkSession, root: str) -> MergedTable:
    winner = [F.col("rev_id").desc_nulls_last(), F.col("source_file").asc(), F.col("line_no").asc()]
    bucket = F.pmod(F.xxhash64("id"), F.lit(ARTICLE_BUCKETS))
    return MergedTable(spark, root, ["id"], winner, bucket, ARTICLE_COLUMNS)


def upsert_articles(spark: SparkSession, articles: DataFrame, root: str, runs: int = 3) -> DataFrame:
    """Upsert cleaned article rows into the one-row-per-id table at
    ``root``, dump file by dump file; returns the table."""
    table = article_merge_table(spark, root)
    for run in delivery_runs(articles, runs, time_col="source_file"):
        table.merge(articles.select(*ARTICLE_COLUMNS), run)
    return table.read().select("id", "title", "text", "rev_id", "rev_ts")


UPSERT_LATEST_ARTICLES_SQL = f"""
SELECT id, title, text, rev_id, rev_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY rev_id DESC NULLS LAST, source_file, line_no) AS r
  FROM ({SILVER_ARTICLE_DETAIL_SQL}) a) x
WHERE r = 1
"""


def upsert_latest_articles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One silver row per article id holding its latest revision. Lines that
    yield no article are written beside the table with the reason."""
    root = root or scratch_path(spark, "silver_articles_latest")
    write_parquet(quarantine_article_lines(article_line_rows(spark, folder)), f"{root.rstrip('/')}_quarantine")
    return upsert_articles(spark, silver_article_detail(spark, folder), root)
