"""Article jobs over a data folder: cleaning, quarantine, file quality,
revisions and the word count. Each takes ``(spark, folder)``; the ``*_SQL``
constants state the same results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import tables
from clicklens.operators import cleaning, popularity, search_index, topics, words
from clicklens.plans.layers import article_line_rows, bronze_clicks, silver_article_detail
from clicklens.plans.output import write_table
from clicklens.session import scratch_path
from clicklens.sources.articles import ingest_articles as ingest, read_article_dumps
from clicklens.plans.sql_fragments import (BRONZE_ARTICLES_SQL, SILVER_ARTICLE_DETAIL_SQL,
                                           SILVER_ARTICLES_SQL, VALID_N32)

CLEAN_ARTICLES_SQL = SILVER_ARTICLES_SQL


def clean_articles(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Silver articles written as Parquet (overwrite) and read back."""
    silver = silver_article_detail(spark, folder).select(*cleaning.SILVER_ARTICLE_COLUMNS)
    return write_table(spark, silver, "silver_articles", output)


_ARTICLE_REASON_SQL = f"""
SELECT a.source_file, a.line_no, a.line, CASE
    WHEN b.line_no IS NULL THEN 'malformed'
    WHEN b.id IS NULL OR b.title IS NULL OR b.text IS NULL OR b.url IS NULL THEN 'null_field'
    WHEN regexp_replace(b.id, '[^0-9]', '', 'g') = ''
         OR TRY_CAST(regexp_replace(b.id, '[^0-9]', '', 'g') AS INTEGER) IS NULL THEN 'bad_id'
  END AS reason
FROM article_lines a
LEFT JOIN (SELECT DISTINCT * FROM ({BRONZE_ARTICLES_SQL}) x) b
  ON a.source_file = b.source_file AND a.line_no = b.line_no
"""

QUARANTINE_ARTICLE_LINES_SQL = f"SELECT * FROM ({_ARTICLE_REASON_SQL}) r WHERE reason IS NOT NULL"


def quarantine_article_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Raw article lines that yield no silver article, with the reason,
    written as a quarantine table beside silver."""
    return write_table(spark, cleaning.quarantine_article_lines(tables.article_lines(spark, folder)),
                       "quarantine_articles", output)


CLEANING_QUALITY_REPORT_SQL = f"""
SELECT 'clickstream' AS dataset, source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept,
       CAST(0 AS BIGINT) AS malformed, count(*) FILTER (WHERE reason = 'null_field') AS null_field,
       count(*) FILTER (WHERE reason IN ('bad_prev_id', 'bad_curr_id')) AS bad_id
FROM (SELECT source_file, CASE
    WHEN prev_id IS NULL OR curr_id IS NULL OR n IS NULL OR prev_title IS NULL OR curr_title IS NULL
         OR type IS NULL THEN 'null_field'
    WHEN regexp_replace(prev_id, '[^0-9]', '', 'g') = ''
         OR TRY_CAST(regexp_replace(prev_id, '[^0-9]', '', 'g') AS INTEGER) IS NULL THEN 'bad_prev_id'
    WHEN regexp_replace(curr_id, '[^0-9]', '', 'g') = ''
         OR TRY_CAST(regexp_replace(curr_id, '[^0-9]', '', 'g') AS INTEGER) IS NULL THEN 'bad_curr_id'
  END AS reason FROM click_edges) c
GROUP BY source_file
UNION ALL
SELECT 'articles', source_file, count(*), count(*) FILTER (WHERE reason IS NULL),
       count(*) FILTER (WHERE reason = 'malformed'), count(*) FILTER (WHERE reason = 'null_field'),
       count(*) FILTER (WHERE reason = 'bad_id')
FROM ({_ARTICLE_REASON_SQL}) r GROUP BY source_file
"""


def cleaning_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file of both dumps: lines read, kept and rejected by rule."""
    return cleaning.cleaning_quality_report(bronze_clicks(spark, folder),
                                            tables.article_lines(spark, folder))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM ({SILVER_ARTICLES_SQL}) s) w
GROUP BY word
"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Space-split, case-sensitive word counts of the silver article texts."""
    return words.word_count(silver_article_detail(spark, folder))


ARTICLE_REVISION_SUMMARY_SQL = f"""
SELECT id, count(DISTINCT rev_id) AS revisions, arg_min(rev_ts, rev_id) AS first_rev_ts,
       arg_max(rev_ts, rev_id) AS last_rev_ts, count(DISTINCT title) AS titles
FROM ({SILVER_ARTICLE_DETAIL_SQL}) a GROUP BY id
"""


def article_revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    return topics.article_revision_summary(silver_article_detail(spark, folder))


INGEST_ARTICLES_SQL = BRONZE_ARTICLES_SQL


def ingest_articles(spark: SparkSession, folder: str, output: str | None = None,
                    n_files: int = 2) -> DataFrame:
    """Raw dump lines parsed into a bronze folder of ``n_files`` files;
    malformed lines are recorded beside it for the quarantine."""
    out = output or scratch_path(spark, "bronze_articles")
    return ingest(spark, article_line_rows(spark, folder), out, malformed_path=out + "_malformed",
                  n_files=n_files)


def load_article_dumps(spark: SparkSession, dumps: str, output: str | None = None, n_files: int = 2) -> DataFrame:
    """A folder of JSON-lines dump files parsed into a bronze folder of
    ``n_files`` files; lines that are not one JSON object are recorded beside
    it with the name of their file."""
    out = output or scratch_path(spark, "bronze_articles")
    bronze = ingest(spark, read_article_dumps(spark, dumps), out, malformed_path=out + "_malformed", n_files=n_files)
    return bronze.select("source_file", "id", "title", "text", "url", "rev_id", "rev_ts")


REQUESTED_MISSING_PAGES_SQL = f"""
SELECT trim(curr_title, ' ') AS title, CAST(sum(coalesce({VALID_N32}, 0)) AS BIGINT) AS clicks,
       count(DISTINCT nullif(regexp_replace(prev_id, '[^0-9]', '', 'g'), '')) AS sources
FROM click_edges
WHERE trim(type, ' ') = 'redlink' AND curr_title IS NOT NULL
  AND trim(curr_title, ' ') NOT IN (
    SELECT title FROM (SELECT title, row_number() OVER (PARTITION BY id ORDER BY rev_id DESC NULLS LAST, source_file,
                                                        line_no) AS r FROM ({SILVER_ARTICLE_DETAIL_SQL}) a) l
    WHERE r = 1)
GROUP BY 1
"""


def requested_missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that readers click although no such page exists."""
    return popularity.requested_missing_pages(bronze_clicks(spark, folder),
                                              topics.latest_revisions(silver_article_detail(spark, folder)))


SEARCH_ARTICLES_SQL = f"""
WITH latest AS (
  SELECT id, title, regexp_extract_all(text, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS words FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY rev_id DESC NULLS LAST, source_file, line_no) AS r
    FROM ({SILVER_ARTICLE_DETAIL_SQL}) a) x
  WHERE r = 1),
uses AS (
  SELECT id, title, len(words) AS length, lower(word) AS word, count(*) AS uses
  FROM latest, unnest(words) AS w(word) GROUP BY ALL),
found AS (
  SELECT DISTINCT topic AS phrase, u.*, count(*) OVER (PARTITION BY topic) AS articles
  FROM (SELECT DISTINCT topic FROM topic_labels) t JOIN uses u ON u.word = lower(t.topic)),
scored AS (
  SELECT phrase, id, title, ln(1 + ((SELECT count(*) FROM latest) - articles + 0.5) / (articles + 0.5)) * 2.2 * uses
    / (uses + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM latest))) AS score
  FROM found)
SELECT * FROM (
  SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY round(score, 12) DESC, id) AS INTEGER) AS rank,
         id, title, score FROM scored) r
WHERE rank <= 10
"""


def search_articles(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """The ten articles that match each topic label best, from an index of all
    articles that is left in ``index`` for further phrases."""
    index = index or scratch_path(spark, "search_index")
    search_index.build_index(topics.latest_revisions(silver_article_detail(spark, folder)), index)
    return search_index.search(spark, index, tables.topic_labels(spark, folder).select(F.col("topic").alias("phrase")))
