"""Clickstream jobs over a data folder: cleaning, quarantine, quality and
the popularity reports. Each takes ``(spark, folder)`` and returns the
result; the ``*_SQL`` constants state the same results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import cleaning, long_tail as tail, popularity, titles
from clicklens.plans.layers import bronze_clicks, silver_clicks
from clicklens.plans.output import write_table
from clicklens.plans.sql_fragments import SILVER_CLICKS_SQL, VALID_N32, VALID_N64

# ---------------------------------------------------------------- cleaning

CLEAN_CLICKSTREAM_SQL = SILVER_CLICKS_SQL


def clean_clickstream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Silver clickstream written as Parquet (overwrite) and read back."""
    return write_table(spark, silver_clicks(spark, folder), "silver_clickstream", output)


QUARANTINE_CLICK_LINES_SQL = """
SELECT *, CASE
    WHEN prev_id IS NULL OR curr_id IS NULL OR n IS NULL OR prev_title IS NULL OR curr_title IS NULL
         OR type IS NULL THEN 'null_field'
    WHEN regexp_replace(prev_id, '[^0-9]', '', 'g') = ''
         OR TRY_CAST(regexp_replace(prev_id, '[^0-9]', '', 'g') AS INTEGER) IS NULL THEN 'bad_prev_id'
    WHEN regexp_replace(curr_id, '[^0-9]', '', 'g') = ''
         OR TRY_CAST(regexp_replace(curr_id, '[^0-9]', '', 'g') AS INTEGER) IS NULL THEN 'bad_curr_id'
  END AS reason
FROM click_edges
"""
QUARANTINE_CLICK_LINES_SQL = f"SELECT * FROM ({QUARANTINE_CLICK_LINES_SQL}) q WHERE reason IS NOT NULL"


def quarantine_click_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rejected clickstream lines with the first rule they failed, written
    as a quarantine table beside silver."""
    return write_table(spark, cleaning.quarantine_click_lines(bronze_clicks(spark, folder)),
                       "quarantine_clickstream", output)


DEDUP_CLICK_LINES_SQL = "SELECT DISTINCT * FROM click_edges"


def dedup_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_click_lines(bronze_clicks(spark, folder))


def partition_profile(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Rows per partition after spreading the raw clickstream round-robin
    over ``n`` partitions."""
    spread = bronze_clicks(spark, folder).repartition(n)
    return (spread.groupBy(F.spark_partition_id().alias("partition"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("partition").cast("int"), "rows"))


def preview_rows(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Up to ``k`` silver rows, in no particular order."""
    return silver_clicks(spark, folder).limit(k)


# ---------------------------------------------------------------- reports

TOP_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count_prev_id DESC, prev_id, prev_title) AS INTEGER) AS rank,
       prev_id, prev_title, count_prev_id
FROM (SELECT prev_id, prev_title, count(*) AS count_prev_id FROM ({SILVER_CLICKS_SQL}) s
      GROUP BY prev_id, prev_title) g
ORDER BY rank LIMIT 10
"""

TOP_DESTINATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count_curr_id DESC, curr_id, curr_title) AS INTEGER) AS rank,
       curr_id, curr_title, count_curr_id
FROM (SELECT curr_id, curr_title, count(*) AS count_curr_id FROM ({SILVER_CLICKS_SQL}) s
      GROUP BY curr_id, curr_title) g
ORDER BY rank LIMIT 10
"""


def top_sources(spark: SparkSession, folder: str, k: int = 10, output: str | None = None) -> DataFrame:
    return write_table(spark, popularity.top_sources(silver_clicks(spark, folder), k), "top_sources", output)


def top_destinations(spark: SparkSession, folder: str, k: int = 10, output: str | None = None) -> DataFrame:
    return write_table(spark, popularity.top_destinations(silver_clicks(spark, folder), k),
                       "top_destinations", output)


TOP_DESTINATIONS_BY_CLICKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, curr_id) AS INTEGER) AS rank, curr_id, clicks
FROM (SELECT curr_id, CAST(sum(coalesce({VALID_N32}, 0)) AS BIGINT) AS clicks
      FROM ({SILVER_CLICKS_SQL}) s GROUP BY curr_id) g
ORDER BY rank LIMIT 10
"""


def top_destinations_by_clicks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return popularity.top_destinations_by_clicks(silver_clicks(spark, folder), k)


LONG_TAIL_COMPACT_SQL = f"""
SELECT n, edges, CAST(sum(edges) OVER (ORDER BY n DESC) - edges AS BIGINT) AS first_rank,
       CAST(sum(edges) OVER (ORDER BY n DESC) - 1 AS BIGINT) AS last_rank
FROM (SELECT {VALID_N64} AS n, count(*) AS edges FROM ({SILVER_CLICKS_SQL}) s
      WHERE {VALID_N64} IS NOT NULL GROUP BY 1) h
"""

LONG_TAIL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC) - 1 AS BIGINT) AS rank, n
FROM (SELECT {VALID_N64} AS n FROM ({SILVER_CLICKS_SQL}) s WHERE {VALID_N64} IS NOT NULL) v
"""


def long_tail_compact(spark: SparkSession, folder: str) -> DataFrame:
    return tail.long_tail_compact(silver_clicks(spark, folder))


def long_tail(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return write_table(spark, tail.long_tail(silver_clicks(spark, folder)), "long_tail", output)


PAGE_DEGREE_SUMMARY_SQL = f"""
SELECT page_id, CAST(sum(o) AS BIGINT) AS out_edges, CAST(sum(i) AS BIGINT) AS in_edges,
       CAST(sum(oc) AS BIGINT) AS out_clicks, CAST(sum(ic) AS BIGINT) AS in_clicks
FROM (
  SELECT prev_id AS page_id, 1 AS o, 0 AS i, coalesce({VALID_N32}, 0) AS oc, 0 AS ic FROM ({SILVER_CLICKS_SQL}) a
  UNION ALL
  SELECT curr_id, 0, 1, 0, coalesce({VALID_N32}, 0) FROM ({SILVER_CLICKS_SQL}) b
) u GROUP BY page_id
"""


def page_degree_summary(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.page_degree_summary(silver_clicks(spark, folder))


MONTHLY_CLICK_TOTALS_SQL = f"""
SELECT snapshot, count(*) AS edges, CAST(sum(coalesce({VALID_N32}, 0)) AS BIGINT) AS clicks,
       count(DISTINCT curr_id) AS destinations
FROM ({SILVER_CLICKS_SQL}) s GROUP BY snapshot
"""


def monthly_click_totals(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.monthly_click_totals(silver_clicks(spark, folder))


CLICK_TYPE_SUMMARY_SQL = f"""
SELECT snapshot, type, count(*) AS edges, CAST(sum(coalesce({VALID_N32}, 0)) AS BIGINT) AS clicks
FROM ({SILVER_CLICKS_SQL}) s GROUP BY snapshot, type
"""


def click_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.click_type_summary(silver_clicks(spark, folder))


_RAW_DESTINATION_ROWS_SQL = f"""
SELECT regexp_replace(curr_id, '[^0-9]', '', 'g') AS curr_id, {VALID_N32} AS n, trim(prev_title, ' ') AS t
FROM click_edges
WHERE regexp_replace(curr_id, '[^0-9]', '', 'g') <> ''
  AND TRY_CAST(regexp_replace(curr_id, '[^0-9]', '', 'g') AS INTEGER) IS NOT NULL
  AND {VALID_N32} IS NOT NULL
"""

REFERRER_MIX_SQL = f"""
SELECT curr_id, source_class, clicks,
       CASE WHEN sum(clicks) OVER (PARTITION BY curr_id) <> 0
            THEN clicks / sum(clicks) OVER (PARTITION BY curr_id) END AS share
FROM (
  SELECT curr_id, CASE t WHEN 'other-search' THEN 'search' WHEN 'other-external' THEN 'external'
                         WHEN 'other-empty' THEN 'empty' WHEN 'other-internal' THEN 'other'
                         WHEN 'other-other' THEN 'other' ELSE 'internal' END AS source_class,
         CAST(sum(n) AS BIGINT) AS clicks
  FROM ({_RAW_DESTINATION_ROWS_SQL}) r GROUP BY 1, 2
) g
"""


def referrer_mix(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.referrer_mix(bronze_clicks(spark, folder))


EXTERNAL_ENTRY_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, curr_id) AS INTEGER) AS rank, curr_id, clicks
FROM (SELECT curr_id, CAST(sum(n) AS BIGINT) AS clicks FROM ({_RAW_DESTINATION_ROWS_SQL}) r
      WHERE t IN ('other-search', 'other-external') GROUP BY curr_id) g
ORDER BY rank LIMIT 10
"""


def external_entry_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return popularity.external_entry_pages(bronze_clicks(spark, folder), k)


TOP_REFERRERS_PER_PAGE_SQL = f"""
SELECT curr_id, rank, prev_id, clicks FROM (
  SELECT curr_id, prev_id, clicks,
         CAST(row_number() OVER (PARTITION BY curr_id ORDER BY clicks DESC, prev_id) AS INTEGER) AS rank
  FROM (SELECT curr_id, prev_id, CAST(sum(coalesce({VALID_N32}, 0)) AS BIGINT) AS clicks
        FROM ({SILVER_CLICKS_SQL}) s GROUP BY curr_id, prev_id) g
) r WHERE rank <= 3
"""


def top_referrers_per_page(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return popularity.top_referrers_per_page(silver_clicks(spark, folder), k)


_MONTH_SHIFT = "strftime(CAST(snapshot || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m')"

TRENDING_PAGES_SQL = f"""
WITH m AS (SELECT snapshot, curr_id, CAST(sum(coalesce({VALID_N32}, 0)) AS BIGINT) AS c
           FROM ({SILVER_CLICKS_SQL}) s GROUP BY 1, 2),
u AS (SELECT snapshot, curr_id, c AS clicks, 0 AS prev_clicks FROM m
      UNION ALL SELECT {_MONTH_SHIFT}, curr_id, 0, c FROM m),
g AS (SELECT snapshot, curr_id, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(prev_clicks) AS BIGINT) AS prev_clicks
      FROM u WHERE snapshot IN (SELECT snapshot FROM m) AND snapshot > (SELECT min(snapshot) FROM m)
      GROUP BY 1, 2)
SELECT snapshot, rank, curr_id, clicks, prev_clicks, change FROM (
  SELECT *, clicks - prev_clicks AS change,
         CAST(row_number() OVER (PARTITION BY snapshot ORDER BY clicks - prev_clicks DESC, curr_id) AS INTEGER) AS rank
  FROM g) r WHERE rank <= 10
"""


def trending_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return popularity.trending_pages(silver_clicks(spark, folder), k)


EDGE_CHURN_SQL = f"""
WITH e AS (SELECT DISTINCT snapshot, prev_id, curr_id FROM ({SILVER_CLICKS_SQL}) s),
f AS (SELECT snapshot, prev_id, curr_id, bit_or(flag) AS flag FROM (
        SELECT snapshot, prev_id, curr_id, 1 AS flag FROM e
        UNION ALL SELECT {_MONTH_SHIFT}, prev_id, curr_id, 2 FROM e) u GROUP BY 1, 2, 3)
SELECT snapshot, count(*) FILTER (WHERE flag <> 2) AS edges, count(*) FILTER (WHERE flag = 1) AS new_edges,
       count(*) FILTER (WHERE flag = 3) AS kept_edges, count(*) FILTER (WHERE flag = 2) AS gone_edges
FROM f WHERE snapshot IN (SELECT snapshot FROM e) AND snapshot > (SELECT min(snapshot) FROM e)
GROUP BY snapshot
"""


def edge_churn(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.edge_churn(silver_clicks(spark, folder))


TITLE_CONFLICTS_SQL = f"""
WITH t AS (SELECT DISTINCT page_id, title FROM (
  SELECT prev_id AS page_id, prev_title AS title FROM ({SILVER_CLICKS_SQL}) a
  UNION ALL SELECT curr_id, curr_title FROM ({SILVER_CLICKS_SQL}) b) u)
SELECT page_id, list_sort(list(title)) AS titles, CAST(count(*) AS INTEGER) AS n_titles
FROM t GROUP BY page_id HAVING count(*) >= 2
"""


def title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return titles.title_conflicts(silver_clicks(spark, folder))


CANONICAL_TITLES_SQL = f"""
WITH c AS (SELECT page_id, snapshot, title, count(*) AS uses FROM (
  SELECT prev_id AS page_id, prev_title AS title, snapshot FROM ({SILVER_CLICKS_SQL}) a
  UNION ALL SELECT curr_id, curr_title, snapshot FROM ({SILVER_CLICKS_SQL}) b) u GROUP BY 1, 2, 3)
SELECT page_id, title, snapshot FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY snapshot DESC, uses DESC, title) AS r FROM c) x
WHERE r = 1
"""


def canonical_titles(spark: SparkSession, folder: str) -> DataFrame:
    return titles.canonical_titles(silver_clicks(spark, folder))


MONTHLY_TOP_DESTINATIONS_SQL = f"""
SELECT snapshot, rank, curr_id, clicks FROM (
  SELECT snapshot, curr_id, clicks,
         CAST(row_number() OVER (PARTITION BY snapshot ORDER BY clicks DESC, curr_id) AS INTEGER) AS rank
  FROM (SELECT snapshot, curr_id, CAST(sum(coalesce({VALID_N32}, 0)) AS BIGINT) AS clicks
        FROM ({SILVER_CLICKS_SQL}) s GROUP BY 1, 2) g) r
WHERE rank <= 10
"""


def monthly_top_destinations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per month, the ten destinations with the most clicks."""
    return popularity.monthly_top_destinations(silver_clicks(spark, folder), k)


PAGE_TITLE_HISTORY_SQL = f"""
SELECT page_id, title, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot, count(*) AS rows
FROM (SELECT prev_id AS page_id, prev_title AS title, snapshot FROM ({SILVER_CLICKS_SQL}) a
      UNION ALL SELECT curr_id, curr_title, snapshot FROM ({SILVER_CLICKS_SQL}) b) u
GROUP BY page_id, title
"""


def page_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per page id and title, the months it was in use."""
    return titles.page_title_history(silver_clicks(spark, folder))


RECIPROCAL_CLICK_SHARE_SQL = f"""
WITH w AS (SELECT snapshot, prev_id AS a, curr_id AS b, CAST(sum({VALID_N32}) AS BIGINT) AS w
           FROM ({SILVER_CLICKS_SQL}) s WHERE {VALID_N32} IS NOT NULL GROUP BY 1, 2, 3)
SELECT snapshot, CAST(sum(w) AS BIGINT) AS clicks,
       CAST(coalesce(sum(w) FILTER (WHERE EXISTS (SELECT 1 FROM w r WHERE r.snapshot = x.snapshot
                                                  AND r.a = x.b AND r.b = x.a AND r.w > 0)), 0) AS BIGINT)
         AS reciprocal_clicks,
       CASE WHEN sum(w) <> 0 THEN
         coalesce(sum(w) FILTER (WHERE EXISTS (SELECT 1 FROM w r WHERE r.snapshot = x.snapshot
                                               AND r.a = x.b AND r.b = x.a AND r.w > 0)), 0) / sum(w) END AS share
FROM w x GROUP BY snapshot
"""


def reciprocal_click_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the share of clicks on edges whose reverse edge also has
    clicks."""
    return popularity.reciprocal_click_share(silver_clicks(spark, folder))
