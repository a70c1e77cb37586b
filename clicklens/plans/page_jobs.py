"""Jobs that look at each article or page as a whole: discovered topics,
topics against the editors' categories, and the table of all pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import discovered_topics as discovered
from clicklens.operators import popularity, titles, topics
from clicklens.plans.click_jobs import CANONICAL_TITLES_SQL, PAGE_DEGREE_SUMMARY_SQL
from clicklens.plans.layers import article_line_rows, silver_article_detail, silver_clicks
from clicklens.plans.output import write_table
from clicklens.plans.sql_fragments import SILVER_ARTICLE_DETAIL_SQL, SILVER_CLICKS_SQL
from clicklens.plans.topic_jobs import supplied_model
from clicklens.plans.topic_sql import article_topics_sql

_LATEST_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY rev_id DESC NULLS LAST, source_file, line_no) AS r
  FROM ({SILVER_ARTICLE_DETAIL_SQL}) a) x
WHERE r = 1
"""


def discovered_topics(spark: SparkSession, folder: str, k: int = 20, centres: str | None = None) -> DataFrame:
    """The topic of every article among up to ``k`` that are found in the
    texts. Their centres are written to ``centres`` for later articles."""
    latest = topics.latest_revisions(silver_article_detail(spark, folder))
    vectors = write_table(spark, supplied_model(spark, folder).document_vectors(latest), "document_vectors")
    found = write_table(spark, discovered.find_centres(vectors, k), "topic_centres", centres)
    return discovered.assign_topics(vectors, found)


TOPICS_AGAINST_CATEGORIES_SQL = f"""
WITH t AS (SELECT DISTINCT text, topic FROM ({article_topics_sql()}) c),
l AS (
  SELECT x.id, t.topic, json_extract(a.line, '$.categories') AS categories
  FROM ({_LATEST_SQL}) x JOIN t ON x.text = t.text
  JOIN (SELECT DISTINCT source_file, line_no, line FROM article_lines) a USING (source_file, line_no)),
c AS (
  SELECT DISTINCT id, topic, category ->> '$' AS category
  FROM (SELECT id, topic, unnest(from_json(categories, '["JSON"]')) AS category FROM l
        WHERE json_type(categories) = 'ARRAY') u
  WHERE json_type(category) <> 'NULL')
SELECT category, topic, count(*) AS articles, count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM c GROUP BY category, topic
"""


def topics_against_categories(spark: SparkSession, folder: str) -> DataFrame:
    """For each category that editors gave, the topics that its articles were
    classified as. A category counts once per article."""
    lines = article_line_rows(spark, folder)
    latest = topics.latest_revisions(silver_article_detail(spark, folder))
    of_line = (supplied_model(spark, folder).classify(latest).select("source_file", "line_no", "topic"))
    named = F.from_json("line", "categories array<string>")["categories"]
    given = (lines.select("source_file", "line_no", F.array_distinct(F.array_compact(named)).alias("categories"))
             .dropDuplicates(["source_file", "line_no"]))
    pairs = (of_line.join(given, ["source_file", "line_no"]).select("topic", F.explode("categories").alias("category"))
             .groupBy("category", "topic").agg(F.count("*").alias("articles")))
    of_category = pairs.groupBy("category").agg(F.sum("articles").alias("_all"))
    return pairs.join(of_category, "category").select("category", "topic", "articles",
                                                      (F.col("articles") / F.col("_all")).alias("share"))


BUILD_PAGE_TABLE_SQL = f"""
WITH article AS (
  SELECT x.id, x.title, length(x.text) AS text_length, t.topic
  FROM ({_LATEST_SQL}) x JOIN (SELECT DISTINCT text, topic FROM ({article_topics_sql()}) c) t ON x.text = t.text),
months AS (
  SELECT page_id, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot FROM (
    SELECT prev_id AS page_id, snapshot FROM ({SILVER_CLICKS_SQL}) a
    UNION ALL SELECT curr_id, snapshot FROM ({SILVER_CLICKS_SQL}) b) u
  GROUP BY page_id)
SELECT coalesce(d.page_id, a.id) AS page_id, coalesce(c.title, a.title) AS title, topic,
       CAST(text_length AS INTEGER) AS text_length, coalesce(in_clicks, 0) AS in_clicks,
       coalesce(out_clicks, 0) AS out_clicks, first_snapshot, last_snapshot
FROM ({PAGE_DEGREE_SUMMARY_SQL}) d JOIN ({CANONICAL_TITLES_SQL}) c USING (page_id) JOIN months USING (page_id)
FULL JOIN article a ON a.id = d.page_id
"""


def build_page_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per page with its title, topic, text length, clicks and months,
    written as a table for dashboards."""
    silver = silver_clicks(spark, folder)
    latest = topics.latest_revisions(silver_article_detail(spark, folder))
    articles = (supplied_model(spark, folder).classify(latest).select("source_file", "line_no", "topic", "length")
                .join(latest.select("source_file", "line_no", "id", "title"), ["source_file", "line_no"])
                .select(F.col("id").alias("page_id"), F.col("title").alias("_title"), "topic",
                        F.col("length").alias("text_length")))
    months = titles.page_titles(silver).groupBy("page_id").agg(
        F.min("snapshot").alias("first_snapshot"), F.max("snapshot").alias("last_snapshot"))
    pages = (popularity.page_degree_summary(silver).join(titles.canonical_titles(silver).drop("snapshot"), "page_id")
             .join(months, "page_id").join(articles, "page_id", "full"))
    none = F.lit(0).cast("long")
    return write_table(spark, pages.select(
        "page_id", F.coalesce("title", "_title").alias("title"), "topic", "text_length",
        F.coalesce("in_clicks", none).alias("in_clicks"), F.coalesce("out_clicks", none).alias("out_clicks"),
        "first_snapshot", "last_snapshot"), "pages", output)
