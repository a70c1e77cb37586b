"""Bronze to silver: cleaning rules, quarantine of rejected rows, quality
counts and de-duplication.

Every rule is a narrow projection or filter, so cleaning runs in one pass over
the bronze files with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.values import DUMP_FIELDS, digits_only, is_int_id, trim_spaces
from clicklens.sources.articles import parse_article_lines
from clicklens.sources.clickstream import BRONZE_CLICK_COLUMNS

SILVER_CLICK_COLUMNS = BRONZE_CLICK_COLUMNS
SILVER_ARTICLE_COLUMNS = ["id", "text", "title"]

# Reasons a clickstream line is rejected, in the order the rules apply.
CLICK_REJECT_REASONS = ("null_field", "bad_prev_id", "bad_curr_id")
# Reasons an article line is rejected, in the order the rules apply.
ARTICLE_REJECT_REASONS = ("malformed", "null_field", "bad_id")


def _any_null(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def click_reject_reason(required=DUMP_FIELDS) -> Column:
    """First cleaning rule a clickstream row fails, NULL when it is kept."""
    return (F.when(_any_null(required), F.lit("null_field"))
            .when(~is_int_id(digits_only("prev_id")), F.lit("bad_prev_id"))
            .when(~is_int_id(digits_only("curr_id")), F.lit("bad_curr_id")))


def clean_clickstream(bronze: DataFrame, required=DUMP_FIELDS) -> DataFrame:
    """Silver clickstream rows.

    In order: drop rows with NULL in any required field; reduce both ids to
    their ASCII digits; keep rows whose ids are non-empty and fit a 32-bit int
    (leading zeros kept); trim U+0020 spaces from the six dump fields. Other
    columns pass through and repeated rows stay repeated.
    """
    ids = {"prev_id": digits_only("prev_id"), "curr_id": digits_only("curr_id")}
    kept = (bronze.where(~_any_null(required))
            .withColumns(ids)
            .where(is_int_id("prev_id") & is_int_id("curr_id")))
    return kept.withColumns({c: trim_spaces(c) for c in DUMP_FIELDS})


def quarantine_click_lines(bronze: DataFrame) -> DataFrame:
    """Every clickstream row that cleaning drops, unchanged, with ``reason``."""
    return (bronze.withColumn("reason", click_reject_reason())
            .where(F.col("reason").isNotNull()))


def _article_reason() -> Column:
    return (F.when(~F.col("is_object"), F.lit("malformed"))
            .when(_any_null(["id", "title", "text", "url"]), F.lit("null_field"))
            .when(~is_int_id(digits_only("id")), F.lit("bad_id")))


def clean_articles_detail(bronze: DataFrame) -> DataFrame:
    """Silver articles keeping their lineage columns.

    In order: drop rows with NULL id, title, text or url; reduce ``id`` to its
    ASCII digits and keep it when non-empty and within a 32-bit int; trim
    U+0020 spaces from title and text. Any other bronze columns (revision,
    file, line) pass through, so later jobs can pick revisions.
    """
    return (bronze.where(~_any_null(["id", "title", "text", "url"]))
            .withColumn("id", digits_only("id"))
            .where(is_int_id("id"))
            .withColumns({"title": trim_spaces("title"), "text": trim_spaces("text")}))


def clean_articles(bronze: DataFrame) -> DataFrame:
    """Silver articles: ``id, text, title``; revisions and repeats all stay."""
    return clean_articles_detail(bronze).select(*SILVER_ARTICLE_COLUMNS)


def quarantine_article_lines(lines: DataFrame) -> DataFrame:
    """Every raw article line that yields no silver article, with ``reason``:
    malformed, null_field or bad_id, the first that applies."""
    return (parse_article_lines(lines)
            .withColumn("reason", _article_reason())
            .where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "line", "reason"))


def cleaning_quality_report(click_bronze: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file of either dump: lines read, kept and rejected by
    each rule. ``lines = kept + malformed + null_field + bad_id``."""
    def counts(df: DataFrame, dataset: str) -> DataFrame:
        r = F.col("reason")
        return (df.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(r.isNull(), 1)).alias("kept"),
                     F.count(F.when(r == "malformed", 1)).alias("malformed"),
                     F.count(F.when(r == "null_field", 1)).alias("null_field"),
                     F.count(F.when(r.isin("bad_id", "bad_prev_id", "bad_curr_id"), 1)).alias("bad_id"))
                .select(F.lit(dataset).alias("dataset"), "source_file", "lines", "kept",
                        "malformed", "null_field", "bad_id"))

    clicks = click_bronze.select("source_file", click_reject_reason().alias("reason"))
    articles = (parse_article_lines(lines.select("source_file", "line_no", "line"))
                .select("source_file", _article_reason().alias("reason")))
    return counts(clicks, "clickstream").unionByName(counts(articles, "articles"))


def dedup_click_lines(bronze: DataFrame) -> DataFrame:
    """One row per distinct line, all columns compared, NULL equal to NULL.

    Lines are dealt out evenly first, as a well compressed file holds far more
    of them than one task should keep in memory. Each task then collapses its
    copies, so a line delivered many times never gathers in one place.
    """
    dealt = bronze.withColumn("_row", F.monotonically_increasing_id()).repartition("_row").drop("_row")
    return dealt.dropDuplicates()
