"""Popularity reports over the silver clickstream: most frequent pages, click
sums, degrees, monthly totals, referrer classes, trends and edge churn.

All of them are aggregations with map-side partial aggregation, so a hub page
that sources a large share of all lines is combined inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.values import (clicks_or_zero, digits_only, is_int_id,
                                        next_month, parse_count, trim_spaces)
from clicklens.operators.ranking import top_k, top_k_per_group
from clicklens.session import shared_dir


def page_counts(silver: DataFrame, side: str) -> DataFrame:
    """Edge rows per ``(id, title)`` on one side of the edges: ``prev``
    (sources) or ``curr`` (destinations)."""
    if side not in ("prev", "curr"):
        raise ValueError("side must be 'prev' or 'curr'")
    return silver.groupBy(f"{side}_id", f"{side}_title").agg(F.count(F.lit(1)).alias(f"count_{side}_id"))


def top_pages(silver: DataFrame, side: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ``(id, title)`` pairs on one side of the edges.

    Rows are counted, not clicks, so this is out- or in-degree including
    repeated edges; one id with two titles forms two groups. Ties go to the
    smaller id, then title.
    """
    return most_frequent(page_counts(silver, side), side, k)


def most_frequent(counts: DataFrame, side: str, k: int = 10) -> DataFrame:
    """The ``k`` largest of ``page_counts``."""
    idc, title, cnt = f"{side}_id", f"{side}_title", f"count_{side}_id"
    ranked = top_k(counts, k, [F.col(cnt).desc(), F.col(idc).asc(), F.col(title).asc()])
    return ranked.select("rank", idc, title, cnt)


def top_sources(silver: DataFrame, k: int = 10) -> DataFrame:
    return top_pages(silver, "prev", k)


def top_destinations(silver: DataFrame, k: int = 10) -> DataFrame:
    return top_pages(silver, "curr", k)


def destination_clicks(silver: DataFrame) -> DataFrame:
    """Sum of valid click counts per destination id, over all months."""
    return (silver.groupBy("curr_id")
            .agg(F.sum(clicks_or_zero("n")).alias("clicks")))


def top_destinations_by_clicks(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` destination ids receiving the most clicks over all months."""
    ranked = top_k(destination_clicks(silver), k, [F.col("clicks").desc(), F.col("curr_id").asc()])
    return ranked.select("rank", "curr_id", "clicks")


def page_degree_summary(silver: DataFrame) -> DataFrame:
    """Per page id: edge rows and clicks leaving and entering it."""
    clicks = clicks_or_zero("n")
    out_side = silver.select(F.col("prev_id").alias("page_id"), F.lit(1).alias("o"),
                             F.lit(0).alias("i"), clicks.alias("oc"), F.lit(0).cast("long").alias("ic"))
    in_side = silver.select(F.col("curr_id").alias("page_id"), F.lit(0).alias("o"),
                            F.lit(1).alias("i"), F.lit(0).cast("long").alias("oc"), clicks.alias("ic"))
    return (out_side.unionByName(in_side).groupBy("page_id")
            .agg(F.sum("o").cast("long").alias("out_edges"), F.sum("i").cast("long").alias("in_edges"),
                 F.sum("oc").alias("out_clicks"), F.sum("ic").alias("in_clicks")))


def monthly_click_totals(silver: DataFrame) -> DataFrame:
    """Per snapshot: edge rows, valid clicks and distinct destination ids."""
    return (silver.groupBy("snapshot")
            .agg(F.count(F.lit(1)).alias("edges"),
                 F.sum(clicks_or_zero("n")).alias("clicks"),
                 F.countDistinct("curr_id").alias("destinations")))


def click_type_summary(silver: DataFrame) -> DataFrame:
    """Per snapshot and link type: edge rows and valid clicks."""
    return (silver.groupBy("snapshot", "type")
            .agg(F.count(F.lit(1)).alias("edges"), F.sum(clicks_or_zero("n")).alias("clicks")))


# Referrer classes of the dump's pseudo titles.
SOURCE_CLASSES = {
    "other-search": "search",
    "other-external": "external",
    "other-empty": "empty",
    "other-internal": "other",
    "other-other": "other",
}


def source_class(prev_title) -> F.Column:
    """search, external, empty, other or internal, from a referrer title."""
    t = trim_spaces(prev_title)
    expr = None
    for title, cls in SOURCE_CLASSES.items():
        expr = (F.when(t == title, F.lit(cls)) if expr is None
                else expr.when(t == title, F.lit(cls)))
    return expr.otherwise(F.lit("internal"))


def _raw_destination_rows(bronze: DataFrame) -> DataFrame:
    """Raw rows whose destination id repairs to a valid int id and whose count
    is a valid 32-bit number; no null drop."""
    return (bronze.withColumn("curr_id", digits_only("curr_id"))
            .withColumn("n", parse_count("n"))
            .where(is_int_id("curr_id") & F.col("n").isNotNull()))


def referrer_mix(bronze: DataFrame) -> DataFrame:
    """Per destination, clicks and share by referrer class.

    One aggregation per destination computes every class's sum and the page
    total together; the class rows are then unpivoted, so the share needs no
    second shuffle.
    """
    rows = _raw_destination_rows(bronze).withColumn("source_class", source_class("prev_title"))
    classes = sorted(set(SOURCE_CLASSES.values()) | {"internal"})
    aggs = []
    for cls in classes:
        hit = F.col("source_class") == cls
        aggs += [F.sum(F.when(hit, F.col("n").cast("long"))).alias(f"c_{cls}"),
                 F.count(F.when(hit, 1)).alias(f"r_{cls}")]
    per_page = rows.groupBy("curr_id").agg(F.sum(F.col("n").cast("long")).alias("total"), *aggs)
    entries = F.array(*[F.struct(F.lit(cls).alias("source_class"), F.col(f"c_{cls}").alias("clicks"),
                                 F.col(f"r_{cls}").alias("rows")) for cls in classes])
    return (per_page.select("curr_id", "total", F.explode(entries).alias("e"))
            .where(F.col("e.rows") > 0)
            .select("curr_id", F.col("e.source_class").alias("source_class"),
                    F.col("e.clicks").alias("clicks"),
                    F.when(F.col("total") != 0, F.col("e.clicks") / F.col("total")).alias("share")))


def external_entry_pages(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages most often entered from search engines and external sites."""
    rows = (_raw_destination_rows(bronze)
            .where(trim_spaces("prev_title").isin("other-search", "other-external")))
    sums = rows.groupBy("curr_id").agg(F.sum(F.col("n").cast("long")).alias("clicks"))
    return top_k(sums, k, [F.col("clicks").desc(), F.col("curr_id").asc()]).select("rank", "curr_id", "clicks")


def top_referrers_per_page(silver: DataFrame, k: int = 3) -> DataFrame:
    """For every destination, the ``k`` source ids sending it the most clicks."""
    sums = silver.groupBy("curr_id", "prev_id").agg(F.sum(clicks_or_zero("n")).alias("clicks"))
    ranked = top_k_per_group(sums, ["curr_id"], k, [F.col("clicks").desc(), F.col("prev_id").asc()])
    return ranked.select("curr_id", "rank", "prev_id", "clicks")


def _after_first(months: DataFrame) -> DataFrame:
    """Rows of a table with one row per month, without the earliest month."""
    first = F.min("snapshot").over(Window.partitionBy(F.lit(1)))
    return months.withColumn("_first", first).where(F.col("snapshot") > F.col("_first")).drop("_first")


def trending_pages(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` destinations whose clicks grew most over the
    month before (a page absent in a month counts 0 there)."""
    shared_dir(silver.sparkSession)
    # Kept, as both the changes and the list of months are drawn from it.
    monthly = silver.groupBy("snapshot", "curr_id").agg(F.sum(clicks_or_zero("n")).alias("c")).checkpoint()
    # Each month's sums count for the month itself and, as the previous
    # month's, for the next; one aggregation lines them up.
    none = F.lit(0).cast("long")
    roles = F.array(F.struct("snapshot", F.col("c").alias("clicks"), none.alias("prev_clicks")),
                    F.struct(next_month("snapshot").alias("snapshot"), none.alias("clicks"),
                             F.col("c").alias("prev_clicks")))
    both = (monthly.select("curr_id", F.inline(roles)).groupBy("snapshot", "curr_id")
            .agg(F.sum("clicks").alias("clicks"), F.sum("prev_clicks").alias("prev_clicks")))
    changes = (both.join(_after_first(monthly.select("snapshot").distinct()), "snapshot")
               .withColumn("change", F.col("clicks") - F.col("prev_clicks")))
    ranked = top_k_per_group(changes, ["snapshot"], k, [F.col("change").desc(), F.col("curr_id").asc()])
    return ranked.select("snapshot", "rank", "curr_id", "clicks", "prev_clicks", "change")


def edge_churn(silver: DataFrame) -> DataFrame:
    """Per month (except the earliest): distinct edges, and how many are new,
    kept or gone relative to the month before."""
    # Every edge is flagged 1 in its own month and 2 in the month after it.
    roles = F.array(F.struct("snapshot", F.lit(1).alias("flag")),
                    F.struct(next_month("snapshot").alias("snapshot"), F.lit(2).alias("flag")))
    flags = (silver.select("prev_id", "curr_id", F.inline(roles)).groupBy("snapshot", "prev_id", "curr_id")
             .agg(F.bit_or("flag").alias("flag")))
    per_month = (flags.groupBy("snapshot")
                 .agg(F.count(F.when(F.col("flag") != 2, 1)).alias("edges"),
                      F.count(F.when(F.col("flag") == 1, 1)).alias("new_edges"),
                      F.count(F.when(F.col("flag") == 3, 1)).alias("kept_edges"),
                      F.count(F.when(F.col("flag") == 2, 1)).alias("gone_edges")))
    return _after_first(per_month.where("edges > 0"))


def monthly_top_destinations(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` destination ids receiving the most valid clicks,
    ties by id."""
    sums = silver.groupBy("snapshot", "curr_id").agg(F.sum(clicks_or_zero("n")).alias("clicks"))
    ranked = top_k_per_group(sums, ["snapshot"], k, [F.col("clicks").desc(), F.col("curr_id").asc()])
    return ranked.select("snapshot", "rank", "curr_id", "clicks")


def reciprocal_click_share(silver: DataFrame) -> DataFrame:
    """Per month: total valid clicks, clicks on edges whose reverse edge also
    has positive clicks that month, and their share. A page that links to
    itself is its own reverse edge.

    Edges are summed per ``(month, a, b)`` first; the reverse lookup is an
    equi-join of that table with itself on swapped ids, one row to one row.
    """
    n = parse_count("n")
    w = (silver.select("snapshot", F.col("prev_id").alias("a"), F.col("curr_id").alias("b"), n.alias("n"))
         .where(F.col("n").isNotNull())
         .groupBy("snapshot", "a", "b").agg(F.sum(F.col("n").cast("long")).alias("w")))
    reverse = w.where(F.col("w") > 0).select("snapshot", F.col("b").alias("a"), F.col("a").alias("b"),
                                             F.lit(True).alias("has_reverse"))
    flagged = w.join(reverse, ["snapshot", "a", "b"], "left")
    per_month = (flagged.groupBy("snapshot")
                 .agg(F.sum("w").alias("clicks"),
                      F.coalesce(F.sum(F.when(F.col("has_reverse"), F.col("w"))), F.lit(0).cast("long"))
                      .alias("reciprocal_clicks")))
    return per_month.withColumn(
        "share", F.when(F.col("clicks") != 0, F.col("reciprocal_clicks") / F.col("clicks")))


def requested_missing_pages(bronze: DataFrame, articles: DataFrame) -> DataFrame:
    """Titles behind links to pages that do not exist, with the clicks they
    got and the number of pages that link to them. ``bronze`` are raw rows, as
    such links have no destination id; a title that one of ``articles`` bears
    has been written since and is left out."""
    source = digits_only("prev_id")
    wanted = (bronze.where((trim_spaces("type") == "redlink") & F.col("curr_title").isNotNull())
              .groupBy(trim_spaces("curr_title").alias("title"))
              .agg(F.sum(clicks_or_zero("n")).alias("clicks"),
                   F.countDistinct(F.when(source != "", source)).alias("sources")))
    return wanted.join(articles.select("title"), "title", "left_anti")
