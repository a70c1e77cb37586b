"""Prepares a corpus for training in four stages.

Each stage takes the documents that the one before kept, and each result is
written before the next stage reads it, so a stopped run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import jobs
from clicklens.llm.language_id import identify
from clicklens.llm.links import stored
from clicklens.llm.repeated_passages import remove_repeated_passages
from clicklens.llm.shingle_join import near_duplicate_groups
from clicklens.llm.short_passages import remove_short_passages
from clicklens.session import scratch_path
from clicklens.tables import read_table


def _set_aside(docs: DataFrame) -> DataFrame:
    """All columns but the text under names that no operator gives to its own."""
    return docs.select("text", *(F.col(f"`{c}`").alias(f"document {c}") for c in docs.columns if c != "text"))


def _brought_back(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*("text" if c == "text" else F.col(f"`document {c}`").alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model recognises; texts without a letter
    and texts that resemble no language go. A corpus without language labels
    teaches no language, so all its documents stay."""
    model = jobs.learn_languages(docs)
    if not model.languages:
        return docs
    judged = identify(_set_aside(docs), model)
    return _brought_back(judged.where(~F.col("rejected")), docs)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id.
    Rows are told apart by a number of their own, as ids may repeat or lack."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows, key="_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
            .agg(first.alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts in which every passage that documents share stands only once: 200
    bytes, or 50 words if these are so short that they take up less.
    Characters that a cut splits go as a whole; documents of which nothing is
    left go."""
    rows = stored(_set_aside(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    kept = remove_repeated_passages(rows, whole_characters=True, keep_first_by="row")
    kept = stored(kept.withColumn("text", F.col("kept").cast("string")).select(*rows.columns), "texts-without-repeats")
    kept = remove_short_passages(kept, "row").where(F.length("text") > 0)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("document n_chars", F.length("text").cast("long"))
    return _brought_back(kept, docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2,048 tokens."""
    return jobs.pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_per_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
