"""The whole batch in one entry point: health check, raw dumps to bronze,
bronze to silver, then every report written as a table.

Each layer is finished (written) before the next starts, and every write
overwrites its own folder, so a rerun after a stop at any point rebuilds
the same tables from the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import cleaning, long_tail, popularity, topics, transitions
from clicklens.operators.words import health_check
from clicklens.sources.articles import ingest_articles, read_article_dumps
from clicklens.sources.clickstream import ingest_clickstream
from clicklens.sources.parquet import write_parquet


def full_refresh(spark: SparkSession, click_delivery_path: str, article_dump_path: str,
                 word_vectors: DataFrame, topic_labels: DataFrame, output_root: str, n_files: int = 2,
                 delimiter: str = "\t", header: bool = True) -> DataFrame:
    """Run the batch and return ``(table, rows)`` for every written table.

    ``click_delivery_path`` holds the clickstream dumps, whose fields are
    separated by ``delimiter``, below a header line if ``header`` is set.
    ``article_dump_path`` holds the JSON-lines article dumps. Tables are written under
    ``output_root``, bronze ones as ``n_files`` files.
    """
    root = output_root.rstrip("/")
    health_check(spark)

    def path(name: str) -> str:
        return f"{root}/{name}"

    bronze_clicks = ingest_clickstream(spark, click_delivery_path, path("bronze_clickstream"),
                                       n_files=n_files, mode="overwrite", delimiter=delimiter, header=header)
    bronze_articles = ingest_articles(spark, read_article_dumps(spark, article_dump_path), path("bronze_articles"),
                                      malformed_path=path("quarantine_article_lines"),
                                      n_files=n_files, mode="overwrite")

    def write(name: str, df: DataFrame) -> DataFrame:
        write_parquet(df, path(name), mode="overwrite")
        return spark.read.parquet(path(name))

    silver_clicks = write("silver_clickstream", cleaning.clean_clickstream(bronze_clicks))
    detail = write("silver_articles_detail", cleaning.clean_articles_detail(bronze_articles))
    write("silver_articles", detail.select(*cleaning.SILVER_ARTICLE_COLUMNS))

    write("top_sources", popularity.top_sources(silver_clicks))
    write("top_destinations", popularity.top_destinations(silver_clicks))
    write("long_tail", long_tail.long_tail(silver_clicks))
    model = topics.TopicModel(word_vectors, topic_labels)
    classified = write("article_topics_by_line", model.classify(detail))
    write("topic_length_stats", topics.length_stats(classified))
    trans = write("topic_transitions", transitions.topic_transitions(silver_clicks, classified))
    write("transition_matrix", transitions.transition_matrix(trans, model.topics))

    reported = ["bronze_clickstream", "bronze_articles", "silver_clickstream", "silver_articles",
                "top_sources", "top_destinations", "long_tail", "topic_length_stats",
                "topic_transitions", "transition_matrix"]
    counts = [(name, spark.read.parquet(path(name)).count()) for name in reported]
    return spark.createDataFrame(counts, "table string, rows bigint")
