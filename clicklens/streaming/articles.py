"""Streaming the article dump: parse, quarantine, clean and keep the latest
revision per id, batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.operators.cleaning import clean_articles_detail, quarantine_article_lines
from clicklens.plans.merge_jobs import ARTICLE_COLUMNS, article_merge_table
from clicklens.sources.articles import bronze_articles
from clicklens.streaming.sinks import run_name

# A delivered dump line: the file and line it came from, the raw JSON text
# and the delivery time.
DUMP_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])


def read_article_stream(spark: SparkSession, delivery_path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered dump lines as a stream, oldest files first."""
    reader = spark.readStream.schema(DUMP_LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(delivery_path)


class ArticleStreamSink:
    """Per micro-batch: quarantine rejected lines and upsert the cleaned
    rows into the latest-revision table. Both writes are keyed by the
    checkpoint and batch id, so a replayed batch changes nothing."""

    def __init__(self, spark: SparkSession, silver_root: str, quarantine_path: str, checkpoint: str):
        self.spark = spark
        self.table = article_merge_table(spark, silver_root)
        self.quarantine_path, self.checkpoint = quarantine_path, checkpoint

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        name = f"{run_name(self.spark, self.checkpoint)}-batch-{batch_id:012d}"
        lines = lines.persist()
        (quarantine_article_lines(lines).write.mode("overwrite")
         .parquet(f"{self.quarantine_path}/batch={name}"))
        clean = clean_articles_detail(bronze_articles(lines)).select(*ARTICLE_COLUMNS)
        self.table.merge(clean.withColumn("_delivery", F.lit(name)), [name], file_col="_delivery")
        lines.unpersist()

    def latest(self) -> DataFrame:
        return self.table.read().select("id", "title", "text", "rev_id", "rev_ts")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).select("source_file", "line_no", "line", "reason")


def stream_clean_articles(spark: SparkSession, delivery_path: str, silver_root: str, quarantine_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    sink = ArticleStreamSink(spark, silver_root, quarantine_path, checkpoint)
    writer = (read_article_stream(spark, delivery_path, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(sink.write_batch))
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q, sink
