"""Structured Streaming jobs over a clickstream delivery folder.

Every job reads the folder with the declared all-text schema (no inference),
keeps its progress in a checkpoint folder and can be stopped and restarted
at any point: the file source remembers which files it has read, state
stores keep running totals, and sinks commit each micro-batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.values import clicks_or_zero, parse_count
from clicklens.operators.cleaning import clean_clickstream
from clicklens.sources.clickstream import BRONZE_CLICK_SCHEMA, delimited_reader_options
from clicklens.streaming.sinks import KeyedSink

_PARTITIONS = "spark.sql.shuffle.partitions"


def read_click_stream(spark: SparkSession, delivery_path: str, max_files_per_trigger: int | None = None,
                      delimiter: str = "\t", header: bool = True) -> DataFrame:
    """The delivery folder as a stream of raw rows, oldest files first."""
    opts = {k: v for k, v in delimited_reader_options(delimiter, header).items()}
    reader = spark.readStream.schema(BRONZE_CLICK_SCHEMA).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(delivery_path)


def _start_with_few_partitions(spark: SparkSession, writer):
    """A stream keeps the settings that hold when it starts; one that resumes
    keeps those of its checkpoint."""
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(_PARTITIONS, before)


def _run(writer, available_now: bool = True, few_totals: SparkSession | None = None):
    """Start the stream. Name the session as ``few_totals`` when the totals
    kept are few whatever the input: they then spread over one partition per
    core instead of hundreds of near-empty ones, each of which would cost a
    task and a state file in every micro-batch."""
    started = writer.trigger(availableNow=True) if available_now else writer
    q = started.start() if few_totals is None else _start_with_few_partitions(few_totals, started)
    if available_now:
        q.awaitTermination()
    return q


def stream_ingest_clickstream(spark: SparkSession, delivery_path: str, bronze_path: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Append every delivered line to a bronze Parquet folder exactly once
    across restarts (file source plus file sink, both tracked in the
    checkpoint). Returns the streaming query."""
    stream = read_click_stream(spark, delivery_path, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").option("path", bronze_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def destination_clicks_sink(spark: SparkSession, table_root: str) -> KeyedSink:
    return KeyedSink(spark, table_root, ["snapshot", "curr_id"], ["snapshot", "curr_id", "edges", "clicks"],
                     part=F.col("snapshot"))


def stream_destination_clicks(spark: SparkSession, delivery_path: str, table_root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Running edges and clicks per month and destination. Rows of a
    correction file update their own (older) month; totals live in the
    state store and every changed total is upserted into the table."""
    silver = clean_clickstream(read_click_stream(spark, delivery_path, max_files_per_trigger))
    totals = (silver.groupBy("snapshot", "curr_id")
              .agg(F.count(F.lit(1)).alias("edges"), F.sum(clicks_or_zero("n")).alias("clicks")))
    sink = destination_clicks_sink(spark, table_root)
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink.writer(checkpoint)))
    return _run(writer, available_now)


def delivery_deadline(snapshot) -> F.Column:
    """00:00 UTC on the first day of the second month after a snapshot."""
    start = F.to_date(F.concat(F.col(snapshot) if isinstance(snapshot, str) else snapshot, F.lit("-01")))
    # Spelled with an explicit offset, so the instant does not depend on the
    # session time zone.
    text = F.concat(F.date_format(F.add_months(start, 2), "yyyy-MM-dd"), F.lit(" 00:00:00+00:00"))
    return F.to_timestamp(text, "yyyy-MM-dd HH:mm:ssXXX")


def on_time_sink(spark: SparkSession, table_root: str) -> KeyedSink:
    return KeyedSink(spark, table_root, ["snapshot"],
                     ["snapshot", "on_time_edges", "on_time_clicks", "late_edges", "last_delivery"])


def stream_on_time_snapshot_totals(spark: SparkSession, delivery_path: str, table_root: str,
                                   checkpoint: str, max_files_per_trigger: int | None = None,
                                   available_now: bool = True):
    """Per month: edges and clicks delivered on time, and rows that came
    late and are left out. A month is closed once deliveries have moved past
    its deadline; see ``on_time_totals``."""
    silver = clean_clickstream(read_click_stream(spark, delivery_path, max_files_per_trigger))
    on_time = F.col("loaded_at") < delivery_deadline("snapshot")
    n = parse_count("n").cast("long")
    totals = (silver.groupBy("snapshot")
              .agg(F.count(F.when(on_time, 1)).alias("on_time_edges"),
                   F.coalesce(F.sum(F.when(on_time, n)), F.lit(0).cast("long")).alias("on_time_clicks"),
                   F.count(F.when(~on_time, 1)).alias("late_edges"),
                   F.max("loaded_at").alias("last_delivery")))
    sink = on_time_sink(spark, table_root)
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink.writer(checkpoint)))
    return _run(writer, available_now, few_totals=spark)


def on_time_totals(table: DataFrame) -> DataFrame:
    """The totals table with ``closed``: true once any delivery is at or
    past the month's deadline, after which its on-time totals cannot change."""
    now = table.agg(F.max("last_delivery")).first()[0]
    closed = F.lit(now).cast("timestamp") >= delivery_deadline("snapshot") if now else F.lit(False)
    return table.withColumn("closed", F.coalesce(closed, F.lit(False)))


def transitions_sink(spark: SparkSession, table_root: str) -> KeyedSink:
    return KeyedSink(spark, table_root, ["previous_topic", "current_topic"],
                     ["previous_topic", "current_topic", "clicks"])


def stream_topic_transitions(spark: SparkSession, delivery_path: str, topic_counts: DataFrame,
                             table_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Clicks between topics from the streamed clickstream joined to the
    classified articles ``(id, topic, rows)`` as a fixed table."""
    silver = clean_clickstream(read_click_stream(spark, delivery_path, max_files_per_trigger))
    edges = (silver.select("prev_id", "curr_id", parse_count("n").alias("n"))
             .where(F.col("n").isNotNull()))
    cur = topic_counts.select(F.col("id").alias("curr_id"), F.col("topic").alias("current_topic"),
                              F.col("rows").alias("cur_rows"))
    prev = topic_counts.select(F.col("id").alias("prev_id"), F.col("topic").alias("previous_topic"),
                               F.col("rows").alias("prev_rows"))
    joined = edges.join(cur, "curr_id").join(prev, "prev_id", "left")
    weight = F.col("n").cast("long") * F.col("cur_rows") * F.coalesce("prev_rows", F.lit(1).cast("long"))
    totals = joined.groupBy("previous_topic", "current_topic").agg(F.sum(weight).alias("clicks"))
    sink = transitions_sink(spark, table_root)
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink.writer(checkpoint)))
    return _run(writer, available_now, few_totals=spark)
