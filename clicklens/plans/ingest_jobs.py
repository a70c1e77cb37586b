"""Getting delivered dumps into bronze: full loads, month-by-month appends
and incremental loads that survive stops."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import tables
from clicklens.sources import files
from clicklens.sources.clickstream import BRONZE_CLICK_COLUMNS, read_clickstream
from clicklens.sources.parquet import write_parquet
from clicklens.session import scratch_path

# Partition column of an incrementally built bronze folder: the delivered
# file each row came from.
DELIVERY = "delivery"


def append_by_snapshot(spark: SparkSession, rows: DataFrame, output: str, mode: str = "append") -> DataFrame:
    """Write ``rows`` to ``output`` one monthly snapshot at a time, in
    ascending order; returns the folder read back. ``mode`` says what happens
    to a folder that exists already, as for a single write; the months of one
    call always join each other. Only the list of months reaches the driver."""
    if mode == "ignore" and files.exists(spark, output):
        return spark.read.parquet(output)
    months = [r[0] for r in rows.select("snapshot").distinct().orderBy("snapshot").collect()]
    if not months:
        write_parquet(rows, output, mode=mode)
    for i, month in enumerate(months):
        write_parquet(rows.where(F.col("snapshot") == month), output, mode="append" if i else mode)
    return spark.read.parquet(output)


APPEND_CLICKSTREAM_SNAPSHOTS_SQL = "SELECT * FROM click_edges"


def append_clickstream_snapshots(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Bronze clickstream built by appending each month to one folder."""
    rows = tables.click_edges(spark, folder)
    return append_by_snapshot(spark, rows, output or scratch_path(spark, "bronze_clickstream_months"))


def ingested_deliveries(spark: SparkSession, bronze_path: str) -> set[str]:
    """Delivered files already committed to an incremental bronze folder, as
    paths relative to the delivery folder."""
    prefix = f"{DELIVERY}="
    names = files.list_names(spark, bronze_path)
    return {unquote(n[len(prefix):]) for n in names if n.startswith(prefix)}


def ingest_new_clickstream_files(spark: SparkSession, delivery_path: str, bronze_path: str,
                                 cutoff: datetime | None = None, delimiter: str = "\t",
                                 header: bool = True) -> list[str]:
    """Append to bronze every delivered file not yet ingested whose rows were
    delivered (``loaded_at``) at or before ``cutoff``; returns the files
    ingested by this run.

    Each delivered file lands in its own ``delivery=<path>`` partition, named
    by its path below the delivery folder,
    written with dynamic partition overwrite. A partition appears only once
    its file is fully written, so the set of partitions is the record of
    ingested files: a run stopped midway leaves some files recorded and the
    rest absent, and the next run ingests exactly the absent ones.
    """
    delivered = files.list_data_files(spark, delivery_path)
    done = ingested_deliveries(spark, bronze_path)
    todo = [p for p in delivered if files.relative(spark, delivery_path, p) not in done]
    if not todo:
        return []
    def rows(paths: list[str]) -> DataFrame:
        return (read_clickstream(spark, paths, delimiter, header)
                .withColumn(DELIVERY, _delivery_col(spark, delivery_path)))

    if cutoff is not None:
        ready = (rows(todo).groupBy(DELIVERY).agg(F.max("loaded_at").alias("t"))
                 .where(F.col("t") <= F.lit(cutoff)).select(DELIVERY))
        names = {r[0] for r in ready.collect()}
        todo = [p for p in todo if files.relative(spark, delivery_path, p) in names]
        if not todo:
            return []
    # Only the files to ingest are read, and the partitions tell which had rows.
    (rows(todo).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(DELIVERY).parquet(bronze_path))
    return sorted(ingested_deliveries(spark, bronze_path) - done)


def _delivery_col(spark: SparkSession, delivery_path: str):
    """Path of a row's file relative to the delivery folder."""
    base = files.folder_path(spark, delivery_path)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.locate(base, path) + len(base))


def read_incremental_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.parquet(bronze_path).select(*BRONZE_CLICK_COLUMNS)
