"""Upserting streaming results into keyed Parquet tables.

A stateful streaming aggregation in update mode emits, per micro-batch, the
new totals of the keys it changed. ``KeyedSink`` merges those rows into a
``MergedTable``. A delivery is named by its checkpoint and batch id: a batch
replayed after a restart is already in the table's log and is skipped, so each
batch lands exactly once, while a stream that starts over with a new checkpoint
counts as new and its totals replace the older ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.plans.merge import MergedTable

BATCH, RUN = "batch_id", "run"


def run_name(spark: SparkSession, checkpoint: str) -> str:
    """Names the stream that a checkpoint belongs to; later ones sort last."""
    started = (spark.read.option("wholetext", "true").text(f"{checkpoint}/metadata")
               .select(F.unix_millis("_metadata.file_modification_time").alias("at"),
                       F.get_json_object("value", "$.id").alias("id")).first())
    return f"{started['at']:015d}-{started['id']}"


class KeyedSink:
    def __init__(self, spark: SparkSession, root: str, key: list[str], columns: list[str],
                 part: Column | None = None):
        self.table = MergedTable(spark, root, key, [F.col(RUN).desc(), F.col(BATCH).desc()],
                                 part if part is not None else F.lit("all"), columns + [RUN, BATCH])
        self.columns = columns

    def writer(self, checkpoint: str) -> Callable[[DataFrame, int], None]:
        """The function for ``foreachBatch`` of the stream with that checkpoint."""
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            run = run_name(self.table.spark, checkpoint)
            name = f"{run}-batch-{batch_id:012d}"
            self.table.merge(batch.withColumns({RUN: F.lit(run), BATCH: F.lit(batch_id).cast("long"),
                                                "_delivery": F.lit(name)}), [name], file_col="_delivery")
        return write_batch

    def read(self) -> DataFrame | None:
        df = self.table.read()
        return None if df is None else df.select(*self.columns)
