"""Intermediate tables, and turning links between representatives into groups
of rows."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.graph import connected_components
from clicklens.session import scratch_path

#: Frees an execution's shuffle files at its end instead of at some later
#: garbage collection.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Tables written since the innermost ``settled`` began.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def _written(df: DataFrame, name: str) -> tuple[str, DataFrame]:
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return path, spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Written to the shared folder and read again: later steps neither repeat
    the work nor depend on the executors that did it."""
    path, table = _written(df, name)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    return table


def settled(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns, stored; the tables that it stored on the way are
    removed, so nothing else that it made may be used afterwards."""
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        path, table = _written(make(), name)
    finally:
        _steps.reset(outer)
        for step in steps:
            folder = spark._jvm.org.apache.hadoop.fs.Path(step)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    if (around := _steps.get()) is not None:
        around.append(path)
    return table


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for all ids in the ``(a, b)`` links; the component
    is its smallest id."""
    return connected_components(links).select(F.col("page_id").alias("id"), "component")
