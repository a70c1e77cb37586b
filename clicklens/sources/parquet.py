"""Parquet sink with an explicit file count and save mode."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicklens.session import scratch_path
from clicklens.sources import files

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def _gathered(stored: DataFrame, n: int) -> DataFrame:
    """A stored table in ``n`` partitions, without a shuffle if it has as many."""
    return stored.coalesce(n) if stored.rdd.getNumPartitions() >= n else stored.repartition(n)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  n_files: int | None = None) -> None:
    """Write ``df`` as Parquet.

    ``n_files`` gathers the rows in that many files without any key (fewer if
    there are fewer rows), as the bronze layer expects; with ``None`` the
    existing partitioning is written as it is.
    ``mode`` is one of overwrite, append, ignore, error.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    spark = df.sparkSession
    if not n_files or (mode not in ("overwrite", "append") and files.exists(spark, path)):
        df.write.mode(mode).parquet(path)
        return
    # A file is written by one task. All tasks do the work on the rows first
    # and store them compactly, so the few last ones only copy columns.
    parts = scratch_path(spark, "file_parts")
    df.write.option("compression", "zstd").parquet(parts)
    _gathered(spark.read.schema(df.schema).parquet(parts), n_files).write.mode(mode).parquet(path)
    files.remove_folder(spark, parts)
