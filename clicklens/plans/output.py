"""Writing a job's result table and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.session import scratch_path
from clicklens.sources.parquet import write_parquet


def write_table(spark: SparkSession, df: DataFrame, name: str, output: str | None = None,
                mode: str = "overwrite", n_files: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``output`` (a fresh folder under the shared
    checkpoint folder when not given) and return the table read back, so
    later steps start from the written files instead of the lineage."""
    path = output or scratch_path(spark, name)
    write_parquet(df, path, mode=mode, n_files=n_files)
    return spark.read.parquet(path)
