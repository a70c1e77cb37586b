"""Sizing the micro-batches of a stream that has files waiting."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clicklens.sources import files


def files_per_batch(spark: SparkSession, delivery_path: str, least: int, batches: int = 8) -> int:
    """How many files a micro-batch should take so that those delivered so far
    need about ``batches`` of them, but at least ``least``.

    Every micro-batch commits its state and rewrites the table partitions that
    it touches. With a fixed number of files, that work would grow with the
    square of the backlog; this way it grows with the backlog itself.
    """
    return max(least, -(-len(files.list_data_files(spark, delivery_path)) // batches))
