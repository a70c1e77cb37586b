"""Turning a counted row back into that many rows without one giant array.

A row carrying a count ``c`` (copies of a line, article rows per id) is first
split into ``ceil(c / block)`` block rows, which are spread over the cluster,
and only then expanded; no task builds an array longer than ``block`` or
expands more than its share, even when one row stands for a third of all
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 100_000


def repeat_rows(df: DataFrame, count_col: str, block: int = BLOCK) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below 1
    disappear); the count column is dropped.

    Rows are cut into blocks of at most ``block`` (one block for almost all
    rows) and dealt round-robin over the cluster in one shuffle of the narrow
    counted rows, before anything is expanded.
    """
    c = F.col(count_col)
    blocks = (df.where(c >= 1)
              .withColumn("_b", F.explode(F.sequence(F.lit(0).cast("long"),
                                                     F.floor((c - 1) / F.lit(block)).cast("long"))))
              .withColumn(count_col, F.least(F.lit(block).cast("long"), c - F.col("_b") * F.lit(block)))
              .drop("_b"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (blocks.repartition(parts)
            .withColumn("_r", F.explode(F.sequence(F.lit(1).cast("long"), c)))
            .drop("_r", count_col))
