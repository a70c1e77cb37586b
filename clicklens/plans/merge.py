"""Keyed tables merged one delivery at a time, on plain Parquet.

A table is a set of partition folders plus a log of versions. Each version
is one small JSON file naming the current folder of every partition and the
delivered files merged so far; creating that file (never overwriting it) is
the commit. A merge reads only the partitions the new rows touch, picks the
winning row per key, writes fresh folders for those partitions and commits a
new version; untouched partitions are shared with the previous version.

So a merge is atomic (a stop before the commit leaves the last version
intact, and the rerun redoes it), a re-delivered file is a no-op (it is in
the log), and a restart resumes at the first file not yet logged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.plans.versions import VersionLog
from clicklens.sources import files

PART = "part"


class MergedTable:
    def __init__(self, spark: SparkSession, root: str, key: list[str], winner: list[Column],
                 part: Column, columns: list[str]):
        """``key``: columns identifying a row; ``winner``: ordering whose
        first row wins among rows of one key; ``part``: expression of a row's
        partition (a key must map to one partition); ``columns``: the stored
        columns."""
        self.spark, self.root, self.key, self.winner = spark, root.rstrip("/"), key, winner
        self.part, self.columns = part, columns
        self.log = VersionLog(spark, f"{self.root}/_log")

    # ---------------------------------------------------------------- log
    def state(self) -> dict:
        return self.log.latest() or {"version": 0, "parts": {}, "files": []}

    def merged_files(self) -> set[str]:
        return set(self.state()["files"])

    # --------------------------------------------------------------- data
    def read(self) -> DataFrame:
        folders = sorted(self.state()["parts"].values())
        if not folders:
            schema = self._schema
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return self.spark.read.parquet(*folders).select(*self.columns)

    _schema = None

    def merge(self, rows: DataFrame, delivered: list[str], file_col: str = "source_file") -> bool:
        """Merge the rows of the ``delivered`` files (named in ``file_col``).
        Returns False when every file was merged before."""
        state = self.state()
        new_files = sorted(set(delivered) - set(state["files"]))
        if not new_files:
            return False
        self._schema = rows.select(*self.columns).schema
        batch = rows.where(F.col(file_col).isin(new_files)).withColumn(PART, self.part.cast("string"))
        batch = batch.persist()
        touched = [r[0] for r in batch.select(PART).distinct().collect()]
        parts = dict(state["parts"])
        if touched:
            old = [parts[p] for p in touched if p in parts]
            merged = batch.select(*self.columns, PART)
            if old:
                existing = (self.spark.read.parquet(*old).select(*self.columns)
                            .withColumn(PART, self.part.cast("string")))
                merged = merged.unionByName(existing)
            w = Window.partitionBy(*self.key).orderBy(*self.winner)
            # "<= 1" lets Spark keep one row per key in every map task before
            # the shuffle, so a key repeated by many copies stays cheap.
            winners = (merged.withColumn("_r", F.row_number().over(w)).where("_r <= 1").drop("_r"))
            target = f"{self.root}/data/{uuid.uuid4().hex}"
            # Written straight from the key-partitioned winners: every task
            # writes its share of each partition, so a month holding a third
            # of the rows is still written by all tasks.
            winners.write.mode("error").partitionBy(PART).parquet(target)
            written = {n.split("=", 1)[1] for n in files.list_names(self.spark, target) if n.startswith(f"{PART}=")}
            for p in touched:
                if p in written:
                    parts[p] = f"{target}/{PART}={p}"
        batch.unpersist()
        self.log.commit({"version": state["version"] + 1, "parts": parts,
                         "files": sorted(set(state["files"]) | set(new_files))})
        return True
