"""A clickstream whose deliveries can be taken back.

Bronze keeps each delivered file in a folder of its own. Silver holds one
current row per month and edge, and beside it the row that each other file
had for the edge. Withdrawing a file drops its rows and makes the best of the
remaining ones current; only the months that the file reached are rewritten.

One version file names all folders of both layers, so each delivery and each
withdrawal happens as a whole or not at all, and a stopped one is repeated.
Folders of earlier versions stay.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens import tables
from clicklens.functions.values import parse_count
from clicklens.operators.cleaning import clean_clickstream
from clicklens.plans.merge_jobs import CLICK_MERGE_COLUMNS, CLICK_MERGE_KEY, clickstream_winner
from clicklens.plans.sql_fragments import SILVER_CLICKS_SQL, VALID_N32
from clicklens.plans.versions import VersionLog
from clicklens.session import scratch_path
from clicklens.sources import files
from clicklens.sources.clickstream import BRONZE_CLICK_SCHEMA

SILVER_SCHEMA = ("snapshot string, prev_id string, curr_id string, type string, n int, prev_title string, "
                 "curr_title string, loaded_at timestamp, source_file string, current boolean")


class ClickLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = VersionLog(spark, f"{self.root}/_log")

    def state(self) -> dict:
        """``bronze``: folder by delivered file; ``silver``: folder by month;
        ``withdrawn``: files that were taken back."""
        return self.log.latest() or {"version": 0, "bronze": {}, "silver": {}, "withdrawn": []}

    def _read(self, folders: list[str], schema) -> DataFrame:
        return (self.spark.read.schema(schema).parquet(*folders) if folders
                else self.spark.createDataFrame([], schema))

    def bronze(self) -> DataFrame:
        return self._read(sorted(self.state()["bronze"].values()), BRONZE_CLICK_SCHEMA)

    def silver(self) -> DataFrame:
        """One row per month and edge."""
        rows = self._read(sorted(self.state()["silver"].values()), SILVER_SCHEMA)
        return rows.where("current").select(*CLICK_MERGE_COLUMNS[:-1])

    def _write(self, rows: DataFrame, by: str) -> dict[str, str]:
        """Write ``rows`` in one folder per value of ``by``."""
        target = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.withColumn("_part", F.col(by)).write.mode("error").partitionBy("_part").parquet(target)
        names = [n for n in files.list_names(self.spark, target) if n.startswith("_part=")]
        return {unquote(n.split("=", 1)[1]): f"{target}/{n}" for n in names}

    def _settle(self, silver: dict[str, str], months: list[str], new: DataFrame, gone: list[str]) -> dict[str, str]:
        """The folders of silver after ``months`` gained rows or lost those of
        the files ``gone``."""
        old = self._read([silver[m] for m in months if m in silver], SILVER_SCHEMA)
        rows = old.where(~F.col("source_file").isin(gone)).select(*CLICK_MERGE_COLUMNS).unionByName(new)
        # "<= 1" keeps one row per edge and file before anything is shuffled.
        of_file = Window.partitionBy(*CLICK_MERGE_KEY, "source_file").orderBy(*clickstream_winner())
        of_edge = Window.partitionBy(*CLICK_MERGE_KEY).orderBy(*clickstream_winner(), "source_file")
        settled = (rows.withColumn("_r", F.row_number().over(of_file)).where("_r <= 1").drop("_r")
                   .withColumn("current", F.row_number().over(of_edge) == 1))
        kept = {m: folder for m, folder in silver.items() if m not in months}
        return kept | (self._write(settled, "snapshot") if months else {})

    def deliver(self, rows: DataFrame, again: bool = False) -> list[str]:
        """Take the bronze ``rows`` of files not taken yet; returns their
        names. Withdrawn files stay out unless they are delivered ``again``."""
        state = self.state()
        known = {*state["bronze"]} | (set() if again else {*state["withdrawn"]})
        names = sorted({r[0] for r in rows.select("source_file").distinct().collect()} - known)
        if not names:
            return []
        new = self._write(rows.where(F.col("source_file").isin(names)), "source_file")
        cleaned = (clean_clickstream(self._read(list(new.values()), BRONZE_CLICK_SCHEMA))
                   .withColumn("n", parse_count("n")).where(F.col("n").isNotNull()).select(*CLICK_MERGE_COLUMNS))
        months = [r[0] for r in cleaned.select("snapshot").distinct().collect()]
        self.log.commit({"version": state["version"] + 1, "bronze": state["bronze"] | new,
                         "silver": self._settle(state["silver"], months, cleaned, []),
                         "withdrawn": sorted({*state["withdrawn"]} - {*names})})
        return names

    def withdraw(self, names: list[str]) -> list[str]:
        """Take back delivered files; returns those that were there. Names
        that were never delivered change nothing."""
        state = self.state()
        gone = sorted({*names} & {*state["bronze"]})
        if not gone:
            return []
        taken = self._read([state["bronze"][n] for n in gone], BRONZE_CLICK_SCHEMA)
        months = [r[0] for r in taken.select("snapshot").distinct().collect() if r[0] in state["silver"]]
        self.log.commit({"version": state["version"] + 1,
                         "bronze": {n: folder for n, folder in state["bronze"].items() if n not in gone},
                         "silver": self._settle(state["silver"], months, self._read([], SILVER_SCHEMA).drop("current"), gone),
                         "withdrawn": sorted({*state["withdrawn"], *gone})})
        return gone


WITHDRAW_CLICKSTREAM_FILES_SQL = f"""
SELECT snapshot, prev_id, curr_id, type, n, prev_title, curr_title, loaded_at FROM (
  SELECT snapshot, prev_id, curr_id, type, {VALID_N32} AS n, prev_title, curr_title, loaded_at,
         row_number() OVER (PARTITION BY snapshot, prev_id, curr_id, type
                            ORDER BY loaded_at DESC, {VALID_N32} DESC, prev_title, curr_title) AS r
  FROM ({SILVER_CLICKS_SQL}) s WHERE {VALID_N32} IS NOT NULL AND source_file NOT LIKE '%-fix.tsv') x
WHERE r = 1
"""


def withdraw_clickstream_files(spark: SparkSession, folder: str, names: list[str] | None = None,
                               root: str | None = None) -> DataFrame:
    """The merged clickstream after all files were delivered and ``names``
    withdrawn; by default, every correction file."""
    ledger = ClickLedger(spark, root or scratch_path(spark, "click_ledger"))
    ledger.deliver(tables.click_edges(spark, folder))
    ledger.withdraw([n for n in ledger.state()["bronze"] if n.endswith("-fix.tsv")] if names is None else names)
    return ledger.silver()
