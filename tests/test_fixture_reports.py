"""End-to-end reports on the hand-checked fixture."""

import pytest

from clicklens.operators import  topics


def test_repeat_rows_large_counts(spark):
    from clicklens.operators.expand import repeat_rows
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 25), ("d", 10)], "k string, c long")
    got = repeat_rows(df, "c", block=10).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"a": 3, "c": 25, "d": 10}
