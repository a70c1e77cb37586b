"""Removing repeated lines keeps few of them in the memory of one task."""

from clicklens.operators.cleaning import dedup_click_lines


def test_lines_are_dealt_out_before_copies_are_collapsed(spark):
    lines = spark.range(1000, numPartitions=1).selectExpr("CAST(id % 10 AS STRING) AS prev_id", "IF(id % 2 = 0, NULL, 'x') AS n")
    found = dedup_click_lines(lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")  # the lowest exchange stands below every aggregate
    assert sorted(tuple(r) for r in found.collect()) == [(str(i), "x" if i % 2 else None) for i in range(10)]
