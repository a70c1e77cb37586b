"""Readers, writers, save modes, incremental ingest and keyed merges."""

import os

import pytest

from clicklens.operators.cleaning import clean_clickstream
from clicklens.sources.articles import bronze_articles, malformed_article_lines
from clicklens.sources import parquet
from clicklens.sources.parquet import write_parquet


def test_rows_are_gathered_in_few_files_without_a_shuffle(spark, scratch):
    rows = spark.range(0, 1000, 1, 8)
    write_parquet(rows, os.path.join(scratch, "many"))
    gathered = parquet._gathered(spark.read.parquet(os.path.join(scratch, "many")), 1)
    assert gathered.rdd.getNumPartitions() == 1
    assert "Exchange" not in gathered._jdf.queryExecution().toString()
    write_parquet(rows, os.path.join(scratch, "few"), n_files=2)
    assert len([f for f in os.listdir(os.path.join(scratch, "few")) if f.endswith(".parquet")]) == 2
    assert spark.read.parquet(os.path.join(scratch, "few")).count() == 1000


def test_only_lines_that_are_one_json_object_become_articles(spark):
    good = ['{"id": 1}', ' {"id": "1", "rev_id": "7"} ', '{}', '{"id": 1, "more": [{"a": "}]"}]}']
    bad = ["", "  ", None, '{"id": 1} junk', '{"id": 1} {"id": 2}', '{"id": 1}, {"id": 2}', "{'id': 1}", '{"id": NaN}',
           '{"id": 1}] [{"id": 2}', '{"id": 1}} {', '{"id": 1}, "w": {"id": 2}', "[]", '[{"id": 1}]', "5", "null", '"x"']
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(good + bad)],
                                  "source_file string, line_no long, line string")
    assert {r.line_no: r.rev_id for r in bronze_articles(lines).collect()} == {0: None, 1: 7, 2: None, 3: None}
    assert malformed_article_lines(lines).count() == len(bad)
