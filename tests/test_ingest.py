"""Loads that must neither lose nor double rows, on small made-up files."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clicklens.operators.graph import _kept_by, connected_components, hops_from, pagerank
from clicklens.plans import ingest_jobs
from clicklens.plans.article_jobs import load_article_dumps
from clicklens.plans.ingest_jobs import append_by_snapshot, ingest_new_clickstream_files
from clicklens.sources import files


@pytest.mark.parametrize("mode", ["append", "overwrite", "ignore", "error"])
def test_save_mode_applies_to_the_folder_not_to_each_month(spark, scratch, mode):
    rows = spark.createDataFrame([(m, i) for m in ("2025-01", "2025-02", "2025-03") for i in range(4)],
                                 "snapshot string, i int")
    path = f"{scratch}/months"
    assert append_by_snapshot(spark, rows, path, mode).count() == 12
    if mode == "error":
        with pytest.raises(Exception, match="ALREADY_EXISTS"):
            append_by_snapshot(spark, rows, path, mode)
    else:
        assert append_by_snapshot(spark, rows, path, mode).count() == (24 if mode == "append" else 12)


def test_files_of_one_name_in_two_folders_are_both_ingested(spark, scratch):
    delivery = f"{scratch}/_in"  # only names below the delivery folder mark bookkeeping
    for month in ("2025-01", "2025-02"):
        line = spark.createDataFrame([(f"1\t2\t10\ta\tb\tlink\t{month}\tclicks.tsv\t2025-03-01 00:00:00",)], "value string")
        line.coalesce(1).write.text(f"{scratch}/raw-{month}")
        (part,) = files.list_data_files(spark, f"{scratch}/raw-{month}")
        fs, source = files._fs(spark, part)
        target = files._fs(spark, f"{delivery}/{month}/clicks.tsv")[1]
        fs.mkdirs(target.getParent())
        fs.rename(source, target)
    bronze = f"{scratch}/bronze"
    assert ingest_new_clickstream_files(spark, delivery, bronze, header=False) == [
        "2025-01/clicks.tsv", "2025-02/clicks.tsv"]
    assert ingest_new_clickstream_files(spark, delivery, bronze, header=False) == []
    assert spark.read.parquet(bronze).count() == 2


def test_only_files_due_are_read_for_ingest(spark, tmp_path, monkeypatch):
    for month in ("02", "03"):  # made-up lines
        (tmp_path / f"{month}.tsv").write_text(f"1\t2\t10\ta\tb\tlink\t2025-01\tclicks.tsv\t2025-{month}-01T00:00:00Z\n")
    read, reads = ingest_jobs.read_clickstream, []
    monkeypatch.setattr(ingest_jobs, "read_clickstream", lambda s, paths, *a: reads.append(paths) or read(s, paths, *a))
    bronze = f"{tmp_path}/_bronze"
    assert ingest_new_clickstream_files(spark, str(tmp_path), bronze, datetime(2025, 2, 15), header=False) == ["02.tsv"]
    assert [len(paths) for paths in reads] == [2, 1]
    assert ingest_new_clickstream_files(spark, str(tmp_path), bronze, header=False) == ["03.tsv"]
    assert [len(paths) for paths in reads] == [2, 1, 1]


def test_joins_leave_kept_edges_in_place(spark):
    edges = spark.range(1000).select((F.col("id") % 10).alias("src"), F.col("id").alias("dst"))
    kept = _kept_by(edges, "src")
    plan = kept.join(edges.hint("merge"), "src")._jdf.queryExecution().executedPlan().toString()
    kept.unpersist()
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_graph_jobs_fail_when_rounds_run_out(spark):
    chain = spark.range(12).select(F.col("id").cast("string").alias("a"), (F.col("id") + 1).cast("string").alias("b"))
    edges = chain.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).alias("w"))
    for run in (lambda: pagerank(edges, max_iter=1), lambda: connected_components(chain, max_iter=1),
                lambda: hops_from(chain, "0", max_iter=2)):
        with pytest.raises(RuntimeError):
            run()


def test_a_stream_with_a_new_checkpoint_adds_to_the_table(spark, tmp_path):
    from clicklens.streaming.sinks import KeyedSink
    sink = KeyedSink(spark, str(tmp_path / "table"), ["k"], ["k", "n"])
    for run, (key, n) in enumerate([("a", 1), ("b", 2)]):
        checkpoint = tmp_path / f"checkpoint-{run}"
        checkpoint.mkdir()
        (checkpoint / "metadata").write_text(f'{{"id": "stream-{run}"}}')
        for _ in range(2):  # the second time is a replay after a restart
            sink.writer(str(checkpoint))(spark.createDataFrame([(key, n)], "k string, n long"), 0)
    assert sorted(map(tuple, sink.read().collect())) == [("a", 1), ("b", 2)]


def test_dump_files_keep_names_and_set_broken_lines_aside(spark, tmp_path):
    dumps = tmp_path / "dumps"
    dumps.mkdir()
    (dumps / "part 1%+ü.jsonl").write_text('{"id": 1, "title": " Ü ", "rev_id": 5}\n\n{"id": 2} x\n{"id": 1, "title": " Ü ", "rev_id": 5}')
    (dumps / "b.jsonl").write_text('{"more": 1, "id": "7"}\n{"id": \n')
    bronze = load_article_dumps(spark, str(dumps), str(tmp_path / "bronze"))
    assert sorted((r.source_file, r.id, r.title, r.rev_id) for r in bronze.collect()) == [
        ("b.jsonl", "7", None, None), ("part 1%+ü.jsonl", "1", " Ü ", 5), ("part 1%+ü.jsonl", "1", " Ü ", 5)]
    aside = spark.read.parquet(str(tmp_path / "bronze_malformed"))
    assert sorted((r.source_file, r.line) for r in aside.collect()) == [
        ("b.jsonl", '{"id": '), ("part 1%+ü.jsonl", ""), ("part 1%+ü.jsonl", '{"id": 2} x')]
