"""The article index against a plain BM25 over small made-up texts."""

import math
import re

import pytest

from clicklens.operators.search_index import build_index, search
from clicklens.sources.files import list_data_files

TEXTS = {
    "1": "Rivers and RIVERS: the river's course", "10": "rivers", "2": "Ein Fluß, drei Flüsse", "3": "", "4": None,
    "5": "rivers " * 3_000 + "delta", "6": "naïve naive NAÏVE", "7": "rivers", "8": "42 deltas; ΟΔΟΣ", "9": "... !?",
}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    build_index(spark.createDataFrame([(i, f"T{i}", t, 0) for i, t in TEXTS.items()],
                                      "id string, title string, text string, length int"), folder)
    return folder


def plain(phrase, k):
    words = {i: [w.lower() for w in re.findall(r"[^\W_]+", t or "")] for i, t in TEXTS.items()}
    mean = sum(map(len, words.values())) / len(words)
    scores = {}
    for word in sorted({w.lower() for w in re.findall(r"[^\W_]+", phrase or "")}):
        having = [i for i in words if word in words[i]]
        for i in having:
            uses = words[i].count(word)
            scores[i] = scores.get(i, 0) + math.log(1 + (len(words) - len(having) + 0.5) / (len(having) + 0.5)) * (
                2.2 * uses / (uses + 1.2 * (0.25 + 0.75 * len(words[i]) / mean)))
    best = sorted(scores.items(), key=lambda s: (-round(s[1], 12), s[0]))[:k]
    return [(phrase, rank, i, f"T{i}", pytest.approx(score)) for rank, (i, score) in enumerate(best, 1)]


def test_phrases_equal_a_plain_search(spark, index):
    phrases = ["rivers", "Rivers, rivers delta", "NAÏVE", "naive", "οδος", "42", "flüsse fluß the", "absent", "", None, "rivers"]
    for k in (2, 10):
        found = search(spark, index, spark.createDataFrame([(p,) for p in phrases], "phrase string"), k)
        assert found.columns == ["phrase", "rank", "id", "title", "score"]
        got = sorted(map(tuple, found.collect()))
        assert got == sorted((row for p in set(phrases) for row in plain(p, k)), key=lambda r: r[:2])


def test_a_search_reads_only_the_index_folders_of_its_words(spark, index):
    found = search(spark, index, spark.createDataFrame([("delta",)], "phrase string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(shard") == 2


def test_tasks_that_index_grow_with_the_texts(spark, scratch):
    rows = spark.range(300).selectExpr("string(id) AS id", "'T' AS title", "concat('a b c ', id, ' word', id % 50) AS text")
    build_index(rows, scratch, words_per_task=50)
    tasks = {path.rsplit("/", 1)[1][:len("part-00000")] for path in list_data_files(spark, f"{scratch}/postings")}
    assert len(tasks) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.read.parquet(f"{scratch}/postings").count() == 300 * 5


def test_no_articles_and_no_phrases(spark, index, scratch):
    build_index(spark.createDataFrame([], "id string, title string, text string"), scratch)
    assert search(spark, scratch, spark.createDataFrame([("a",)], "phrase string")).count() == 0
    assert search(spark, index, spark.createDataFrame([], "phrase string")).count() == 0
