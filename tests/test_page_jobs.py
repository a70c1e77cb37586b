"""Discovered topics by their laws, and categories and previews on small tables."""

import json
import os
from datetime import datetime

import numpy as np

from clicklens.operators.discovered_topics import assign_topics, find_centres
from clicklens.plans import click_jobs, page_jobs, topic_jobs
from clicklens.plans.layers import silver_article_detail
from clicklens.operators.topics import latest_revisions


def test_articles_lie_nearest_to_their_own_centre(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    latest = latest_revisions(silver_article_detail(spark, folder))
    model = topic_jobs.supplied_model(spark, folder)
    rows = {r.id: np.array(r.vector) for r in model.document_vectors(latest).collect()}
    given = {r.id: r.topic for r in model.article_topics(latest).collect()}
    found = {r.id: r.topic_no for r in page_jobs.discovered_topics(spark, folder).collect()}
    assert found.keys() == rows.keys()
    units = {i: v / np.linalg.norm(v) for i, v in rows.items() if v.any()}
    assert {i for i, t in found.items() if t == 0} == rows.keys() - units.keys()

    def cosines(groups):
        members = {}
        for i in units:
            members.setdefault(groups[i], []).append(units[i])
        centres = {g: np.mean(m, axis=0) for g, m in members.items()}
        centres = {g: c / np.linalg.norm(c) for g, c in centres.items()}
        own = np.array([units[i] @ centres[groups[i]] for i in units])
        best = np.array([max(units[i] @ c for c in centres.values()) for i in units])
        return own, best

    own, best = cosines(found)
    assert 1 < len(set(found.values())) <= 21
    assert np.mean(own >= best - 1e-9) >= 0.99
    assert own.mean() >= 0.9 * cosines(given)[0].mean()


def test_later_articles_use_saved_centres(spark, scratch):
    rows = [("a", [1.0, 0.0]), ("b", [5.0, 0.1]), ("c", [0.0, 2.0]), ("d", [0.0, 0.0]), ("e", [0.1, 1.0])]
    vectors = spark.createDataFrame(rows, "id string, vector array<double>")
    find_centres(vectors, k=2).write.parquet(f"{scratch}/centres")
    centres = spark.read.parquet(f"{scratch}/centres")
    later = spark.createDataFrame([("x", [9.0, 1.0]), ("y", [1.0, 9.0]), ("z", [0.0, 0.0])], vectors.schema)
    found = {r.id: r.topic_no for r in assign_topics(vectors.unionByName(later), centres).collect()}
    assert found["a"] == found["b"] == found["x"] != found["c"] == found["e"] == found["y"]
    assert found["d"] == found["z"] == 0
    assert find_centres(vectors.where("id = 'd'")).count() == 0


def test_categories_that_are_absent_null_or_repeated(spark, scratch):
    """Made-up dump lines."""
    given = {"1": ["A", "A", None, " a"], "2": ["A"], "3": None, "4": [], "5": "absent"}
    lines = []
    for n, (i, categories) in enumerate(given.items()):
        record = {"id": i, "title": "t", "url": "u", "text": "ball" if i == "1" else "king", "rev_id": n}
        lines.append(("f", n, json.dumps(record | ({} if categories == "absent" else {"categories": categories})), datetime(2025, 1, 1)))
    tables = {"article_lines": (lines + lines[:1], "source_file string, line_no long, line string, loaded_at timestamp"),
              "word_vectors": ([("ball", [1.0, 0.0]), ("king", [0.0, 1.0])], "word string, vector array<float>"),
              "topic_labels": ([(1, "ball"), (2, "king")], "position int, topic string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    found = sorted(map(tuple, page_jobs.topics_against_categories(spark, scratch).collect()))
    assert found == [(" a", "ball", 1, 1.0), ("A", "ball", 1, 0.5), ("A", "king", 1, 0.5)]


def test_profile_counts_all_rows_and_previews_are_short(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    profile = click_jobs.partition_profile(spark, folder)
    counts = [r[-1] for r in profile.collect()]
    assert sum(counts) == spark.read.parquet(f"{folder}/click_edges.parquet").count()
    assert max(counts) - min(counts) <= len(counts)
    assert click_jobs.preview_rows(spark, folder).count() == 20
