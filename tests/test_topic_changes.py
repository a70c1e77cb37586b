"""Topic changes against first and latest revisions picked in plain Python."""

import os

from clicklens import tables
from clicklens.operators.cleaning import clean_articles_detail
from clicklens.plans.topic_jobs import supplied_model, topic_changes_between_revisions
from clicklens.sources.articles import bronze_articles


def test_changes_match_classifying_every_revision(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    model = supplied_model(spark, folder)
    rows = []
    for lines in (tables.article_lines(spark, folder), tables.archive_lines(spark, folder)):
        detail = clean_articles_detail(bronze_articles(lines))
        topic = {(r.source_file, r.line_no): r.topic for r in model.classify(detail).collect()}
        rows += [(r.id, r.rev_id, r.source_file, r.line_no, topic[r.source_file, r.line_no])
                 for r in detail.collect() if r.rev_id is not None]
    first, latest = {}, {}
    for page, rev, *rest in rows:
        first[page] = min(first.get(page, (rev, *rest)), (rev, *rest))
        latest[page] = min(latest.get(page, (-rev, *rest)), (-rev, *rest))
    expected = {(p, first[p][-1], latest[p][-1]) for p in first if first[p][-1] != latest[p][-1]}
    got = topic_changes_between_revisions(spark, folder)
    assert got.columns == ["id", "first_topic", "latest_topic"]
    assert {tuple(r) for r in got.collect()} == expected and expected
