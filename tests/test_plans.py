"""Physical plans keep the work in the JVM, limit groups before shuffling
and push filters into the scan."""

import os

import pytest

from clicklens.operators import popularity
from clicklens.plans.layers import silver_article_detail, silver_clicks
from clicklens.plans.topic_jobs import supplied_model


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_classification_has_no_python(spark, folder):
    model = supplied_model(spark, folder)
    plan = _plan(model.classify(silver_article_detail(spark, folder)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_per_group_limits_before_shuffle(spark, folder):
    plan = _plan(popularity.top_referrers_per_page(silver_clicks(spark, folder)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cleaning_filters_reach_the_scan(spark, folder):
    plan = _plan(silver_clicks(spark, folder).select("curr_id"))
    assert "PushedFilters: [IsNotNull(prev_id)" in plan


def test_churn_reads_the_clickstream_once(spark, folder):
    plan = _plan(popularity.edge_churn(silver_clicks(spark, folder)))
    assert plan.count("FileScan") == 1 and "NestedLoop" not in plan
