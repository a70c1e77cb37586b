"""Word2Vec jobs: exact vocabulary, reproducible vectors, and the laws of
the trained topic reports."""

import math
import os

import pytest

from clicklens.functions.text import tokenize
from clicklens.operators import topics
from clicklens.plans.layers import silver_article_detail
from clicklens.plans.topic_jobs import supplied_model


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_table_pooling_matches_transform(spark, folder):
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array
    arts = silver_article_detail(spark, folder)
    sentences = arts.select("source_file", "line_no", tokenize("text").alias("tokens"))
    model = Word2Vec(vectorSize=8, minCount=1, seed=42, numPartitions=1, inputCol="tokens",
                     outputCol="v").fit(sentences)
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
    ours = {(r.source_file, r.line_no): r for r in topics.article_sums(arts, vectors, 8).collect()}
    for r in model.transform(sentences).select("source_file", "line_no", vector_to_array("v").alias("v")).collect():
        mine = ours[(r.source_file, r.line_no)]
        mean = [mine[f"s{i}"] / mine.n_tokens if mine.n_tokens else 0.0 for i in range(8)]
        assert mean == pytest.approx(list(r.v), abs=1e-6)
