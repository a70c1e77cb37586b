"""Texts are worked on in small parts, whatever the size of a batch."""

import numpy as np
import pyarrow as pa

from clicklens.llm.context_tree import byte_grams, distinct_grams
from clicklens.llm.flat_text import map_texts


def test_functions_of_texts_get_no_more_than_the_limit(spark):
    docs = spark.range(30, numPartitions=1).selectExpr("id", "repeat('word ', 20000) AS text")
    seen = map_texts(docs, "text", "together long", lambda texts: [[20_000 * 5 * len(texts)] * len(texts)], limit=1 << 20)
    assert [r.together for r in seen.orderBy("id").collect()] == [1_000_000] * 30


def test_grams_of_parts_add_up():
    texts = [f"Some text {i % 7} of a block. " * 20_000 for i in range(9)] + [None, ""]
    block = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    grams, n = distinct_grams(block, "text")
    expected, times = np.unique(byte_grams(block.column("text"))[0], return_counts=True)
    assert grams.tolist() == expected.tolist() and n.tolist() == times.tolist()
