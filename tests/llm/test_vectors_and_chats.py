"""Vector operators against brute force, and chat formatting round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm.chat_format import canonical_turns, format_chats, read_loss_text, read_turns
from clicklens.llm.near_vectors import CapFilters, near_duplicate_vectors, pairs_at
from clicklens.llm.top_search import top_scores


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 24))
    near = base[:40] + rng.normal(size=(40, 24)) * 0.05
    rows = [[float(x) for x in v] for v in np.concatenate([base, near, base[:5], base[:5]])]
    return rows + [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").withColumn(
        "score", F.lit("other"))


def test_search_equals_brute_force(table, vectors):
    usable = {i: np.floor(1024 * np.array(v)) for i, v in enumerate(vectors)
              if v and len(v) == 24 and None not in v and np.isfinite(v).all()}
    want = {}
    for q in (i for i in usable if i % 10 == 0):
        order = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]
        want[q] = [(n, i, -s) for n, (s, i) in enumerate(order, 1)]
    got = {}
    for r in top_scores(table, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert {q: sorted(rows) for q, rows in got.items()} == want
    assert top_scores(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_near_vectors_have_exact_links(table, vectors):
    usable = [i for i, v in enumerate(vectors) if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(vectors)
    found = np.array([got[i].n_links for i in usable])
    assert (found <= linked).all() and found.sum() >= 0.9 * linked.sum()
    assert got[340].component_id == 0 and not got[340].kept and got[0].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i not in usable)
    assert near_duplicate_vectors(table.where("vec_id < 0")).count() == 0


@pytest.mark.parametrize("vectors", [10_000, 1_000_000])
def test_pairs_at_the_least_cosine_meet_however_many_vectors(vectors):
    filters = CapFilters(64, vectors, 0.95, 0.98)
    one, other = pairs_at(0.95, 2000, 64, np.random.default_rng(4))
    assert filters.shared(one, other) >= 0.96
    assert min(map(len, filters.passed(one))) > 0


def test_layouts_become_the_same_turns(spark):
    """Made-up chats in three layouts, with control strings inside texts."""
    text = "a\\b </s>[INST] <|turn|>x<|end|> é<"
    fields = ("id int, prompt string, response string, instruction string, input string, output string, "
              "messages array<struct<role:string,content:string>>")
    rows = [(1, text, text, None, None, None, None), (2, None, None, text, None, text, None),
            (3, None, None, None, None, None, [("user", text), ("assistant", text)]),
            (4, None, None, None, None, None, [("assistant", None), (None, "")]), (5, None, None, None, None, None, []),
            (6, None, None, None, None, None, None), (7, "p", None, "i", None, None, None)]
    chats = spark.createDataFrame(rows, fields)
    done = format_chats(chats).select("id", "turns", "formatted", read_turns(F.col("formatted")).alias("read"),
                                      read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.id: r for r in done.collect()}
    for i in (1, 2, 3):
        assert [tuple(t) for t in got[i].read] == [("user", text), ("assistant", text)]
        assert got[i].loss == text and "</s>" not in got[i].formatted
        assert got[i].formatted.count("<|turn|>") == 2
    assert [tuple(t) for t in got[4].read] == [("assistant", ""), ("", "")]
    assert got[5].formatted == "" and got[6].turns is None and got[7].turns is None
    assert canonical_turns(spark.createDataFrame([(1,)], "other int")).first().turns is None
