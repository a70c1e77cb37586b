"""The dataset manifest against a plain tree of hashes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clicklens.llm.manifest import audited_documents, folded, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and each leaf's neighbours level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            start = place // 16 * 16
            proofs[leaf].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 16])))
            at[leaf] = place // 16
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def rows_of(groups):
    return [(group, i, digest(str(group), str(i))) for group, size in groups.items() for i in range(size)]


@pytest.mark.parametrize("groups", [
    {"only": 1}, {"a": 16}, {"a": 17, None: 3, "é": 1}, {"large": 4097, "b": 257, "": 2},
    {f"s{i:03}": 1 for i in range(40)},
])
def test_proofs_equal_a_plain_tree(spark, groups):
    rows = rows_of(groups)
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("root", F.lit("old"))
    found = manifest(table.repartition(5), "source", "doc_id", "leaf")
    assert found.columns == ["source", "doc_id", "leaf", "proof", "subroot", "root"]
    got = {(r.source, r.doc_id): r for r in found.withColumn("fold", folded(F.col("leaf"), F.col("proof"))).collect()}
    assert len(got) == len(rows)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for group, _, leaf in rows if group == s]) for s in names}
    root, tops = plain_tree([trees[s][0] for s in names])
    for group, i, leaf in rows:
        row = got[group, i]
        above = trees[group][1][i] + tops[names.index(group)]
        assert (row.leaf, row.subroot, row.root, row.fold) == (leaf, trees[group][0], root, root)
        assert [tuple(s) for s in row.proof] == above


def test_repeated_rows_and_empty_tables(spark):
    schema = "source string, doc_id long, leaf string"
    rows = [("a", None, digest("x"))] * 3 + [("a", 1, digest("y"))] * 20
    found = manifest(spark.createDataFrame(rows, schema), "source", "doc_id", "leaf")
    assert found.where(folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 23
    assert manifest(spark.createDataFrame([], schema), "source", "doc_id", "leaf").count() == 0


def test_audit_finds_changed_texts(spark):
    rows = [(1, "a", "en", 3, "Abc", "Abc"), (2, "a", None, 3, "Abc", "abc"), (3, None, "en", None, None, None),
            (4, None, "en", 0, "", None), (5, "b", "en", 12, "x" * 300_000, "x" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, got string")
    found = {r.doc_id: r for r in audited_documents(docs, "got").collect()}
    assert {k: r.verified for k, r in found.items()} == {1: True, 2: False, 3: True, 4: False, 5: True}
    assert found[1].leaf == digest("1:1", "1:a", "2:en", "1:3", "3:Abc")
    assert found[3].leaf == digest("1:3", "-", "2:en", "-", "-")
