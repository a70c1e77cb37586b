"""A manifest of hashes that proves what a delivered dataset held.

The rows of each group (a source, say) are the leaves of a tree of SHA-256
digests: every run of 16 neighbours becomes their parent, and the groups' own
roots form one more such tree. Whoever has a row, its proof (the digests
beside its path) and the dataset's root can check the row without the rest.

The trees are built in blocks of 4,096 nodes. A node's rank is written as
digits of base 16; grouping the digits away one after another nests each run
of structs in its parent, until one struct holds the block. What a block
leaves is a node for the next level of blocks, so no row outgrows a block
however large a group is. Proofs come out on the way back down: each struct is
exploded into its children, and every child takes its neighbours' digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.links import stored

#: Children of one parent, and levels nested in one block.
RUN, LEVELS = 16, 3
STEP = "struct<before: string, after: string>"
#: What a node knows of the tree above it: its proof and the roots it leads to.
ABOVE = f"struct<proof: array<{STEP}>, roots: array<string>>"


def row_digest(columns: list[Column]) -> Column:
    """Digest of one row: each value as its UTF-8 length and itself, so that
    no two rows with different values write the same text; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def _ranked(nodes: DataFrame) -> DataFrame:
    """``nodes (tree, position, digest, content)`` with their ``rank`` within
    the tree and the tree's ``height``.

    Ranges of the order are counted apart and then joined end to end, so a
    tree that holds most rows is ranked by many tasks.
    """
    order = ["tree", "position", "digest", "_copy"]
    at = F.col("_place").bitwiseAND((1 << 33) - 1)
    placed = stored(nodes.withColumn("_copy", F.monotonically_increasing_id())
                    .repartitionByRange(*order).sortWithinPartitions(*order).drop("_copy")
                    .withColumn("_place", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumns({"_range": F.shiftright("_place", 33), "_at": at})
    sizes = placed.groupBy("tree", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    rows = F.expr("sum(_n) OVER (PARTITION BY tree)")
    before = F.expr("sum(_n) OVER (PARTITION BY tree ORDER BY _range) - _n")
    powers = F.array(*[F.lit(RUN ** k) for k in range(1, 16)])
    height = F.when(rows <= 1, 0).otherwise(F.size(F.filter(powers, lambda p: p < rows)) + 1)
    starts = sizes.select(F.col("tree").alias("_tree"), F.col("_range").alias("_of"), height.alias("height"),
                          (before - F.col("_first")).alias("_offset"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_of"))
    return placed.join(starts, same).select("tree", "height", (F.col("_at") + F.col("_offset")).alias("rank"),
                                            "digest", "content")


def _nested(nodes: DataFrame, level: int) -> DataFrame:
    """One row per block of nodes: its rank among blocks, its digest and the
    ``node`` that holds the block as structs within structs."""
    digits = {f"_d{k}": F.shiftright("rank", 4 * k).bitwiseAND(RUN - 1) for k in range(LEVELS)}
    blocks = (nodes.withColumns(digits | {"_block": F.shiftright("rank", 4 * LEVELS)})
              .repartition("tree", "_block").withColumn("_node", F.struct("digest", "content")))
    for k in range(LEVELS):
        above = [f"_d{j}" for j in range(k + 1, LEVELS)]
        children = F.array_sort(F.collect_list(F.struct(F.col(f"_d{k}").alias("digit"), F.col("_node").alias("node"))))
        digest = F.when(F.col("height") > level + k,
                        F.sha2(F.array_join(F.col("_children.node.digest"), ""), 256)
                        ).otherwise(F.col("_children")[0]["node"]["digest"])
        blocks = (blocks.groupBy("tree", "height", "_block", *above).agg(children.alias("_children"))
                  .withColumn("_node", F.struct(digest.alias("digest"), F.col("_children").alias("children"))))
    return blocks.select("tree", "height", F.col("_block").alias("rank"), F.col("_node.digest").alias("digest"),
                         F.col("_node").alias("content"))


def _blocks(nodes: DataFrame) -> list[DataFrame]:
    """The levels of blocks over ranked ``nodes``, lowest first; in the last,
    each tree is one block."""
    found = [stored(_nested(nodes, 0), "manifest-blocks")]
    highest = found[0].agg(F.max("height")).first()[0] or 0
    while len(found) * LEVELS < highest:
        bare = found[-1].withColumn("content", F.lit(None).cast("boolean"))
        found.append(stored(_nested(bare, len(found) * LEVELS), "manifest-blocks"))
    return found


def _unfolded(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of all trees with what is ``above`` them. ``tops (tree,
    rank, above)`` has what lies above each tree.

    A block and what lies above it meet as two rows of one group.
    """
    keys = ["tree", "rank"]
    for number in reversed(range(len(levels))):
        blocks = levels[number].select(*keys, F.struct("height", "content").alias("block"), F.lit(None).cast(ABOVE).alias("above"))
        known = tops.select(*keys, F.lit(None).cast(blocks.schema["block"].dataType).alias("block"), "above")
        rows = (blocks.unionByName(known).groupBy(*keys)
                .agg(F.first("block", True).alias("block"), F.first("above", True).alias("above"))
                .select(*keys, "above", F.col("block.height").alias("height"), F.col("block.content").alias("node")))
        for k in reversed(range(LEVELS)):
            rows = (rows.withColumn("_digests", F.col("node.children.node.digest"))
                    .select("tree", "rank", "height", "above", "_digests", F.posexplode("node.children").alias("_i", "_child")))
            step = F.struct(F.array_join(F.slice("_digests", 1, F.col("_i")), "").alias("before"),
                            F.array_join(F.slice("_digests", F.col("_i") + 2, RUN), "").alias("after"))
            proof = F.when(F.col("height") > number * LEVELS + k, F.concat(F.array(step), "above.proof")
                           ).otherwise(F.col("above.proof"))
            rows = rows.select("tree", (F.col("rank") * RUN + F.col("_child.digit")).alias("rank"), "height",
                               F.struct(proof.alias("proof"), "above.roots").alias("above"),
                               F.col("_child.node").alias("node"))
        tops = rows
    return rows.select("tree", "node.digest", "node.content", "above")


def manifest(rows: DataFrame, tree: str, position: str, digest: str) -> DataFrame:
    """``rows`` with ``proof``, ``subroot`` and ``root``.

    Rows with one value of ``tree`` form a tree, its leaves in the order of
    ``position`` (nulls first; equal positions by ``digest``, a column of
    lower-case hex). The roots of the trees, in the order of ``tree`` (null
    first), form the dataset's tree. ``proof`` lists, from the leaf up, the
    digests before and after the node that the path passes; a run of one has
    two empty texts, and a dataset of one row an empty proof. Every row gets
    its own leaf, repeated rows included; an empty table gives an empty one.
    Columns named like the three new ones are replaced.
    """
    others = [c for c in rows.columns if c not in (tree, digest, "proof", "subroot", "root")]
    leaves = rows.select(F.col(f"`{tree}`").alias("tree"), F.col(f"`{position}`").alias("position"),
                         F.col(f"`{digest}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("content"))
    levels = _blocks(_ranked(leaves))
    roots = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("position"), "digest",
                              F.struct("tree").alias("content"))
    upper = _blocks(_ranked(roots))
    nothing = F.array().cast(f"array<{STEP}>")
    summit = upper[-1].select("tree", "rank", F.struct(nothing.alias("proof"), F.array("digest").alias("roots")).alias("above"))
    tops = _unfolded(upper, summit).select(
        F.col("content.tree").alias("tree"), F.lit(0).cast("long").alias("rank"),
        F.struct("above.proof", F.concat(F.array("digest"), "above.roots").alias("roots")).alias("above"))
    return _unfolded(levels, tops).select(
        F.col("tree").alias(tree), *[F.col("content")[c].alias(c) for c in others], F.col("digest").alias(digest),
        F.col("above.proof").alias("proof"), F.col("above.roots")[0].alias("subroot"), F.col("above.roots")[1].alias("root"))


def audited_documents(docs: DataFrame, received: str) -> DataFrame:
    """The manifest of ``docs (doc_id, source, lang, n_chars, text)`` and
    whether the texts in the column ``received`` are those it was made of.

    Per document: its ``leaf``, ``subroot`` and ``root``, the digest of its
    proof, and the root that the received text leads to.
    """
    def leaf(text: str) -> Column:
        return row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text)])

    changed = F.when(~F.col("text").eqNullSafe(F.col(received)), leaf(received))
    leaves = docs.select("source", "doc_id", leaf("text").alias("leaf"), changed.alias("changed"))
    # Written first, so that finding the order's ranges reads no text.
    proven = manifest(stored(leaves, "manifest-leaves"), "source", "doc_id", "leaf")
    beside = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return (proven.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
