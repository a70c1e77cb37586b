"""Graph algorithms over the click graph as iterative DataFrame jobs:
weighted PageRank, weakly connected components and breadth-first hop counts.

Each round is a join of the edge table with the current vertex state and an
aggregation by vertex, so work spreads over the cluster by vertex id, and a
hub's many edges are combined map-side before its vertex is updated. The edge
tables are checkpointed once and the vertex state after every round, which
cuts the lineage (a lost executor recomputes one round, not the whole loop).
Checkpoints go to the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.values import parse_count
from clicklens.session import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _kept_by(df: DataFrame, column: str) -> DataFrame:
    """Kept in partitions by ``column``, so joins on it move only the other
    side; to be unpersisted after use."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.repartition(parts, column).persist()
    kept.count()
    return kept


def weighted_edges(silver: DataFrame) -> DataFrame:
    """``(src, dst, w)``: valid positive click counts summed per directed
    pair over all months; self-loops kept."""
    n = parse_count("n")
    return (silver.select(F.col("prev_id").alias("src"), F.col("curr_id").alias("dst"), n.alias("n"))
            .where(F.col("n") > 0)
            .groupBy("src", "dst").agg(F.sum(F.col("n").cast("long")).alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             max_iter: int = 300) -> DataFrame:
    """PageRank with click weights; ranks sum to 1.

    ``r(v) = (1-d)/N + d * (sum_a r(a) w(a,v) / out(a) + D/N)`` where ``D``
    is the rank held by vertices without out-edges. Iterates until no rank
    changes by more than ``tol`` of itself; raises if ``max_iter`` rounds do
    not get there.
    """
    edges = edges.select("src", "dst", F.col("w").cast("double").alias("w"))
    vertices = (edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
                .distinct())
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    transitions = _kept_by(
        _checkpoint(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))), "src")
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    vertices = _checkpoint(vertices.join(has_out, "id", "left")
                           .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = vertices.count()
    if n == 0:
        transitions.unpersist()
        return vertices.select(F.col("id").alias("page_id"), F.lit(0.0).alias("rank"))
    ranks = _checkpoint(vertices.select("id", "has_out", F.lit(1.0 / n).alias("r")))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("r")).first()[0] or 0.0
    for _ in range(max_iter):
        base = (1.0 - damping) / n + damping * dangling / n
        incoming = (transitions.join(ranks.select(F.col("id").alias("src"), "r"), "src")
                    .groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("inflow")))
        new = (ranks.join(incoming.withColumnRenamed("dst", "id"), "id", "left")
               .select("id", "has_out", "r",
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("nr")))
        new = _checkpoint(new)
        stats = new.agg(F.max(F.abs(F.col("nr") - F.col("r")) / F.col("nr")).alias("change"),
                        F.sum(F.when(~F.col("has_out"), F.col("nr"))).alias("dangling")).first()
        ranks = new.select("id", "has_out", F.col("nr").alias("r"))
        dangling = stats["dangling"] or 0.0
        if stats["change"] <= tol:
            break
    else:
        transitions.unpersist()
        raise RuntimeError(f"ranks still change after {max_iter} rounds")
    transitions.unpersist()
    return ranks.select(F.col("id").alias("page_id"), F.col("r").alias("rank"))


def connected_components(links: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Weakly connected components of ``(a, b)`` links: every id with the
    smallest id (code-point order) of its component.

    Labels propagate as minima over both directions of every link; each
    round also jumps a label to its own label's label, which halves long
    chains instead of walking them one link per round.
    """
    both = (links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())
    both = _checkpoint(both)
    ids = (links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id"))).distinct())
    labels = _checkpoint(ids.select("id", F.col("id").alias("label")))
    for _ in range(max_iter):
        from_neighbours = (both.join(labels.select(F.col("id").alias("src"), "label"), "src")
                           .groupBy("dst").agg(F.min("label").alias("nl"))
                           .withColumnRenamed("dst", "id"))
        stepped = (labels.join(from_neighbours, "id", "left")
                   .select("id", "label", F.least("label", F.coalesce("nl", "label")).alias("nl")))
        # Pointer jump: adopt the label of the vertex named by the new label.
        hop = stepped.select(F.col("id").alias("nl"), F.col("nl").alias("jump"))
        jumped = (stepped.join(hop, "nl", "left")
                  .select("id", "label", F.least("nl", F.coalesce("jump", "nl")).alias("nl")))
        jumped = _checkpoint(jumped)
        changed = jumped.where(F.col("nl") != F.col("label")).limit(1).count()
        labels = jumped.select("id", F.col("nl").alias("label"))
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} rounds")
    return labels.select(F.col("id").alias("page_id"), F.col("label").alias("component"))


def hops_from(links: DataFrame, start: str, max_iter: int = 100_000) -> DataFrame:
    """Fewest directed links from ``start`` to every reachable id."""
    edges = _checkpoint(links.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    known = (edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
             .where(F.col("id") == start).limit(1))
    frontier = _checkpoint(known.select("id", F.lit(0).alias("hops")))
    visited = frontier
    depth = 0
    while frontier.limit(1).count() > 0:
        if depth == max_iter:
            raise RuntimeError(f"more pages lie beyond {max_iter} hops")
        depth += 1
        reached = (frontier.select(F.col("id").alias("src")).join(edges, "src")
                   .select(F.col("dst").alias("id")).distinct()
                   .join(visited.select("id"), "id", "left_anti"))
        frontier = _checkpoint(reached.select("id", F.lit(depth).alias("hops")))
        visited = _checkpoint(visited.unionByName(frontier))
    return visited.select(F.col("id").alias("page_id"), F.col("hops").cast("int"))
