"""Two-click paths a -> b -> c estimated from edge weights, per month.

The estimate for a path is ``w(a,b) * w(b,c) / out(b)``. Joining every
in-edge of b with every out-edge would emit in-degree x out-degree rows for a
hub, so the job keeps only what can reach the top k:

1. for a fixed b, a path can only be among the k best if a is among b's k
   best in-edges and c among its k best out-edges (any other a is beaten by
   k paths through the same b and c);
2. each b's best flow (its best in-edge with its best out-edge) belongs to
   a real path, so only the b's whose best flow is among the k largest
   (ties included) can hold any of the month's top k.

Candidates are therefore at most k x k per b for at most k b's per month,
whatever the degrees, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.values import parse_count
from clicklens.operators.ranking import top_k_per_group


def monthly_weights(silver: DataFrame) -> DataFrame:
    """``(snapshot, a, b, w)``: valid positive click counts summed per month
    and directed pair."""
    n = parse_count("n")
    return (silver.select("snapshot", F.col("prev_id").alias("a"), F.col("curr_id").alias("b"), n.alias("n"))
            .where(F.col("n") > 0)
            .groupBy("snapshot", "a", "b").agg(F.sum(F.col("n").cast("long")).alias("w")))


def two_step_flows(silver: DataFrame, k: int = 100) -> DataFrame:
    w = monthly_weights(silver)
    out = (w.groupBy("snapshot", F.col("a").alias("via"))
           .agg(F.sum("w").alias("out")))
    ins = (w.where(F.col("a") != F.col("b"))
           .select("snapshot", F.col("b").alias("via"), F.col("a").alias("prev_id"), F.col("w").alias("w_in")))
    outs = (w.where(F.col("a") != F.col("b"))
            .select("snapshot", F.col("a").alias("via"), F.col("b").alias("next_id"), F.col("w").alias("w_out")))
    top_in = top_k_per_group(ins, ["snapshot", "via"], k,
                             [F.col("w_in").desc(), F.col("prev_id").asc()], "rin")
    top_out = top_k_per_group(outs, ["snapshot", "via"], k,
                              [F.col("w_out").desc(), F.col("next_id").asc()], "rout")
    flow = F.col("w_in").cast("double") * F.col("w_out").cast("double") / F.col("out").cast("double")
    order = [F.col("flow").desc(), F.col("prev_id").asc(), F.col("via").asc(), F.col("next_id").asc()]
    best = (top_in.where(F.col("rin") == 1).join(top_out.where(F.col("rout") == 1), ["snapshot", "via"])
            .join(out, ["snapshot", "via"]).withColumn("flow", flow))
    # Ranked by flow alone with ties kept: a tie at the k-th best via may
    # hide a path whose ids sort first.
    best_vias = top_k_per_group(best, ["snapshot"], k, [F.col("flow").desc()], "rb",
                                ties=True).select("snapshot", "via")
    candidates = (top_in.join(best_vias, ["snapshot", "via"])
                  .join(top_out, ["snapshot", "via"])
                  .join(out, ["snapshot", "via"])
                  .withColumn("flow", flow))
    ranked = top_k_per_group(candidates, ["snapshot"], k, order)
    return ranked.select("snapshot", "rank", "prev_id", F.col("via").alias("via_id"), "next_id", "flow")
