"""Topics found in the articles themselves: groups of document vectors that
point the same way (spherical k-means).

The centres are all that later articles need, so they are kept as a table of
at most ``k`` rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dot(a, b) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors (id, vector)`` scaled to length 1; ``unit`` is NULL for a zero
    or missing vector."""
    length = F.sqrt(_dot("vector", F.col("vector")))
    return vectors.select("id", F.when(length > 0, F.transform("vector", lambda x: x / length)).alias("unit"))


def assign_topics(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """``(id, topic_no)``: the topic whose centre has the highest cosine with
    the article's vector, ties to the smaller number; 0 for a zero vector.
    ``centres (topic_no, centre)`` may come from earlier articles."""
    return _nearest(unit_vectors(vectors), centres).select("id", "topic_no")


def _nearest(units: DataFrame, centres: DataFrame) -> DataFrame:
    known = centres.orderBy("topic_no").collect()  # at most k rows
    if not known:
        return units.withColumn("topic_no", F.lit(0))
    numbers = F.array(*[F.lit(r["topic_no"]) for r in known])
    scaled = F.array(*[F.array(*[F.lit(x / sum(y * y for y in r["centre"]) ** 0.5) for x in r["centre"]]) for r in known])
    scores = F.transform(scaled, lambda centre: _dot(centre, F.col("unit")))
    # Two steps, so that each article is scored once.
    best = F.aggregate(scores, F.struct(F.lit(-2.0).alias("score"), F.lit(0).alias("at"), F.lit(0).alias("best")),
                       lambda s, x: F.struct(F.greatest(s["score"], x).alias("score"), (s["at"] + 1).alias("at"),
                                             F.when(x > s["score"], s["at"] + 1).otherwise(s["best"]).alias("best")))
    return units.withColumn("topic_no", F.when(F.col("unit").isNull(), 0).otherwise(F.element_at(numbers, best["best"])))


def find_centres(vectors: DataFrame, k: int = 20, seed: int = 1, rounds: int = 50) -> DataFrame:
    """``(topic_no, centre)``: up to ``k`` topics of ``vectors (id, vector)``.

    A centre is the mean of its members' unit vectors. The search ends when no
    centre moves any more, or after ``rounds``. Fewer distinct vectors give
    fewer topics, and only zero vectors none. ``vectors`` is read many times
    and should be a stored table.
    """
    spark = vectors.sparkSession
    units = unit_vectors(vectors).where(F.col("unit").isNotNull())
    points = units.withColumn("features", array_to_vector("unit"))
    schema = "topic_no int, centre array<double>"
    if points.isEmpty():
        return spark.createDataFrame([], schema)
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", maxIter=20).fit(points)
    centres = [c.tolist() for c in model.clusterCenters()]
    for _ in range(rounds):
        numbered = spark.createDataFrame(list(enumerate(centres, 1)), schema)
        means = (_nearest(units, numbered).groupBy("topic_no").agg(Summarizer.mean(array_to_vector("unit")).alias("m"))
                 .select("topic_no", vector_to_array("m").alias("m")).orderBy("topic_no").collect())
        moved = [list(r["m"]) for r in means]
        still = len(moved) == len(centres) and max(
            abs(x - y) for a, b in zip(moved, centres, strict=True) for x, y in zip(a, b, strict=True)) < 1e-9
        centres = moved
        if still:
            break
    return spark.createDataFrame(list(enumerate(centres, 1)), schema)
