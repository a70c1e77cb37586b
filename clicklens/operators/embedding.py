"""Document embeddings and nearest-label classification over a word-vector
table, all as JVM-side DataFrame work.

A document's vector is the mean of the vectors of its tokens, unknown tokens
counting in the divisor. The token-to-vector lookup is a join on the word:
broadcast when the vocabulary is proven small, a shuffle join (with token
counts combined per document first, against hot words) otherwise. Per-token
rows are summed per document with one plain ``sum`` per dimension, which
Spark combines map-side.

Cosine scoring against the labels is unrolled arithmetic over those sums:
cosine does not change when a vector is scaled, so the mean's divisor
cancels, and the label vectors enter as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import tokenize

# Largest vocabulary (words x dimensions x 8 bytes) shipped to every task as a
# broadcast side; beyond it the lookup is a shuffle join.
BROADCAST_VECTOR_BYTES = 256 * 1024 * 1024
# Most labels scored as literals; a label set is a short list.
MAX_LABELS = 10_000


def vector_dim(vectors: DataFrame) -> int:
    """Length of the vectors of a ``(word, vector)`` table (one row read)."""
    row = vectors.select(F.size("vector").alias("d")).first()
    if row is None:
        raise ValueError("the word-vector table is empty")
    return int(row["d"])


def vocabulary_fits_broadcast(vectors: DataFrame, dim: int,
                              max_bytes: int = BROADCAST_VECTOR_BYTES) -> bool:
    """True when the vocabulary provably fits the broadcast budget; counts at
    most one row past the limit, never the whole table."""
    limit_rows = max(1, max_bytes // max(1, dim * 8 + 64))
    return vectors.limit(limit_rows + 1).count() <= limit_rows


def _sum_columns(dim: int) -> list[str]:
    return [f"s{i}" for i in range(dim)]


def embed_token_sums(docs: DataFrame, keys: list[str], vectors: DataFrame, dim: int,
                     carry: list[str] = (), broadcast: bool | None = None) -> DataFrame:
    """Per distinct ``keys``: ``n_tokens`` (all tokens, unknown and empty
    ones included), ``copies`` (input rows with that key) and the summed
    vector as columns ``s0..s{dim-1}`` (0 when no token is known).

    ``docs`` must hold ``keys``, ``tokens`` and the ``carry`` columns, which
    are constant per key (rows sharing a key are copies of one document).
    Copies scale the sums and the token count alike, so the mean is exact.
    """
    if broadcast is None:
        broadcast = vocabulary_fits_broadcast(vectors, dim)
    exploded = docs.select(*keys, *carry, F.posexplode_outer("tokens").alias("pos", "token"))
    vec = vectors.select(F.col("word").alias("token"), "vector")
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    # Carried columns are constant per key, so they join the grouping keys:
    # the buffers stay fixed-width numbers and the aggregation stays a
    # code-generated hash aggregate (a deterministic plan, so Spark can also
    # reuse its shuffle when one job needs the result twice).
    group = [*keys, *carry]
    if broadcast:
        joined = exploded.join(F.broadcast(vec), "token", "left")
        weight = F.lit(1)
        aggs = [F.count("token").alias("n_tokens")]
        copies = F.sum(F.when(first, F.lit(1)).otherwise(F.lit(0)))
    else:
        # Combine repeated tokens of a document before the shuffle join, so a
        # very frequent word costs one row per document, not one per use.
        per_token = (exploded.groupBy(*group, "token")
                     .agg(F.count(F.lit(1)).alias("uses"), F.count(F.when(first, 1)).alias("starts")))
        joined = per_token.join(vec, "token", "left")
        weight = F.col("uses")
        aggs = [F.sum(F.when(F.col("token").isNotNull(), F.col("uses")).otherwise(0)).alias("n_tokens")]
        copies = F.sum("starts")
    sums = [F.coalesce(F.sum(weight * F.col("vector")[i].cast("double")), F.lit(0.0)).alias(f"s{i}")
            for i in range(dim)]
    return joined.groupBy(*group).agg(*aggs, copies.cast("long").alias("copies"), *sums)


def mean_vector(dim: int) -> Column:
    """The mean vector from ``s0..`` and ``n_tokens``; zero without tokens."""
    n = F.col("n_tokens")
    return F.array(*[F.when(n > 0, F.col(f"s{i}") / n).otherwise(F.lit(0.0)) for i in range(dim)])


def label_vectors(labels: DataFrame, vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """``(position, topic, vector)``: each label embedded exactly as a
    document text."""
    dim = dim or vector_dim(vectors)
    docs = labels.select("position", "topic", tokenize("topic").alias("tokens"))
    sums = embed_token_sums(docs, ["position"], vectors, dim, carry=["topic"])
    return sums.select("position", "topic", mean_vector(dim).alias("vector"))


def collect_labels(label_vecs: DataFrame) -> list[tuple[int, str, list[float]]]:
    """Bring the label vectors to the driver, ordered by position.

    A label set is a short list; its size is checked before the
    collect so an oversized table fails fast instead of flooding the driver.
    """
    if label_vecs.limit(MAX_LABELS + 1).count() > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} labels")
    rows = label_vecs.orderBy("position").collect()
    return [(int(r["position"]), r["topic"], [float(x) for x in r["vector"]]) for r in rows]


def with_scores(sums: DataFrame, labels: list[tuple[int, str, list[float]]], dim: int,
                name: str = "_scores") -> DataFrame:
    """Add the array of cosine scores against every label, in label order;
    a score is 0 when either vector's norm is 0, and rounding never takes one
    beyond -1 or 1.

    Scoring runs once per document (not per token), so it is written as one
    higher-order expression over a literal label matrix: compact to plan and
    compile, and cheap next to the per-token work before it.
    """
    norms = [math.sqrt(sum(x * x for x in vec)) for _, _, vec in labels]
    unit = F.array(*[F.array(*[F.lit(x / n if n > 0 else 0.0) for x in vec])
                     for (_, _, vec), n in zip(labels, norms)])
    doc = F.array(*[F.col(f"s{i}") for i in range(dim)])
    dot = lambda u: F.aggregate(F.zip_with("_doc", u, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    return (sums.withColumn("_doc", doc)
            .withColumn("_dn", F.sqrt(F.aggregate("_doc", F.lit(0.0), lambda acc, x: acc + x * x)))
            .withColumn(name, F.when(F.col("_dn") > 0,
                                     F.transform(unit, lambda u: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot(u) / F.col("_dn")))))
                        .otherwise(F.array_repeat(F.lit(0.0), len(labels))))
            .drop("_doc", "_dn"))


def nearest_label(labels: list[tuple[int, str, list[float]]], scores: Column) -> Column:
    """Topic at the first maximum of ``scores`` (ties go to the earlier label)."""
    topics = F.array(*[F.lit(t) for _, t, _ in labels])
    return F.element_at(topics, F.array_position(scores, F.array_max(scores)).cast("int"))


def classify_sums(sums: DataFrame, labels: list[tuple[int, str, list[float]]], dim: int) -> DataFrame:
    """Add ``topic`` to a table of summed vectors."""
    return (with_scores(sums, labels, dim)
            .withColumn("topic", nearest_label(labels, F.col("_scores")))
            .drop("_scores"))


def expand_copies(df: DataFrame) -> DataFrame:
    """One row per copy, undoing the per-key grouping (the ``copies`` column
    is kept)."""
    from clicklens.operators.expand import repeat_rows
    return repeat_rows(df.withColumn("_copies", F.col("copies")), "_copies")
