"""Article topics: tokens, document vectors, cosine scores, nearest labels
and the per-topic reports.

Articles are embedded once per distinct dump line ``(source_file, line_no)``
(rows sharing it are copies of one line) and the resulting small table of
summed vectors carries ``copies``, so every report weights by copies instead
of recomputing vectors for repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import tokenize
from clicklens.operators.embedding import (classify_sums, collect_labels, embed_token_sums,
                                           expand_copies, label_vectors, mean_vector,
                                           vector_dim, with_scores)
from clicklens.operators.ranking import top_k_per_group

LINE_KEY = ["source_file", "line_no"]


def tokenize_articles(articles: DataFrame) -> DataFrame:
    """``(id, tokens)`` for every silver article row, repeats kept."""
    return articles.select("id", tokenize("text").alias("tokens"))


def article_sums(articles: DataFrame, vectors: DataFrame, dim: int,
                 keys: list[str] = LINE_KEY) -> DataFrame:
    """Summed token vectors per distinct article line, with ``id``,
    ``length`` (characters of the text), ``n_tokens`` and ``copies``."""
    docs = articles.select(*keys, "id", F.length("text").alias("length"),
                           tokenize("text").alias("tokens"))
    return embed_token_sums(docs, keys, vectors, dim, carry=["id", "length"])


class TopicModel:
    """Word vectors plus embedded labels: everything needed to classify."""

    def __init__(self, vectors: DataFrame, labels: DataFrame, dim: int | None = None):
        self.vectors = vectors
        self.dim = dim or vector_dim(vectors)
        self.label_table = label_vectors(labels, vectors, self.dim)
        self.labels = collect_labels(self.label_table)

    @property
    def topics(self) -> list[str]:
        return [t for _, t, _ in self.labels]

    def classify(self, articles: DataFrame, keys: list[str] = LINE_KEY) -> DataFrame:
        """Per distinct article line: id, length, copies, sums and ``topic``."""
        return classify_sums(article_sums(articles, self.vectors, self.dim, keys), self.labels, self.dim)

    def document_vectors(self, articles: DataFrame) -> DataFrame:
        sums = article_sums(articles, self.vectors, self.dim)
        return expand_copies(sums).select("id", mean_vector(self.dim).alias("vector"))

    def cosine_scores(self, articles: DataFrame) -> DataFrame:
        """One row per article row and label with the cosine ``score``."""
        sums = article_sums(articles, self.vectors, self.dim)
        meta = F.array(*[F.struct(F.lit(p).alias("position"), F.lit(t).alias("topic"))
                         for p, t, _ in self.labels])
        scored = (with_scores(sums, self.labels, self.dim)
                  .select("id", "copies", F.arrays_zip(meta.alias("m"), F.col("_scores").alias("s")).alias("z")))
        return (expand_copies(scored)
                .select("id", F.explode("z").alias("e"))
                .select("id", F.col("e.m.position").cast("int").alias("position"),
                        F.col("e.m.topic").alias("topic"), F.col("e.s").alias("score")))

    def article_topics(self, articles: DataFrame) -> DataFrame:
        return expand_copies(self.classify(articles)).select("id", "topic")


def length_sums(classified: DataFrame) -> DataFrame:
    """Per topic: article rows, the sum of their lengths, and the shortest and
    longest text. Such rows of several deliveries can be combined."""
    c = F.col("copies")
    return (classified.groupBy("topic")
            .agg(F.sum(c).alias("article_count"),
                 F.sum(F.col("length").cast("long") * c).alias("total_length"),
                 F.min("length").alias("min_length"), F.max("length").alias("max_length")))


def length_stats(classified: DataFrame) -> DataFrame:
    """Per topic: article rows, mean length rounded half up to 2 places, and
    the shortest and longest text."""
    return mean_lengths(length_sums(classified))


def mean_lengths(sums: DataFrame) -> DataFrame:
    """``length_sums`` as a report. The mean is rounded with exact integer
    arithmetic on the length sum, so no binary fraction can tip a half."""
    rounded = F.expr("(total_length * 200 + article_count) div (article_count * 2)").cast("double") / 100
    return sums.select("topic", F.col("article_count").cast("long"), rounded.alias("avg_length"),
                      F.col("min_length").cast("int"), F.col("max_length").cast("int"))


def labels_out_of_vocabulary(labels: DataFrame, vectors: DataFrame, articles: DataFrame) -> DataFrame:
    """Per label: whether the lower-cased label has a word vector, and how
    many corpus tokens equal it exactly."""
    lab = labels.select("position", "topic", F.lower("topic").alias("word"))
    words = [r["word"] for r in lab.select("word").distinct().limit(10_001).collect()]
    if len(words) > 10_000:
        raise ValueError("label set too large")
    in_vec = (lab.join(vectors.select("word", F.lit(True).alias("hit")), "word", "left")
              .select("position", "topic", "word", F.coalesce("hit", F.lit(False)).alias("in_vectors")))
    counts = (articles.select(F.explode(tokenize("text")).alias("word"))
              .where(F.col("word").isin(words))
              .groupBy("word").agg(F.count(F.lit(1)).alias("corpus_count")))
    return (in_vec.join(F.broadcast(counts), "word", "left")
            .select("position", "topic", "in_vectors",
                    F.coalesce("corpus_count", F.lit(0)).cast("long").alias("corpus_count")))


def top_words_per_topic(articles: DataFrame, classified: DataFrame, k: int = 10,
                        keys: list[str] = LINE_KEY) -> DataFrame:
    """Per topic, the ``k`` most frequent non-empty tokens, ties by token."""
    topic_of = classified.select(*keys, "topic")
    tokens = (articles.select(*keys, "text").join(topic_of, keys)
              .select("topic", F.explode(tokenize("text")).alias("token"))
              .where(F.col("token") != ""))
    counts = tokens.groupBy("topic", "token").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["topic"], k, [F.col("count").desc(), F.col("token").asc()])
    return ranked.select("topic", "rank", "token", "count")


def latest_revisions(articles: DataFrame) -> DataFrame:
    """One row per cleaned id: the largest ``rev_id`` (NULL losing), then the
    smallest source file and line number."""
    ranked = top_k_per_group(
        articles, ["id"], 1,
        [F.col("rev_id").desc_nulls_last(), F.col("source_file").asc(), F.col("line_no").asc()])
    return ranked.drop("rank")


def article_revision_summary(articles: DataFrame) -> DataFrame:
    """Per cleaned id: distinct revisions, first and last revision time and
    the number of distinct titles."""
    return (articles.groupBy("id")
            .agg(F.countDistinct("rev_id").alias("revisions"),
                 F.min_by("rev_ts", "rev_id").alias("first_rev_ts"),
                 F.max_by("rev_ts", "rev_id").alias("last_rev_ts"),
                 F.countDistinct("title").alias("titles")))


def topic_changes(articles: DataFrame, model: TopicModel) -> DataFrame:
    """Ids whose first and latest revision differ in topic, with both topics.

    Only these two rows of an id are classified. Rows without ``rev_id`` are
    ignored; among equal ones the smallest source file, then line, counts.
    """
    dated = articles.where(F.col("rev_id").isNotNull())
    ties = [F.col("source_file").asc(), F.col("line_no").asc()]
    ends = [top_k_per_group(dated, ["id"], 1, [order, *ties]).withColumn("revision", F.lit(name))
            for name, order in (("first", F.col("rev_id").asc()), ("latest", F.col("rev_id").desc()))]
    classified = model.classify(ends[0].unionByName(ends[1]).withColumn("page", F.col("id")), ["page", "revision"])
    return (classified.groupBy("id")
            .agg(*[F.max(F.when(F.col("revision") == name, F.col("topic"))).alias(f"{name}_topic")
                   for name in ("first", "latest")])
            .where(F.col("first_topic") != F.col("latest_topic")))
