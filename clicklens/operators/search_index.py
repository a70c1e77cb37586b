"""Full-text search over articles, answered from an index.

The index is three Parquet tables in one folder: ``postings`` (which article
has which word, how often), ``words`` (how many articles have it) and
``articles`` (title and length). Postings and words lie in folders by a hash
of the word, and inside them in the order of the words, so a search opens only
the folders of its words and skips most of each file. A word that nearly all
articles have is spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.ranking import top_k_per_group
from clicklens.sources.parquet import write_parquet

#: Folders by word hash, and thus most rows of the list of them.
SHARDS = 64
#: Words of text that one task indexes; its memory follows them.
WORDS_PER_TASK = 2_000_000
INDEX_SCHEMAS = {"postings": "word string, id string, length long, uses long, shard int",
                 "words": "word string, articles long, shard int"}
#: How fast repeats of a word stop counting, and how much a long text dampens.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: str | Column) -> Column:
    """The words of a text in order: runs of letters, combining marks and
    digits, in lower case. Accents count, punctuation and case don't."""
    runs = F.filter(F.split(text, r"[^\p{L}\p{M}\p{Nd}]+"), lambda w: w != "")
    return F.transform(runs, lambda w: F.lower(w))


def _shard(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def build_index(articles: DataFrame, folder: str, words_per_task: int = WORDS_PER_TASK) -> None:
    """Index ``articles (id, title, text)``, one row per id, in ``folder``.
    A null text has no words. The number of tasks grows with the texts, so
    that each has about ``words_per_task`` words."""
    root, spark = folder.rstrip("/"), articles.sparkSession
    # Lengths are taken before words become rows, else every row counts anew.
    split = (articles.select("id", "title", F.coalesce(words_of("text"), F.array().cast("array<string>")).alias("words"))
             .withColumn("length", F.size("words").cast("long")))
    write_parquet(split.select("id", "title", "length"), f"{root}/articles")
    total = spark.read.parquet(f"{root}/articles").agg(F.sum("length")).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-total // words_per_task))
    # An article's words are counted where the article is.
    postings = (split.select("id", "length", "words").repartition(parts, "id")
                .select("id", "length", F.explode("words").alias("word"))
                .groupBy("word", "id", "length").agg(F.count("*").alias("uses")).withColumn("shard", _shard("word")))
    order = ["shard", "word", "id"]
    (postings.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("shard").parquet(f"{root}/postings"))
    found = spark.read.schema(INDEX_SCHEMAS["postings"]).parquet(f"{root}/postings").groupBy("shard", "word").agg(F.count("*").alias("articles"))
    (found.repartition("shard").sortWithinPartitions("shard", "word")
     .write.mode("overwrite").partitionBy("shard").parquet(f"{root}/words"))


def search(spark: SparkSession, folder: str, phrases: DataFrame, k: int = 10) -> DataFrame:
    """``(phrase, rank, id, title, score)``: the ``k`` articles that match each
    distinct ``phrase`` best, ties by id.

    An article scores by every distinct word of the phrase that it has: more
    for rare words (BM25). Phrases without a known word, and null ones, give
    no rows. Only the index is read.
    """
    root = folder.rstrip("/")
    articles = spark.read.parquet(f"{root}/articles")
    total, mean = articles.agg(F.count("*"), F.avg("length")).first()
    asked = (phrases.select("phrase").distinct()
             .select("phrase", F.explode(F.array_distinct(words_of("phrase"))).alias("word"))
             .withColumn("shard", _shard("word")))
    shards = [r[0] for r in asked.select("shard").distinct().collect()]

    def table(name: str) -> DataFrame:
        return spark.read.schema(INDEX_SCHEMAS[name]).parquet(f"{root}/{name}").where(F.col("shard").isin(shards))

    weights = (asked.join(table("words"), ["shard", "word"])
               .withColumn("weight", F.log1p((total - F.col("articles") + 0.5) / (F.col("articles") + 0.5))))
    damped = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0))
    part = F.col("weight") * (SATURATION + 1) * F.col("uses") / (F.col("uses") + damped)
    # Added in the order of the words, so that equal articles tie exactly.
    parts = F.array_sort(F.collect_list(F.struct("word", part.alias("part"))))
    scored = (table("postings").join(weights, ["shard", "word"]).groupBy("phrase", "id").agg(parts.alias("parts"))
              .select("phrase", "id", F.aggregate("parts", F.lit(0.0), lambda s, p: s + p["part"]).alias("score")))
    best = top_k_per_group(scored, ["phrase"], k, [F.col("score").desc(), F.col("id").asc()])
    return best.join(articles.select("id", "title"), "id").select("phrase", "rank", "id", "title", "score")
