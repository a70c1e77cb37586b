"""Token counts with a digest cache.

Counting tokens is costly and texts come back: copies within a delivery, and
the same documents in the next one. Counts are stored under the digest of the
text and the digest of the tokenizer's definition. A run joins its texts to
the stored counts, encodes one copy of each text that has none, and appends
those counts to the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.flat_text import text_blocks
from clicklens.llm.token_ids import TokenIds

CACHE = "text_digest binary, tokenizer_digest string, n_tokens long"


def read_cache(spark: SparkSession, cache_path: str, tokenizer_digest: str) -> DataFrame:
    """Stored counts of one tokenizer, one row per text digest. Two runs may
    have stored the same text; their counts are equal."""
    try:
        stored = spark.read.schema(CACHE).parquet(cache_path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        stored = spark.createDataFrame([], CACHE)
    return (stored.where(F.col("tokenizer_digest") == tokenizer_digest)
            .groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, definition: str, cache_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: tokens of the whole text, without added
    begin or end tokens.

    ``definition`` is the content of a tokenizer file. A null text counts as
    empty (0 tokens for most tokenizers). Rows are kept one for one, repeated
    rows included; an existing ``n_tokens`` column is replaced. The text is
    normalised only as the tokenizer itself does, so equal digests always mean
    equal counts.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()
    shipped = spark.sparkContext.broadcast(definition)  # a tokenizer file: a few MB whatever the data
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds.shared(shipped.value)
        for block in text_blocks(batches, "_text"):
            counts = encoder.counts(block.column("_text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("text_digest").cast(pa.binary()), pa.array([version] * len(counts), pa.string()),
                 pa.array(counts, pa.int64())], ["text_digest", "tokenizer_digest", "n_tokens"])

    misses = (docs.select(digest.alias("text_digest"), F.col(text).alias("_text"))
              .join(read_cache(spark, cache_path, version), "text_digest", "left_anti")
              .groupBy("text_digest").agg(F.first("_text").alias("_text")))
    misses.mapInArrow(encode, CACHE).write.mode("append").parquet(cache_path)
    # Written and read again, so the counts meet the texts in a plain join,
    # whose large partitions (one text held by many rows) Spark can split.
    counts = read_cache(spark, cache_path, version).select(F.col("text_digest").alias("_digest"), "n_tokens")
    return (docs.drop("n_tokens").withColumn("_key", digest)
            .join(counts, F.col("_key") == F.col("_digest")).drop("_key", "_digest"))
