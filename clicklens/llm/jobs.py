"""Jobs over a data folder: each reads whole tables, applies one operator and
returns a row per document, vector or conversation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.context_tree import score_texts
from clicklens.llm.language_id import LanguageModel, identify, train
from clicklens.llm.near_vectors import near_duplicate_vectors
from clicklens.llm.packing import pack_documents
from clicklens.llm.piece_codec import encode_and_decode
from clicklens.llm.quality_rules import judged
from clicklens.llm.repeated_passages import remove_repeated_passages
from clicklens.llm.shingle_join import near_duplicate_groups
from clicklens.llm.token_alignment import align_texts, link_counts
from clicklens.llm.token_counts import count_tokens
from clicklens.llm.token_ids import read_definition
from clicklens.llm.top_search import top_scores
from clicklens.session import scratch_path
from clicklens.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def document_token_counts(spark: SparkSession, folder: str, cache_path: str | None = None,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and whether it exceeds a context of 512. Name
    a ``cache_path`` to keep the counts for later runs."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    counted = count_tokens(docs, read_definition(tokenizer_dir, TOKENIZER),
                           cache_path or scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, text)`` rows packed into sequences of at most 2,048 tokens."""
    return pack_documents(docs.select("doc_id", "text"), read_definition(tokenizer_dir, TOKENIZER))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder packed into sequences."""
    return pack(read_table(spark, folder, "documents"))


def fold(parts: int) -> Column:
    """A fixed share of the documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def learn_languages(docs: DataFrame) -> LanguageModel:
    """The language model of a corpus; a fifth of it is held out."""
    return train(docs.where(fold(5) != 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    return (identify(docs.select("doc_id", "text"), learn_languages(docs))
            .select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word
    shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 200-byte passages that occur
    more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to it."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        coded = encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), f.read())
    same = F.col("decoded") == F.replace(F.coalesce("text", F.lit("")), F.lit("▁"), F.lit(" "))
    return coded.select("doc_id", "n_pieces", "ids_crc32", F.sha2("decoded", 256).alias("decoded_sha256"),
                        same.alias("round_trip"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (score_texts(docs, docs.where(fold(7) != 2))
            .withColumn("held_out", fold(7) == 2))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text, and whether it is worth keeping."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept", "strays")


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a SentencePiece model
    correspond in every document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        aligned = align_texts(read_table(spark, folder, "documents").select("doc_id", "text"),
                              read_definition(tokenizer_dir, TOKENIZER), f.read())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return link_counts(aligned.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")
