"""Word count: the health check's split on the space character, over any
text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import split_on_space


def word_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """``(word, count)`` over every text: split at U+0020 only, case-sensitive,
    empty words counted. Counts combine map-side before the shuffle."""
    words = texts.select(F.explode(split_on_space(column)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# The fixed sentence of the batch's health check. It has a repeated word, one in two
# spellings that differ in case, and a doubled space.
HEALTH_CHECK_SENTENCE = "north wind  turns North at the north gate"


def health_check(spark) -> DataFrame:
    """Word count of the fixed sentence; raises when Spark cannot run it."""
    df = spark.createDataFrame([(HEALTH_CHECK_SENTENCE,)], "text string")
    result = word_count(df)
    total = result.agg(F.sum("count")).first()[0]
    expected = len(HEALTH_CHECK_SENTENCE.split(" "))
    if total != expected:
        raise RuntimeError(f"health check counted {total} words, expected {expected}")
    return result
