"""Tokenizer and word-count edge cases."""

from pyspark.sql import functions as F

from clicklens.functions.text import split_on_space, tokenize
from clicklens.functions.values import digits_only, is_int_id, parse_count
from clicklens.operators.words import health_check, word_count


def _tokens(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(tokenize("t")).collect()]


def test_tokenize_special_cases(spark):
    got = _tokens(spark, ["", "   ", " A  b\t", "Word.\nNext", "a b", "x\x0by", None])
    assert got == [[""], [], ["", "a", "", "b"], ["word.", "next"], ["a b"], ["x", "y"], None]


def test_tokenize_final_sigma(spark):
    assert _tokens(spark, ["ΟΔΟΣ ΑΣ."]) == [["οδος", "ας."]]


def test_split_on_space_keeps_empty_words(spark):
    df = spark.createDataFrame([("a  b ",), ("",)], "t string")
    assert [r[0] for r in df.select(split_on_space("t")).collect()] == [["a", "", "b", ""], [""]]


def test_word_count_case_sensitive(spark):
    df = spark.createDataFrame([("Hello hello Hello",), ("",)], "text string")
    assert {r.word: r["count"] for r in word_count(df).collect()} == {"Hello": 2, "hello": 1, "": 1}


def test_health_check(spark):
    counts = {r.word: r["count"] for r in health_check(spark).collect()}
    assert counts == {"north": 2, "North": 1, "wind": 1, "": 1, "turns": 1, "at": 1, "the": 1, "gate": 1}


def test_ids_and_counts(spark):
    df = spark.createDataFrame([("id-12",), ("-3",), ("2147483647",), ("2147483648",), ("n/a",), ("007",)], "v string")
    got = [(r[0], r[1]) for r in df.select(digits_only("v").alias("d")).select("d", is_int_id("d")).collect()]
    assert got == [("12", True), ("3", True), ("2147483647", True), ("2147483648", False), ("", False),
                   ("007", True)]
    n = spark.createDataFrame([("12\n",), (" 12 ",), ("+5",), ("1,234",), ("12.0",), ("\t7",), ("-2",), ("3000000000",)], "n string")
    assert [r[0] for r in n.select(parse_count("n")).collect()] == [None, 12, 5, None, None, None, -2, None]
    assert n.select(parse_count("n", 64)).collect()[-1][0] == 3000000000
