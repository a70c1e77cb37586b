"""Stages of the corpus preparation one after another, on made-up documents."""

import random

import corpus_pipeline


def test_a_repeated_row_and_rows_without_id_stay_once(spark):
    rng = random.Random(6)
    twice, nameless, plain = (" ".join(str(rng.randrange(10**6)) for _ in range(60)) for _ in range(3))
    rows = [(7, twice), (7, twice), (None, nameless), (None, nameless), (3, plain), (2, plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "cast(length(text) as long) n_chars")
    for stage in (corpus_pipeline.one_per_group, corpus_pipeline.without_repeats):
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [(0, nameless), (2, plain), (7, twice)]


def test_a_corpus_without_labels_stays_whole(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "", None), (3, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2, 3]


def test_only_characters_split_by_a_cut_go(spark):
    """Made-up texts: "é" and "è" share their first byte, which the passage takes with it."""
    rng = random.Random(9)
    passage = " ".join(str(rng.randrange(10**6)) for _ in range(60))
    rows = [(1, "a \ufffd b"), (2, "x\ufffd" + passage + "é end"), (3, "y" + passage + "è stop")]
    whole = {i: text for i, text in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "cast(length(text) as long) n_chars")
    got = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert got in (whole | {2: "x\ufffd end"}, whole | {3: "y stop"})


def test_a_passage_that_three_documents_share_stays_once(spark):
    rng = random.Random(4)
    passage = " ".join(str(rng.randrange(10**6)) for _ in range(60))
    rows = [(i, f"begin {i} {passage} end {i}", "own", 0.5, True) for i in range(3)] + [(9, None, "own", 0.5, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, score double, row boolean")
    got = corpus_pipeline.without_repeats(spark, docs, "")
    assert got.columns == docs.columns
    rows = got.collect()
    assert sum(passage in r.text for r in rows) == 1
    assert all(r.text.startswith("begin") and r.text.endswith(str(r.doc_id)) for r in rows) and len(rows) == 3
    assert {(r.kept, r.score, r.row) for r in rows} == {("own", 0.5, True)}


def test_a_shared_passage_of_short_words_stays_once(spark):
    """Made-up texts that share 60 words in 119 bytes, once with line breaks."""
    words = [chr(97 + i * i % 26) for i in range(60)]
    passage = " ".join(words)
    rows = [(1, f"begin one {passage} end one"), (2, "begin two " + "\n".join(words) + " stop two"),
            (3, f"begin three {' '.join(words[:49])} end three"), (4, passage), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert got == {1: rows[0][1], 2: "begin two  stop two", 3: rows[2][1]}


def test_columns_named_like_a_stages_own_keep_their_values(spark):
    """Made-up texts in two invented languages."""
    rng = random.Random(8)
    words = {"aa": ["lomi", "tarel", "osk"], "bb": ["zhu", "qix", "vyp"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang, -1.0, "own") for i in range(40) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    got = corpus_pipeline.known_language(spark, docs, "")
    assert got.columns == docs.columns and sorted(got.collect()) == sorted(docs.collect())


def test_empty_tables_and_unlabelled_folders_run_through(spark, tmp_path):
    rows = [(1, None, None, 9, "some text"), (2, None, None, 10, "other text"), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    for name, table, left in (("unlabelled", docs, {1, 2}), ("empty", docs.limit(0), set())):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / name)).collect()} == left
