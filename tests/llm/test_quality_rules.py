"""Text measures against plain Python, and fences on made-up corpora."""

import random
import re
from collections import Counter

import pytest

from clicklens.llm.quality_rules import fences, judged, measured

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    found, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if found[window] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark):
    rng = random.Random(5)
    pick = ["a", "bé", "#c", "d\xa0d", "\n", "\n\n", "\t", "x|y", "\r\n", "長い"]
    texts = [None, "", " ", "\n", "a", "a b c a b c", "a a a a", "l\nl\n l\nl", "x\n\nx\n", "w " * 40_000]
    texts += [rng.choice(["", " "]).join(rng.choice(pick) for _ in range(rng.randrange(60))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, n_words string")
    found = measured(docs.repartition(2)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row)[1:] == plain(texts[row.id]), texts[row.id]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose, code with many symbols, and a few odd texts in each."""
    rng = random.Random(7)

    def text(symbols, n=80):
        return " ".join(rng.choice("abcdefgh") * rng.randrange(3, 7) + "#" * (rng.random() < symbols) for _ in range(n))

    rows = [(i, text(0), "en", "prose") for i in range(300)] + [(300 + i, text(0.5), "en", "code") for i in range(300)]
    rows += [(600, text(0.5), "en", "prose"), (601, "short text", "en", "prose"), (602, "same old words " * 40, "en", "prose"),
             (603, text(0), "en", "new"), (604, text(0), None, None), (605, None, "en", "prose"), (606, "", None, "code")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_each_source_sets_its_own_fences(corpus):
    found = {r.doc_id: r for r in judged(corpus, least=100).collect()}
    assert len(found) == 607
    assert all(found[i].kept for i in range(600))
    assert found[600].strays == ["symbols"] and not found[600].kept
    assert {i for i, r in found.items() if r.base_failed} == {601, 602, 605, 606}
    assert found[603].kept and found[604].kept


def test_small_sources_take_the_fences_of_their_language(corpus):
    rows = measured(corpus)
    by = {(r._language, r._source): r for r in fences(rows.where("n_words >= 50"), "lang", "source", least=100).collect()}
    assert by["en", "prose"].symbols_high < 0.2 < by["en", "code"].symbols_high
    assert by["en", "new"].symbols_high > by["en", "code"].symbols_high


def test_empty_table(corpus):
    assert judged(corpus.limit(0)).count() == 0
