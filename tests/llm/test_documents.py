"""Document operators against brute force on small made-up rows, odd ones
included: null, empty and very long texts, copies, ties and extra columns."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicklens.llm import repeated_passages
from clicklens.llm.context_tree import byte_grams, code_length, gram_scores, score_texts
from clicklens.llm.language_id import identify, train
from clicklens.llm.packing import BestFit, cut_lengths, pack_documents
from clicklens.llm.piece_codec import Neighbours, encode_and_decode, segment
from clicklens.llm.repeated_passages import remove_repeated_passages
from clicklens.llm.shingle_join import near_duplicate_groups
from clicklens.llm.token_counts import count_tokens, read_cache
from clicklens.llm.token_ids import read_definition
from clicklens.session import shared_dir
from clicklens.sources.files import list_names

WORD = re.compile(r"[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def texts():
    """Invented texts with shared passages, near copies and odd rows."""
    rng = random.Random(3)
    words = ["lo", "mira", "Tén", "osk", "brava", "unda", "kip", "sel", "varo", "ñu", "12", "x|y"]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage, base = prose(70), prose(120).split(" ")
    out = [None, "", " ", "a", "é", "<|endoftext|> x  y\n\n z", prose(20_000), "k" * 700, "one two", "one two"]
    out += [prose(rng.randrange(1, 90)) for _ in range(15)]
    out += [prose(30) + " " + passage + " " + prose(30) for _ in range(4)]
    for _ in range(6):
        near = list(base)
        near[rng.randrange(len(near))] = "changed"
        out.append(" ".join(near))
    return out + [out[20], out[20]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, piece int").repartition(3)


@pytest.fixture(scope="module")
def definition():
    return read_definition(None, "byte_bpe_50k.json")


def empty(docs):
    return docs.where("doc_id < 0")


def test_token_counts_equal_the_tokenizer_and_fill_the_cache(spark, docs, texts, definition, tmp_path):
    cache = str(tmp_path / "cache")
    plain = Tokenizer.from_str(definition)
    want = {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    for _ in range(2):  # the second run finds every count in the cache
        got = count_tokens(docs, definition, cache)
        assert {r.doc_id: r.n_tokens for r in got.collect()} == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    assert read_cache(spark, cache, "another tokenizer").count() == 0
    assert count_tokens(empty(docs), definition, cache).count() == 0


def test_packing_loses_nothing_and_leaves_no_gap(docs, texts, definition):
    plain = Tokenizer.from_str(definition)
    rows = pack_documents(docs, definition, capacity=256).collect()
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    by_doc, by_sequence = {}, {}
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, own in ids.items():
        assert [n for *_, n in sorted(by_doc[i])] == cut_lengths(len(own), 256)
    for parts in by_sequence.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(parts))
        assert sum(parts[-1]) <= 256
    assert pack_documents(empty(docs), definition).count() == 0


def test_best_fit_takes_the_fullest_bin_and_closes_it_first():
    bins = BestFit(10, open_bins=2)
    assert [bins.place(n) for n in (6, 7, 3, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    bins = BestFit(10, open_bins=1)
    assert [bins.place(n) for n in (8, 5, 2, 5)] == [(0, 0), (1, 0), (1, 5), (2, 0)]
    with pytest.raises(ValueError):
        bins.place(11)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups_equal_all_pairs(docs, texts, words, percent):
    sets = []
    for text in texts:
        w = WORD.findall((text or "").replace("T", "t"))
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, words, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicate_groups(empty(docs), words, percent).count() == 0


@pytest.mark.parametrize("merge_rows", [20_000, 3])
def test_repeated_passages_equal_a_count_of_all_windows(docs, texts, merge_rows):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + 200] for t in raw for k in range(len(t) - 199))
    got = {r.doc_id: r for r in remove_repeated_passages(docs, merge_rows=merge_rows).collect()}
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        assert bytes(got[i].kept) == bytes(c for c, g in zip(text, gone, strict=True) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(text), sum(gone))
        assert got[i].n_spans == len(re.findall(b"\1+", bytes(gone)))
    assert remove_repeated_passages(empty(docs)).count() == 0


def test_tables_of_earlier_steps_are_gone_when_passages_are_merged(spark, docs, monkeypatch):
    before, seen, merge = set(list_names(spark, shared_dir(spark))), [], repeated_passages._spans

    def looked_at(around, *settings):
        seen.extend(set(list_names(spark, shared_dir(spark))) - before)
        return merge(around, *settings)

    monkeypatch.setattr(repeated_passages, "_spans", looked_at)
    remove_repeated_passages(docs).collect()
    assert [name.rsplit("-", 1)[0] for name in seen] == ["surroundings"]


def test_one_copy_of_every_repeated_passage_can_stay(docs, texts):
    """Against a plain count: windows stay at their first place by digest."""
    raw = [(t or "").encode() for t in texts]
    first_row = {t: i for i, t in reversed(list(enumerate(raw)))}
    places = {}
    for text in sorted(first_row, key=lambda t: hashlib.sha256(t).digest()[:16]):
        for k in range(len(text) - 199):
            places.setdefault(text[k:k + 200], []).append((text, k))
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_passages(docs, keep_first_by="doc_id").collect()}
    for i, text in enumerate(raw):
        gone, stays = bytearray(len(text)), bytearray(len(text))
        for k in range(len(text) - 199):
            found = places[text[k:k + 200]]
            if len(found) > 1:
                gone[k:k + 200] = b"\1" * 200
                if found[0] == (text, k):
                    stays[k:k + 200] = b"\1" * 200
        left = bytes(c for c, g, s in zip(text, gone, stays, strict=True) if s or not g)
        assert got[i] == (left if first_row[text] == i or len(text) < 200 else b"")


def test_segment_equals_joining_the_best_neighbours_as_a_stream():
    """Made-up vocabularies, with ties and with pieces that no text reaches."""
    rng = random.Random(5)
    for _ in range(30):
        scores = {"".join(rng.choice("abc") for _ in range(rng.randrange(2, 6))): -rng.randrange(30) for _ in range(40)}
        neighbours = Neighbours(scores | dict.fromkeys("abc", 0))
        for size in (0, 1, 7, 200):
            text = "".join(rng.choice("abcd") for _ in range(size))
            parts = list(text)
            while joins := [(-scores[a + b], k) for k, (a, b) in enumerate(pairwise(parts)) if a + b in scores]:
                at = min(joins)[1]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            assert list(segment(text, neighbours)) == parts


def test_pieces_are_the_models_own_and_decode_to_the_text(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    library = SentencePieceProcessor(model_proto=model)
    for r in encode_and_decode(docs, model).collect():
        assert r.decoded == (texts[r.doc_id] or "")
        assert r.n_pieces == len(r.ids) and r.ids == library.encode(r.decoded)
    odd = ["     x          y", " " * 41 + "z", "\n\t <s> </s><unk> <0x0A>", "日本語のテキスト。" * 9, "aaaaab" * 30, "🙂🙂 ok\0"]
    got = encode_and_decode(spark.createDataFrame([(t,) for t in odd], "text string"), model).collect()
    assert {r.decoded: r.ids for r in got} == {t: library.encode(t) for t in odd}
    assert encode_and_decode(empty(docs), model).count() == 0


def test_context_tree_gives_probabilities_and_learns(spark, docs, texts):
    context = (byte_grams(pa.array(["mira va"]))[0][3:6] & ~np.uint64(255)).tolist()
    asked = spark.createDataFrame([(c | byte,) for c in context for byte in range(256)], "gram long")
    scores = {r.gram: r.score for r in gram_scores(docs, asked).collect()}
    for c in context:  # over all next bytes the chances add up to one
        assert sum(10 ** scores[c | byte] for byte in range(256)) == pytest.approx(1, abs=1e-4)
    got = {r.doc_id: r for r in score_texts(docs, docs).collect()}
    assert len(got) == len(texts) and got[6].bits_per_byte < 3 and got[0].score == got[1].score
    known = Counter(w for t in texts for w in WORD.findall((t or "").replace("T", "t")))
    total, kinds = sum(known.values()) + len(texts), len(known) + 2  # the end, and any unseen word
    assert got[8].base_score == pytest.approx(sum(
        np.log10((n + 1) / (total + kinds)) for n in (known["one"], known["two"], len(texts))))
    assert score_texts(docs, empty(docs)).count() == len(texts)


def test_every_context_of_the_corpus_counts(spark):
    """Half a million contexts, all of them rare, against a plain tree."""
    rng = random.Random(8)
    learned = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(15_000))
    tried = [learned[500:560], learned[9_000:9_040] + "?", "", None]

    def bits(text):
        padded = b"\0" * 5 + text.encode() + b"\0"
        for i in range(5, len(padded)):
            for bit in range(8):
                node = 1 << bit | padded[i] >> 8 - bit
                yield [(padded[i - depth:i], node) for depth in range(6)], padded[i] >> 7 - bit & 1

    counts = {}
    for path, one in bits(learned):
        for node in path:
            counts.setdefault(node, [0, 0])[one] += 1
    names = sorted(counts, key=lambda node: -len(node[0]))
    own = dict(zip(names, code_length(*np.array([counts[n] for n in names], float).T), strict=True))
    below, weight = Counter(), {}
    for context, node in names:
        mixed = own[context, node]
        if len(context) < 5:
            mixed = np.logaddexp(mixed, below[context, node]) - np.log(2)
        weight[context, node] = np.exp(own[context, node] - np.log(2) - mixed) if len(context) < 5 else 1
        if context:
            below[context[1:], node] += mixed
    docs = spark.createDataFrame(list(enumerate(tried)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, spark.createDataFrame([(learned,)], "text string")).collect()}
    for i, text in enumerate(tried):
        want = 0
        for path, one in bits(text or ""):
            chance, left, last = 0, 1, 0.5
            for node in path:
                if node in counts:
                    last = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
                    chance, left = chance + left * weight[node] * last, left * (1 - weight[node])
            chance += left * last
            want += np.log10(chance if one else 1 - chance)
        assert got[i] == pytest.approx(want, rel=1e-6)


def test_languages_are_told_apart_and_letterless_texts_rejected(spark):
    rng = random.Random(1)
    sounds = {"aa": ["lom", "mir", "tan"], "bb": ["šek", "öru", "wix"]}
    rows = [(i, " ".join(rng.choice(sounds[lang]) for _ in range(30)), lang)
            for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(known.where("doc_id < 80"))
    got = identify(known.where("doc_id >= 80"), model).collect()
    assert all(r.lang_pred == r.lang and not r.rejected for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score, r.rejected) for r in identify(odd, model).collect()} == {("und", 0.0, True)}
    nothing = train(known.where(F.lit(False)))
    assert {r.lang_pred for r in identify(known, nothing).collect()} == {"und"}


def test_each_of_five_equally_filled_languages_is_learned(spark):
    rng = random.Random(2)
    sounds = {"aa": ["lom", "mir"], "bb": ["šek", "öru"], "cc": ["wix", "quz"], "dd": ["hyp", "jav"], "ee": ["ñeb", "gôd"]}
    rows = [(i, " ".join(rng.choice(sounds[lang]) for _ in range(30)), lang)
            for i, lang in enumerate(sorted(sounds) * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify(known.where("doc_id >= 150"), train(known.where("doc_id < 150"))).collect()
    assert len(got) == 50 and all(r.lang_pred == r.lang and not r.rejected for r in got)
    few = train(known.where("doc_id < 5"))  # a row each: none to calibrate
    assert few.languages == tuple(sorted(sounds)) and few.sharpness == 1
