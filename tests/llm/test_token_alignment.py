"""Token alignment against a plain walk over both tokenizers' ends."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicklens.llm.token_alignment import KEEP_PIECES, WORK, ByteIds, align_texts, link_counts, overlaps, split_merge
from clicklens.llm.token_ids import read_definition

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_of_the_merge_start_where_a_plain_merge_passes():
    a, b = np.array([1, 3, 3, 8]), np.array([2, 3, 9])
    order = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
    steps = np.arange(8)
    assert split_merge(a, b, steps).tolist() == [sum(side == 0 for _, side in order[:n]) for n in steps]


@pytest.mark.parametrize("size", [1, 5, WORK - 1, WORK, 5 * WORK])
def test_overlaps_equal_all_pairs(size):
    rng = np.random.default_rng(size)
    for share in (0.05, 0.5, 1.0):
        a, b = (np.append(np.flatnonzero(rng.random(size) < share), size) + 1 for _ in range(2))
        left, right, a_group, b_group = overlaps(a, b)
        a_start, b_start = np.append(0, a[:-1]), np.append(0, b[:-1])
        expected = np.argwhere((a_start[:, None] < b) & (b_start < a[:, None]))
        assert np.column_stack([left, right]).tolist() == expected.tolist()
        common = np.intersect1d(a, b)
        assert a_group.tolist() == np.searchsorted(common, a).tolist()
        assert b_group.tolist() == np.searchsorted(common, b).tolist()


def plain(text, first, second):
    """``(links, groups)`` by character; for texts of ASCII characters."""
    a = first.encode(" " + text, add_special_tokens=False)
    b = second.encode(text)
    a = list(zip(a.ids, [e for _, e in a.offsets], strict=True))
    b = list(zip(b, accumulate(1 if second.is_byte(i) else len(second.id_to_piece(i)) for i in b), strict=True))
    links, groups, i, j, group = [], [], 0, 0, ([a[0][0]], [b[0][0]])
    while True:
        links.append((a[i][0], b[j][0]))
        x, y = a[i][1], b[j][1]
        i, j = i + (x <= y), j + (y <= x)
        if x == y:
            groups.append("|".join(",".join(map(str, side)) for side in group))
            group = ([], [])
            if i == len(a):
                return links, ";".join(groups)
        if x <= y:
            group[0].append(a[i][0])
        if y <= x:
            group[1].append(b[j][0])


def test_texts_equal_a_plain_walk(spark):
    rng = random.Random(2)
    words = ["alignment", "of", "unlikely", "tokens", "<|endoftext|>", "<s>", "12345", "(x)", "  ", "\n", "zqxj"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    texts += [texts[0], " ", "a", "word " * 30_000]
    odd = [None, "", "a ▁ b"]
    rows = [(i, t, 7) for i, t in enumerate(texts + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    found = {r.doc_id: r for r in link_counts(align_texts(docs, read_definition(None, "byte_bpe_50k.json"), model)).collect()}
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=model)
    expected = [plain(t, first, second) for t in texts]
    counts = Counter(link for links, _ in expected for link in links)
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    assert len(found) == len(rows)
    for i, (links, groups) in enumerate(expected):
        row = found[i]
        assert row.groups == groups
        assert (row.n_links, row.n_groups) == (len(links), groups.count("|"))
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == top[link[1]] for link in links)
    for i in range(len(texts), len(rows)):
        assert tuple(found[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")) == (
            0, 0, 0, 0, "", 0, 0)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        assert link_counts(align_texts(docs, read_definition(None, "byte_bpe_50k.json"), f.read())).count() == 0


def test_memory_of_pieces_stays_bounded():
    codec = ByteIds(read_definition(FOLDER, "byte_bpe_50k.json"))
    texts = [" " + " ".join(map(str, range(start, start + 50_000))) for start in range(0, 600_000, 50_000)]
    first, _ = codec.ids_of(pa.array(texts[:1]))
    for text in texts:
        codec.ids_of(pa.array([text]))
        assert len(codec.known) <= KEEP_PIECES + 50_000
    assert codec.ids_of(pa.array(texts[:1]))[0].tolist() == first.tolist()
