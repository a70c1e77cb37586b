"""Groups of near-duplicate texts by exact Jaccard similarity of word n-grams.

Only texts that share one of their lowest-hashed shingles can be similar
enough, so each such shingle, with a band of set sizes, is a tile. Inside a
tile, hashed bitmaps bound the overlap of two sets from above: bits that
differ are shingles that differ. Texts that no bound rules out form candidate
groups, and only there the sorted shingle arrays are intersected.

Equal shingle sets are compared once, through one representative, and a group
is reported as links to its first member, so rows stay in proportion to the
texts even where thousands of them are alike.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.flat_text import (LOWER, flat_bytes, map_texts, mix, ragged, sorted_groups, span_hashes, spread,
                                     word_spans)
from clicklens.llm.links import components, settled, stored

#: Least bits of a signature. Larger sets get four bits for each shingle in
#: which similar sets may differ; unrelated sets then differ in twice as many.
SIGNATURE_BITS = 512
#: Sets in a block of one tile, and shingles in a block of one candidate group.
TILE_ROWS, GROUP_SHINGLES = 4096, 2_000_000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, offsets)``: each text's distinct word n-grams as sorted
    64-bit hashes. Words are runs without ASCII white space, A-Z lower-cased;
    fewer than ``words`` of them make one shingle."""
    data, offsets = flat_bytes(texts)
    data[:] = LOWER[data]
    starts, ends, at = word_spans(data, offsets)
    word = span_hashes(data, starts, ends)
    count = np.diff(at)
    short = (count > 0) & (count < words)
    sizes = np.where(short, 1, np.maximum(count - words + 1, 0))
    first = ragged(at[:-1], sizes)
    limit = np.repeat(np.where(short, count, words), sizes)
    gram = mix(limit.astype(np.uint64))
    for k in range(words):
        inside = k < limit
        gram[inside] = mix(gram[inside] ^ word[first[inside] + k]) + np.uint64(k)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((gram, owner))
    gram, owner = gram[order], owner[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    return gram[new], np.searchsorted(owner[new], np.arange(len(sizes) + 1))


def _signature(shingles: np.ndarray, percent: int) -> bytes:
    """Bit ``i`` is the parity of the shingles that hash to ``i``; so the bits
    in which two signatures differ are at most the shingles that do."""
    apart = 2 * len(shingles) * (100 - percent) // (100 + percent)
    width = max(SIGNATURE_BITS, 1 << (4 * apart).bit_length())
    place = (shingles >> np.uint64(20)) & np.uint64(width - 1)
    return np.packbits((np.bincount(place.astype(np.int64), minlength=width) & 1).astype(np.uint8)).tobytes()


def _same_width(signatures: list[bytes]) -> np.ndarray:
    """Signatures as rows of equal width. Halves of a longer one are combined,
    which gives the signature that fewer bits would have given."""
    width = min(map(len, signatures))
    if max(map(len, signatures)) == width:
        return np.frombuffer(b"".join(signatures), np.uint64).reshape(len(signatures), -1)
    return np.array([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8)) for s in signatures])


def _least_shared(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def _describe(words: int, percent: int):
    def run(texts: pa.Array) -> list:
        shingles, at = shingle_sets(texts, words)
        keys, signatures, lowest = [], [], []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            own = shingles[a:b]
            keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            signatures.append(_signature(own, percent) if b > a else None)
            lowest.append(own[:b - a - _least_shared(b - a, percent) + 1].view(np.int64) if b > a else [])
        return [np.diff(at), keys, signatures, lowest]
    return run


def pairs_of_blocks(block: Column, blocks: Column) -> Column:
    """The pairs ``low * blocks + high`` of blocks that hold ``block``, so
    that any two blocks meet in one of them."""
    return F.transform(F.sequence(F.lit(0), blocks - 1),
                       lambda other: F.least(block, other) * blocks + F.greatest(block, other))


def _tile_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "tile", 20_000):
            tile, ids = table.column("tile").to_numpy(), table.column("id").to_numpy()
            size = table.column("n_shingles").to_numpy()
            signatures = table.column("signature").to_pylist()
            edges = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]]))
            root = np.arange(len(ids))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                own, n = _same_width(signatures[a:b]), size[a:b]

                def near(i: int, rest: np.ndarray, own=own, n=n) -> np.ndarray:
                    both = n[i] + n[rest]
                    shared = (both - np.bitwise_count(own[i] ^ own[rest]).sum(axis=1, dtype=np.int64)) // 2
                    shared = np.minimum(shared, np.minimum(n[i], n[rest]))
                    return 100 * shared >= percent * (both - shared)

                root[a:b] = a + spread(b - a, near)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])
    return run


def _exact_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "tile"):
            tile, ids = table.column("tile").to_numpy(), table.column("id").to_numpy()
            sets = table.column("shingles").combine_chunks()
            at, flat = sets.offsets.to_numpy(), sets.values.to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]]))
            root = np.arange(len(ids))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if b - a < 2:
                    continue

                def near(i: int, rest: np.ndarray, a=a) -> np.ndarray:
                    own = flat[at[a + i]:at[a + i + 1]]
                    n = at[a + rest + 1] - at[a + rest]
                    others = flat[ragged(at[a + rest], n)]
                    place = np.minimum(np.searchsorted(own, others), len(own) - 1)
                    shared = np.add.reduceat(own[place] == others, np.cumsum(n) - n, dtype=np.int64)
                    return 100 * shared >= percent * (len(own) + n - shared)

                root[a:b] = a + spread(b - a, near)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])
    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row: the size of its
    shingle set and the smallest id that a chain of links reaches.

    Two texts link when ``100 * shared >= percent * all`` distinct shingles.
    Texts without a word, null ones included, link with nothing and are their
    own component. Repeated rows are returned as often as they occur. Other
    columns are ignored.
    """
    return settled(docs.sparkSession, lambda: _groups(docs, words, percent, key, text), "near-duplicates")


def _groups(docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    described = stored(map_texts(
        docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text")), "_text",
        "n_shingles long, set_key binary, signature binary, lowest array<long>", _describe(words, percent),
        keep_text=False), "shingle-sets")
    classes = stored(described.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id")),
                     "shingle-classes")
    members = described.select("id", "n_shingles", "set_key").join(classes, "set_key", "left")

    # Tiles: a low shingle that several classes share, and a band of sizes.
    firsts = stored(described.join(classes, (described.set_key == classes.set_key) & (described.id == classes.first_id),
                                   "left_semi").drop("set_key").dropDuplicates(["id"]), "shingle-representatives")
    lowest = firsts.select("id", "n_shingles", F.explode("lowest").alias("shingle"))
    shared = stored(lowest.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shared-shingles")
    step = -math.log(percent / 100) if percent < 100 else 1.0
    band = F.floor(F.log("n_shingles") / step)
    blocks = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    placed = stored(
        lowest.join(shared, "shingle")
        .select("id", "shingle", blocks.alias("blocks"), F.explode(F.array(band, band + 1)).alias("band"))
        .withColumn("part", F.explode(pairs_of_blocks(F.pmod(F.hash("id"), "blocks"), F.col("blocks"))))
        .select("id", F.xxhash64("shingle", "band", "part").alias("tile")), "tile-members")
    # Signatures travel only to tiles where sets meet that met in no other
    # tile; equal lists of members are told by 128 bits.
    lists = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"list{k}") for k in range(2)]
    useful = (placed.groupBy("tile").agg(F.count("*").alias("n"), *lists).where("n > 1")
              .groupBy("n", "list0", "list1").agg(F.min("tile").alias("tile")).select("tile"))
    tiles = placed.join(useful, "tile").join(firsts.select("id", "n_shingles", "signature"), "id")
    maybe = (tiles.repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(_tile_links(percent), "a long, b long").distinct())
    candidates = stored(components(stored(maybe, "candidate-links")), "candidate-groups")

    # Exact intersection inside the candidate groups.
    def sets(texts: pa.Array) -> list:
        shingles, at = shingle_sets(texts, words)
        return [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(shingles.view(np.int64) ^ np.int64(-2**63)))]

    whole = map_texts(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text"))
                      .join(candidates, "id").dropDuplicates(["id"]), "_text", "shingles array<long>", sets,
                      keep_text=False)
    volume = (candidates.join(firsts.select("id", "n_shingles"), "id").groupBy("component")
              .agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("blocks")))
    meeting = (whole.join(volume, "component")
               .withColumn("part", F.explode(pairs_of_blocks(F.pmod(F.hash("id"), "blocks"), F.col("blocks"))))
               .select("id", "shingles", F.xxhash64("component", "part").alias("tile")))
    links = (meeting.repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(_exact_links(percent), "a long, b long").distinct())
    groups = stored(components(stored(links, "near-duplicate-links")), "near-duplicate-groups")
    return (members.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.coalesce("component", "first_id", "id").alias("component_id")))
