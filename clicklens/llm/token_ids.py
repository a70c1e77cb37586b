"""Token ids of whole texts, each distinct piece of text encoded once.

A byte-level BPE tokenizer that splits with its standard pattern always cuts
in front of a space that a visible character follows. Texts are therefore cut
there first, and a piece that was seen before takes its ids from memory. Any
other tokenizer gets whole texts.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clicklens.llm.flat_text import flat_bytes, ragged, span_hashes

#: Distinct pieces a Python worker keeps before it starts afresh.
KEEP = 3_000_000

#: Bytes that begin a visible character: printable ASCII and lead bytes of
#: UTF-8 ranges without white space.
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = True
VISIBLE[0xC3:0xE0] = True
VISIBLE[0xE4:0xF5] = True


def read_definition(tokenizer_dir: str | None, name: str) -> str:
    """The tokenizer file's contents, read once by the caller and handed to
    the tasks; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class TokenIds:
    """Encodes text columns; one instance serves all tasks of a worker."""

    keep = KEEP
    _shared: dict[tuple, TokenIds] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        added = "".join(t["content"] for t in parts.get("added_tokens", []))
        self.by_piece = (parts["model"].get("type") == "BPE" and not parts.get("normalizer")
                         and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and " " not in added)
        self._forget()

    @classmethod
    def shared(cls, definition: str | bytes) -> TokenIds:
        key = cls, hash(definition)
        if key not in cls._shared:
            cls._shared[key] = cls(definition)
        return cls._shared[key]

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def _cuts(self, data: np.ndarray, n: int) -> np.ndarray:
        """Places inside the texts where no token crosses."""
        return (data[:n] == 0x20) & VISIBLE[data[1:n + 1]]

    def _pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each piece of the column its place in memory, and the pieces'
        offsets by text."""
        data, offsets = flat_bytes(column)
        n = int(offsets[-1])
        cut = np.zeros(n + 1, bool)
        cut[:n] = self._cuts(data, n)
        cut[offsets] = True
        cut[n] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], n)[:len(starts)]
        hashes = span_hashes(data, starts, ends)
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.keep:
            self._forget()
        spot = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = spot < len(self.known)
        new[inside] = self.known[spot[inside]] != distinct[inside]
        if new.any():
            raw, where = data.tobytes(), at[new]
            ids, sizes = self._encode([raw[s:e].decode() for s, e in zip(starts[where], ends[where], strict=True)])
            begin = len(self.ids) + np.cumsum(sizes) - sizes
            self.place = np.insert(self.place, spot[new], len(self.first) + np.arange(len(where)))
            self.known = np.insert(self.known, spot[new], distinct[new])
            self.ids = np.concatenate([self.ids, ids])
            self.first, self.size = np.concatenate([self.first, begin]), np.concatenate([self.size, sizes])
        return self.place[np.searchsorted(self.known, distinct)][back], np.searchsorted(starts, offsets)

    def counts(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        if not self.by_piece:
            return self._encode(column.fill_null("").to_pylist())[1]
        pieces, per_text = self._pieces(column)
        return np.diff(np.concatenate([[0], np.cumsum(self.size[pieces])])[per_text])

    def ids_of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: all token ids and where each text's begin."""
        if not self.by_piece:
            ids, sizes = self._encode(column.fill_null("").to_pylist())
            return ids, np.concatenate([[0], np.cumsum(sizes)])
        pieces, per_text = self._pieces(column)
        sizes = self.size[pieces]
        return (self.ids[ragged(self.first[pieces], sizes)],
                np.concatenate([[0], np.cumsum(sizes)])[per_text])
