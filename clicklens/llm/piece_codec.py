"""Encoding texts to SentencePiece vocabulary ids and back.

The models are of the byte-pair kind: neighbours join in the order of their
piece's score, so a text's pieces are not those with the highest total score.
But whether two pieces may stand side by side depends on these two alone, and
for every place in a text exactly one last piece fits behind the pieces before
it. A streaming Viterbi search therefore keeps that piece for each of the last
places that a piece can still reach back to, and commits pieces as soon as the
paths to all of those places run through one boundary. Characters outside the
vocabulary become byte pieces, so decoding gives the text back.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clicklens.llm.flat_text import map_texts, ragged
from clicklens.llm.token_ids import KEEP, VISIBLE, TokenIds

SPACE = "▁"


class Neighbours:
    """Which pieces of a vocabulary can follow each other in a text.

    ``scores`` ranks the pieces: of all neighbours that form a piece, those
    with the highest score join first, the leftmost of equals.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.joins: dict[str, list[tuple[str, str, float]]] = {}
        self.known: dict[tuple[str, str], bool] = {}

    def history(self, piece: str) -> list[tuple[str, str, float]]:
        """How a piece grows out of its characters: its first and last part
        before each join, and that join's score. Empty if something else
        comes out, so that no text has this piece."""
        found = self.joins.get(piece)
        if found is None:
            parts, found = list(piece), []
            while True:
                scores = [self.scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
                top = max(scores, default=-math.inf)
                found.append((parts[0], parts[-1], top))
                if top == -math.inf:
                    break
                at = scores.index(top)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.joins[piece] = found = found if len(parts) == 1 else []
        return found

    def fit(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``, or begin a text if that is
        empty: both grow side by side, and no join across their border ever
        comes first."""
        if not before:
            return bool(self.history(piece))
        fits = self.known.get((before, piece))
        if fits is None:
            if len(self.known) > KEEP:
                self.known.clear()
            fits = self.known[before, piece] = self._stay_apart(self.history(before), self.history(piece))
        return fits

    def _stay_apart(self, left: list[tuple[str, str, float]], right: list[tuple[str, str, float]]) -> bool:
        i = j = 0
        while left and right:
            (_, end, left_next), (start, _, right_next) = left[i], right[j]
            across = self.scores.get(end + start, -math.inf)
            if across > left_next and across >= right_next:
                return False
            if left_next == right_next == -math.inf:
                return True
            if left_next >= right_next:
                i += 1
            else:
                j += 1
        return False


def segment(text: str, neighbours: Neighbours) -> Iterator[str]:
    """The pieces of ``text``, as a stream. A character that the vocabulary
    lacks is a piece of its own."""
    scores, longest, fit = neighbours.scores, neighbours.longest, neighbours.fit
    last, back = {0: ""}, {}
    done = 0
    for end in range(1, len(text) + 1):
        for start in range(max(done, end - longest), end):
            piece = text[start:end]
            if (piece in scores or start == end - 1) and fit(last[start], piece):
                last[end], back[end] = piece, start
                break
        if end < len(text) and end - done < 2 * longest:
            continue
        # The boundary that the paths to all open places share.
        common = end
        for place in range(end - 1, max(done, end - longest) if end < len(text) else end - 1, -1):
            while place != common:
                if place > common:
                    place = back[place]
                else:
                    common = back[common]
        bounds = [common]
        while bounds[-1] > done:
            bounds.append(back[bounds[-1]])
        for start, stop in zip(bounds[:0:-1], bounds[-2::-1], strict=True):
            yield text[start:stop]
        for place in range(done, common):
            last.pop(place)
            back.pop(place, None)
        done = common


class PieceIds(TokenIds):
    """A SentencePiece model's vocabulary for whole columns. Texts come with
    the leading space that the model puts in front of them."""

    def __init__(self, definition: bytes):
        model = SentencePieceProcessor(model_proto=definition)
        if model.normalize("a  ﬁ") != f"{SPACE}a{SPACE * 2}ﬁ":
            raise ValueError("the model rewrites texts, so decoding could not give them back")
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.number = {p: i for i, p in enumerate(names)
                       if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))}
        self.neighbours = Neighbours({p: model.get_score(i) for p, i in self.number.items()})
        if not all(score.is_integer() for score in self.neighbours.scores.values()):
            raise ValueError("the scores are no ranks, so the model is not of the byte-pair kind")
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(names) if model.is_byte(i)}
        by_id = [p.replace(SPACE, " ").encode() for p in names]
        for byte, i in self.bytes.items():
            by_id[i] = bytes([byte])
        self.piece_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.piece_size = np.array([len(p) for p in by_id])
        self.piece_start = np.cumsum(self.piece_size) - self.piece_size
        self.by_piece = not any(SPACE in p.lstrip(SPACE) for p in self.number)
        self._forget()

    def _cuts(self, data: np.ndarray, n: int) -> np.ndarray:
        """In front of a space after a visible character of one or two bytes."""
        cut = np.zeros(n, bool)
        before = np.zeros(n, bool)
        before[1:] = (data[:n - 1] < 0x80) & VISIBLE[data[:n - 1]]
        before[2:] |= (data[:n - 2] >= 0xC3) & (data[:n - 2] < 0xE0)
        cut[data[:n] == 0x20] = before[data[:n] == 0x20]
        return cut

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        sizes = []
        for text in texts:
            begin = len(ids)
            for piece in segment(text.replace(" ", SPACE), self.neighbours):
                known = self.number.get(piece)
                ids.extend([known] if known is not None else [self.bytes[b] for b in piece.encode()])
            sizes.append(len(ids) - begin)
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text's UTF-8 bytes, without the leading space."""
        return self.piece_bytes[ragged(self.piece_start[ids], self.piece_size[ids])].tobytes()[1:]


def encode_and_decode(docs: DataFrame, definition: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``n_pieces``, ``ids_crc32`` and ``decoded``, the
    text read back from the ids.

    ``definition`` is the content of a model file of the byte-pair kind; the
    ids are those that the model itself gives. Null and empty texts have
    no pieces and decode to an empty text. The character U+2581 stands for a
    space in such models and comes back as one. Columns already named like a
    new one are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)  # a model file: about a MB

    def run(texts: pa.Array) -> list:
        codec = PieceIds.shared(shipped.value)
        ids, at = codec.ids_of(texts)
        own = [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        return [own, np.diff(at), [zlib.crc32(i.astype("<u4").tobytes()) for i in own],
                [codec.decode(i).decode() for i in own]]

    new = "ids array<int>, n_pieces long, ids_crc32 long, decoded string"
    spaced = F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise("")
    return map_texts(docs.withColumn("_spaced", spaced), "_spaced", new, run, keep_text=False)
