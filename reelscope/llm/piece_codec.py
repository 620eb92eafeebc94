"""Encoding texts into SentencePiece ids and back.

The new words of a batch are joined into one text with a suffix array. A binary search finds all
places of every vocabulary piece; each place is an edge over the characters it spans. Sorted by word,
rank and position, the edges are relaxed: the best edge over two neighbouring symbols joins
them, until none is left. That is the merge order of byte-pair vocabularies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.suffixes import linear_order, prefix_keys

SPACE = "▁"  # stands for a space in the vocabulary
SIGNS = ".,;:!?|%*&$#)\""
TEXTS_AT_ONCE = 1000


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PieceCodec:
    """Encodes with a byte-pair vocabulary with byte fallback, as the model file at ``path`` describes it."""

    def __init__(self, path: str, max_words: int = 600_000):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        self.max_words, self.known = max_words, {}
        size = range(model.vocab_size())
        pieces = {i: model.id_to_piece(i) for i in size if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any(SPACE in p.lstrip(SPACE) for p in pieces.values()):
            raise ValueError("the vocabulary has pieces that reach from one word into the next")
        self.byte_ids = np.array([i for i in size if model.is_byte(i)], "<u4")
        self.neighbours = {p[i:i + 2] for p in pieces.values() for i in range(len(p) - 1)}
        self.bytes_of = {i: p.replace(SPACE, " ").encode() for i, p in pieces.items()}
        self.bytes_of |= {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.letters = {p: i for i, p in pieces.items() if len(p) == 1}
        self.alphabet = np.unique(_points("".join(pieces.values())))
        self.letter_ids = np.array([self.letters.get(chr(c), -1) for c in self.alphabet] + [-1])
        self.ids = np.array([i for i, p in pieces.items() if len(p) > 1])
        self.lengths = np.array([len(pieces[i]) for i in self.ids])
        self.codes = np.zeros((len(self.ids), self.lengths.max()), np.int64)
        for row, i in zip(self.codes, self.ids):
            row[:len(pieces[i])] = np.searchsorted(self.alphabet, _points(pieces[i])) + 1
        self.priority = np.unique([-model.get_score(int(i)) for i in self.ids], return_inverse=True)[1]

    def _places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of a piece in ``codes``."""
        longest = self.codes.shape[1]
        order = linear_order(prefix_keys(codes, longest))
        padded = np.concatenate([codes, np.zeros(longest, np.int64)])
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(codes))

        def bound(rows: np.ndarray, depth: int, above: int) -> np.ndarray:
            a, b, wanted = low[rows].copy(), high[rows].copy(), self.codes[rows, depth] + above
            while (a < b).any():
                middle = (a + b) // 2
                less = (a < b) & (padded[order[np.minimum(middle, len(order) - 1)] + depth] < wanted)
                a, b = np.where(less, middle + 1, a), np.where(less, b, np.minimum(b, middle))
            return a

        for depth in range(longest):
            rows = np.flatnonzero((self.lengths > depth) & (low < high))
            low[rows], high[rows] = bound(rows, depth, 0), bound(rows, depth, 1)
        count = np.where(low < high, high - low, 0)
        piece = np.repeat(np.arange(len(self.ids)), count)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        return order[low[piece] + offset], piece

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word (32 bits each), joined from single characters by the best edges first."""
        points = _points("\0".join(words) + "\0")
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        code = np.searchsorted(self.alphabet, points)
        known = self.alphabet[np.minimum(code, len(self.alphabet) - 1)] == points
        code = np.where(known, code + 1, len(self.alphabet) + 1)
        code[ends] = 0
        symbol = np.where(known, self.letter_ids[np.minimum(code - 1, len(self.alphabet))], -1)
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=-1))
        start, piece = self._places(code)
        order = linear_order(start)
        start, piece = start.take(order), piece.take(order)
        end, rank = start + self.lengths.take(piece), self.priority.take(piece)
        first = np.ones(len(points), bool)
        while len(start):
            ordinal = np.cumsum(first)
            within = ordinal.take(end - 1) - ordinal.take(start)
            live = np.flatnonzero(first.take(start) & first.take(end) & (within > 0))
            start, end, piece, rank = start.take(live), end.take(live), piece.take(live), rank.take(live)
            ready = np.flatnonzero(within.take(live) == 1)
            if not len(ready):
                break
            # Of each word, the edges of its best rank; of a chain that overlaps, every other one from the left.
            head = np.flatnonzero(np.diff(word.take(start.take(ready)), prepend=-1))
            ranks = rank.take(ready)
            best = np.repeat(np.minimum.reduceat(ranks, head), np.diff(head, append=len(ready)))
            ready = ready[ranks == best]
            place = ordinal.take(start.take(ready))
            chain = np.flatnonzero(np.diff(place, prepend=-2) != 1)
            ready = ready[(np.arange(len(ready)) - np.repeat(chain, np.diff(chain, append=len(ready)))) % 2 == 0]
            symbol[start[ready]] = self.ids[piece[ready]]
            first[np.flatnonzero(first)[ordinal[start[ready]]]] = False
        first[ends] = False
        at = np.flatnonzero(first)
        found, owner = symbol[at], word[at]
        cuts = np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        whole, unknown = found.astype("<u4").tobytes(), set(owner[found < 0].tolist())
        return [self._with_bytes(found[a:b], points[at[a:b]]) if i in unknown else whole[4 * a:4 * b]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]

    def _with_bytes(self, ids: np.ndarray, points: np.ndarray) -> bytes:
        """Characters that the vocabulary lacks become their UTF-8 bytes."""
        return b"".join(np.array([i], "<u4").tobytes() if i >= 0 else self.byte_ids[list(chr(p).encode())].tobytes()
                        for i, p in zip(ids.tolist(), points.tolist()))

    @staticmethod
    def words(text: str) -> list[str]:
        """The words of a text, each of which has one space before it; longer runs of spaces are spelled out."""
        parts = text.replace(SPACE, " ").split(" ")
        if "" not in parts:
            return parts
        found, spaces = [], 0
        for p in parts if text else []:
            spaces += 1
            if p:
                found.append(p if spaces == 1 else SPACE * spaces + p)
                spaces = 0
        return found + [SPACE * spaces] if spaces else found

    def _learn(self, words: set[str]) -> None:
        """Signs at a word's end are encoded apart if no piece joins them to the letter before."""
        cuts = {}
        for w in words:
            stem = w.rstrip(SIGNS)
            if stem and stem != w and w[len(stem) - 1:len(stem) + 1] not in self.neighbours:
                cuts[w] = stem, w[len(stem):]
        new = list(words.difference(cuts).union(stem for stem, _ in cuts.values()).difference(self.known))
        tails = list({tail for _, tail in cuts.values()})
        ids = self.encode_words([w if w[0] == SPACE else SPACE + w for w in new] + tails)
        self.known.update(zip(new, ids))
        of_tail = dict(zip(tails, ids[len(new):]))
        self.known.update((w, self.known[stem] + of_tail[tail]) for w, (stem, tail) in cuts.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [self.words(t or "") for t in texts]
        words = set().union(*split)
        missing = words.difference(self.known)
        if missing:
            if len(self.known) > self.max_words:
                self.known, missing = {}, words
            self._learn(missing)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        found = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return found.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """One codec for each Python worker, kept from task to task."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids`` for each row of ``doc_id, text``: the piece ids of whole texts.

    A null or empty text has no ids. Repeated rows and null ids are encoded like others; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = piece_codec(model_path).encode(part.column(1).to_pylist())
                offsets = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), ids)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` rows of ``doc_id, ids`` with their ``text``; ids that don't make up UTF-8 give replacement characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            texts = [piece_codec(model_path).decode((i.values.to_numpy() if i.is_valid else np.empty(0)).astype("<u4").tobytes()) for i in ids]
            yield pa.record_batch([batch.column(0), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
