"""Packing tokenised documents into fixed-length training sequences.

Minimum bin slack: the pieces that wait for a place form a multiset of lengths.
For every window a subset-sum dynamic program over a bitset (bit s is set if
some choice of pieces has s tokens) finds the fullest choice, and the stored
bitsets are walked back for the number of pieces of each length.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
_ID_BYTES = 4
# Byte-level vocabularies name bytes that don't print by the characters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_NAMES = dict(zip(_HIDDEN, range(256, 256 + len(_HIDDEN))))


def fullest_choice(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is the largest one up to ``room``."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, share = min(counts[length], room // length), 1
        while left > 0:  # shares of 1, 2, 4, ... pieces stand for every count
            share = min(share, left)
            steps.append((length, share, reach))
            reach |= (reach << (length * share)) & mask
            left, share = left - share, share * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += share
            total -= length * share
    return chosen


class Packer:
    """Places pieces into sequences; holds at most about ``pool_tokens`` waiting tokens."""

    def __init__(self, capacity: int, pool_tokens: int, first_sequence: int):
        self.capacity, self.pool_tokens = capacity, pool_tokens
        self.sequence, self.waiting = first_sequence, 0
        self.pool: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // _ID_BYTES
        self.pool.setdefault(length, []).append(piece)
        self.waiting += length

    def _take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= length
        return piece

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // _ID_BYTES
            self.rows.append((doc_id, start, length, ids, doc_tokens, self.sequence, offset))
            offset += length
        self.sequence += 1

    def _cut(self, length: int) -> tuple:
        """The first ``length`` tokens of the longest waiting piece; its rest keeps waiting."""
        doc_id, start, ids, doc_tokens = self._take(max(self.pool))
        if len(ids) > length * _ID_BYTES:
            self._wait((doc_id, start + length, ids[length * _ID_BYTES:], doc_tokens))
        return doc_id, start, ids[:length * _ID_BYTES], doc_tokens

    def _fill(self, room: int) -> None:
        """One full sequence; needs at least ``room`` waiting tokens. A piece is cut only if no choice fits exactly."""
        pieces = []
        longest = max(self.pool)
        if longest <= room:
            pieces.append(self._take(longest))
            room -= longest
        chosen = fullest_choice({k: len(v) for k, v in self.pool.items()}, room)
        for length, count in chosen.items():
            pieces.extend(self._take(length) for _ in range(count))
            room -= length * count
        while room:
            piece = self._cut(room)
            pieces.append(piece)
            room -= len(piece[2]) // _ID_BYTES
        self._place(pieces)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start, window = len(ids) // _ID_BYTES, 0, self.capacity * _ID_BYTES
        while total - start >= self.capacity:
            at = start * _ID_BYTES
            self._place([(doc_id, start, ids[at:at + window], total)])
            start += self.capacity
        if start < total:
            self._wait((doc_id, start, ids[start * _ID_BYTES:], total))
        if self.waiting > self.pool_tokens:
            while self.waiting > self.pool_tokens // 2:
                self._fill(self.capacity)

    def finish(self) -> None:
        """Places all that waits; the last tokens go to sequences of falling powers of two, which need no padding."""
        while self.waiting >= self.capacity:
            self._fill(self.capacity)
        while self.waiting:
            self._fill(1 << (self.waiting.bit_length() - 1))

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [[]] * len(_ARROW)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


class TextEncoder:
    """Token ids of texts as bytes, little-endian and 32 bits each.

    The vocabulary lower-cases, drops white space and splits letters from signs, so a
    text's ids are those of its words in turn. Words repeat far more often than
    texts, and each is encoded once while it stays in the bounded memory.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = True  # a word that only looks like a mark once it is lower-cased is none
        self.merge = self.tokenizer.model.tokenize
        self.max_words, self.known = max_words, {"": b""}

    def _merge_letters(self, words: list[str]) -> None:
        """Words of nothing but letters need no further splitting, only their bytes' names in the vocabulary."""
        for w in words:
            named = w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_NAMES)
            self.known[w] = array("I", [t.id for t in self.merge(named)]).tobytes()

    def _encode(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, found))

    def _learn(self, words: set[str]) -> None:
        """A word with signs at its end has the ids of its letters and then those of the signs."""
        stems = {w: w.rstrip(".,;:!?|%*&$#)\"") for w in words}
        split = {w: s for w, s in stems.items() if s != w and s.isalpha()}
        parts = {w for w in words if w not in split}
        parts.update(split.values())
        parts.update(w[len(s):] for w, s in split.items())
        parts = parts.difference(self.known)
        plain = {p for p in parts if p.isalpha() and is_normalized("NFC", p)}
        self._merge_letters(list(plain))
        self._encode(list(parts - plain))
        self.known.update((w, self.known[s] + self.known[w[len(s):]]) for w, s in split.items())

    def _encode_marked(self, text: str) -> bytes:
        """A text that holds marks such as the end of a text, each of which has an id of its own."""
        self.tokenizer.encode_special_tokens = False
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.encode_special_tokens = True
        return np.array(ids, "<u4").tobytes()

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            if text and any(mark in text for mark in self.marks):
                yield self._encode_marked(text)
                continue
            # A final sigma is lower-cased like any other.
            words = (text or "").replace("Σ", "σ").lower().replace("\n", " ").split(" ")
            missing = set(words).difference(self.known)
            if missing:
                if len(self.known) > self.max_words:
                    self.known = {"": b""}
                    missing = set(words) - {""}
                self._learn(missing)
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return TextEncoder(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                   pool_tokens: int = 1_000_000) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of at most ``capacity`` tokens, one row for each piece.

    ``ids`` holds the piece's token ids (little-endian, 32 bits each), ``start`` the number of
    its document's ids before it, ``doc_tokens`` the document's ids with the ``end_id`` that
    closes it, and ``offset`` the piece's place in its sequence. Each task packs what it has
    read and holds only ``pool_tokens`` waiting tokens, so nothing is shuffled. Sequences
    are full, but for at most ``log2(capacity)`` in a task, whose lengths are powers of two.

    A null or empty text is its ``end_id`` alone; repeated rows and null ids are packed like others.
    An empty table gives no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, pool_tokens, TaskContext.get().partitionId() << 32)
        encode, end = text_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    packer.add(doc_id, ids + end)
                if packer.rows:
                    yield packer.batch()
        packer.finish()
        yield packer.batch()

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pack, PIECES_SCHEMA)
