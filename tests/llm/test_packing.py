"""Packing: every id lies in exactly one piece, sequences are full, ids equal the tokenizer's."""

import itertools
import os
import random

import numpy as np

from reelscope.llm.packing import Packer, TextEncoder, fullest_choice, pack_documents


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fullest_choice_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 15) for _ in range(rng.randint(0, 8))]
        room = rng.randint(1, 40)
        counts = {n: lengths.count(n) for n in lengths}
        chosen = fullest_choice(counts, room)
        assert all(n <= counts[k] for k, n in chosen.items())
        best = max(s for r in range(len(lengths) + 1) for c in itertools.combinations(lengths, r) if (s := sum(c)) <= room)
        assert sum(k * n for k, n in chosen.items()) == best


def test_encoder_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(vocabulary())
    texts = ["Plain words, twice. Plain words!", "", "It's ΣΟΦΟΣ\tand\x1cİstanbul été \n\n 12ab3 <|endoftext|>", "a" * 3000, "no <|ENDOFTEXT|> mark", "日本語 😀😀 x\r\ny", None]
    encode = TextEncoder(vocabulary(), max_words=3)
    for text, ids in zip(texts, encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def check_layout(rows, capacity):
    """Pieces tile each document and each sequence; all sequences are full or a power of two long."""
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r[0], []).append((r[1], r[2], r[4]))
        sequences.setdefault(r[5], []).append((r[6], r[2]))
    for pieces in docs.values():
        at = 0
        for start, length, total in sorted(pieces):
            assert start == at and length > 0
            at += length
        assert at == total
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == capacity or at < capacity and at & (at - 1) == 0


def test_packer_places_every_token_once():
    rng, packer = random.Random(2), Packer(64, 500, 0)
    for doc in range(400):
        packer.add(doc, np.arange(rng.choice([1, 5, 17, 33, 64, 65, 200]), dtype="<u4").tobytes())
    packer.finish()
    check_layout(packer.rows, 64)
    assert all(np.frombuffer(r[3], "<u4").tolist() == list(range(r[1], r[1] + r[2])) for r in packer.rows)


def test_pack_documents_with_odd_rows(spark):
    rows = [(1, "one two three " * 50, 0), (2, None, 0), (3, "", 0), (None, "no id", 0), (4, "same", 0), (5, "same", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    found = pack_documents(docs, vocabulary(), capacity=16).collect()
    check_layout([tuple(r) for r in found], 16)
    assert {r.doc_id for r in found} == {1, 2, 3, 4, 5, None}
    assert [r.doc_tokens for r in found if r.doc_id in (2, 3)] == [1, 1]
    assert pack_documents(docs.limit(0), vocabulary()).count() == 0
