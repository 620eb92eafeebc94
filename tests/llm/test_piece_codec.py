"""Piece ids against the reference encoder, and exact round trips."""

import os
import random

import numpy as np

from reelscope.llm.piece_codec import PieceCodec, decode_texts, encode_texts

TEXTS = ["", "a", " ", "  a   b  ", "é😀日本語\n\tx\x00y", "<s> <0x41>", "the" * 500, "(word). word... Word,word", "a" * 3000]


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library():
    from sentencepiece import SentencePieceProcessor
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("etaoinshrdlu  .,é", k=200)) for _ in range(300)]
    codec, library = PieceCodec(model_file(), max_words=100), SentencePieceProcessor(model_file=model_file())
    for at in range(0, len(texts), 50):
        part = texts[at:at + 50]
        for text, ids in zip(part, codec.encode(part)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text)
            assert codec.decode(ids) == text


def test_round_trip_with_odd_rows(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + [(None, None, 0), (0, "", 0)], "doc_id long, text string, ids int")
    found = decode_texts(encode_texts(docs, model_file()), model_file()).collect()
    assert sorted(r.text for r in found) == sorted(TEXTS + ["", ""])
    assert encode_texts(docs.limit(0), model_file()).count() == 0
