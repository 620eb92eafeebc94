"""Language model: counts against plain Python, and held-out texts more probable than by word counts alone."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelscope.llm.language_model import END, Model, Vocabulary, score_texts, vocabulary, word_scores, words_of


def texts():
    rng = random.Random(1)
    follow = {"a": "bc", "b": "cd", "c": "de", "d": "ea", "e": "ab"}
    rows = []
    for i in range(400):
        word, words = "a", []
        for _ in range(100):
            word = rng.choice(follow[word])
            words.append(word if rng.random() > .02 else f"rare{rng.randrange(500)}")
        rows.append((i, " ".join(words), 0))
    return rows + [(400, None, 0), (401, "", 0), (402, "New WORDS\x0bonly ", 0), (None, "a b", 0)]


def test_scores(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 == 1, known=20, frequent=8, classes=4).collect()}
    counts = Counter(w for i, t, _ in rows if i is not None and i % 5 != 1 for w in words_of(t))
    total, size = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        words = words_of(text)
        base = sum(math.log10((counts[w] + .5) / (total + .5 * (size + 1))) for w in words)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        assert r.held_out == (i is None or i % 5 == 1)
    held_out = [r for r in found.values() if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    assert words_of(" A\tÉ ") == [b"a", "É".encode(), END]


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0


def test_rare_words_follow_their_context(spark):
    """Words of one class of which the word before allows a half."""
    rng = random.Random(2)
    rows = [(i, " ".join(f"{w} {w}{rng.randrange(5)}-xx" for w in rng.choices("ab", k=100))) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id") % 5 == 1, known=20, frequent=2, classes=1).where("held_out").agg(F.sum("score"), F.sum("n_tokens")).first()
    # Every second token is one of two, the others are one of five. By count alone these would be one of ten.
    assert found[0] / found[1] > (math.log10(1 / 2) + math.log10(1 / 7)) / 2


def test_word_scores_sum_to_one():
    vocab = Vocabulary({}, np.zeros(1, int), np.zeros(1, int), 2, [2], [1], np.ones(3), 3, 3)
    model = Model(vocab)
    word = np.concatenate([np.repeat(np.arange(30), np.arange(30) + 1), np.arange(31)])  # the last word isn't in training
    training = np.arange(len(word)) < len(word) - 31
    same = np.zeros(len(word), int)
    count, found = word_scores(model, same, same, word, training)
    assert count[-31:].tolist() == [*range(1, 31), 0]
    assert math.isclose(np.exp(found[-31:]).sum(), 1, rel_tol=1e-4)


def test_large_classes_are_split(spark):
    counts = spark.createDataFrame([(f"w{i}ing".encode(), 10) for i in range(200)] + [(b"the", 900)], "word binary, n long")
    found = vocabulary(counts, known=50, frequent=1, classes=4, class_tokens=500)
    tokens = np.zeros(len(found.symbol_tokens))
    tokens[0] = 900
    for i in range(200):
        tokens[found.class_of(f"w{i}ing".encode())] += 10
    assert found.symbol_tokens.tolist() == tokens.tolist() and np.count_nonzero(tokens) == 5
