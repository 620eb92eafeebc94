"""Periodic runs: the same runs as trying every stretch and period, on texts made up for the test."""

import random

from pyspark.sql import functions as F

from reelscope.llm.periodic_runs import collapse, collapse_runs


def plain_runs(words):
    found = {}
    for q in range(len(words) // 4, 0, -1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found[start, end] = q
            start = end - q + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def plain_collapse(words):
    dropped = {i for s, n, q in plain_runs(words) for i in range(s + q, s + n)}
    return [w for i, w in enumerate(words) if i not in dropped]


def made_up_texts(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(40):
        words = []
        while len(words) < rng.choice([0, 3, 40, 300]):
            phrase = rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 8])], k=rng.choice([1, 2, 3, 5, 17]))
            words += phrase * rng.choice([1, 1, 1, 3, 4, 9]) + phrase[:rng.randrange(3)]
        texts.append(words)
    return texts + texts[:10]


def test_same_runs_as_trying_all():
    for seed in range(25):
        texts = made_up_texts(seed)
        runs, collapsed = collapse([" ".join(t).encode() for t in texts])
        for words, found, kept in zip(texts, runs, collapsed):
            assert found == plain_runs(words), words
            assert kept.decode().split() == plain_collapse(words)


def test_long_periods_and_long_runs():
    rng = random.Random(1)
    phrase = [str(rng.random()) for _ in range(700)]
    runs, collapsed = collapse([" ".join(["x", *phrase * 5, "y"]).encode(), b"a " * 200_000])
    assert runs == [[(1, 3500, 700)], [(0, 200_000, 1)]]
    assert collapsed == [" ".join(["x", *phrase, "y"]).encode(), b"a"]


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "no\tno\x0bno no\nno  no"), (3, "x x é é é é é"), (4, "a b a b a b a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()))
    assert found == [(0, [], ""), (1, [], ""), (1, [], ""), (2, [(0, 6, 1)], "no"), (3, [], "x x é é é é é"),
                     (4, [(0, 8, 2)], "a b c")]
    assert collapse_runs(docs.limit(0)).count() == 0
