"""Quality: held-out accuracy without any labelled bad text. All texts are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from reelscope.llm.quality import class_prior, quality, train_classifier


def made_up_texts(n):
    rng = random.Random(5)
    sounds = ["ka", "ro", "mi", "tel", "su", "ná", "vo", "li"]
    word = lambda: "".join(rng.choices(sounds, k=rng.randint(1, 4)))
    rows = []
    for i in range(n):
        sentences = [" ".join(word() for _ in range(rng.randint(4, 12))).capitalize() + "." for _ in range(rng.randint(1, 12))]
        text, bad = " ".join(sentences), i % 5 == 0
        if bad:
            text = [text.upper().replace(" ", "!! "), " | ".join(text.split()), f"{word()} " * 60, text.replace(" ", "$$$ ")][i // 5 % 4]
        rows.append((i, text, int(not bad)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_texts(1500)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    learned = docs.where("doc_id < 1000")
    good = learned.where("doc_id % 5 > 0 and doc_id % 3 = 0")
    model = train_classifier(learned, good)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality("text", model).alias("score")).collect()}
    held_out = rows[1000:]
    assert sum((scores[i] >= 0.3) == bool(q) for i, _, q in held_out) >= 0.97 * len(held_out)


def test_prior_is_the_share_of_good_ones():
    rng = np.random.default_rng(2)
    good, bad = rng.normal(3, 1, 5000), rng.normal(-3, 1, 2000)
    assert abs(class_prior(rng.normal(3, 1, 5000), np.concatenate([good, bad])) - 5 / 7) < 0.03


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, ""), (2, " \n "), (3, "\U0001f3ac" * 9), (4, "ka " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    for model in (train_classifier(docs, docs), train_classifier(docs, docs.limit(0))):
        found = [r[0] for r in docs.select(quality("text", model)).collect()]
        assert len(found) == 6 and len(set(found[:4])) == 1 and all(0 <= s <= 1 for s in found)
    assert docs.limit(0).select(quality("text", None)).count() == 0
