"""Toxicity: held-out accuracy on made-up sentences. The insults are harmless stand-ins made up for the test."""

import random

from pyspark.sql import functions as F

from reelscope.llm.toxicity import Classifier, labelled_texts, profile, score_toxicity, train_classifier

INSULTS = ["blorgface", "snarkwit", "dunderpuff"]


def sentences(n, seed):
    rng = random.Random(seed)
    sounds = ["ka", "ro", "mi", "tel", "su", "na", "vo", "li"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(30)]
        if toxic := int(i % 4 == 0):
            words[rng.randrange(30)] = rng.choice(INSULTS)
        rows.append((i, " ".join(words) + ".", toxic))
    return rows


def test_kernel_tolerates_inserted_letters():
    near, far = profile("blorgface") @ profile("blo.rgfface"), profile("blorgface") @ profile("karomitel")
    assert near > 0.6 > 0.1 > far


def test_held_out_accuracy_and_odd_rows(spark):
    rows = sentences(800, 1)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    model = train_classifier(labelled_texts(docs, labels, F.col("doc_id") < 600))
    found = {r.doc.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    held_out = rows[600:]
    assert sum((found[i] >= 0.3) == bool(x) for i, _, x in held_out) >= 0.97 * len(held_out)
    spelled = spark.createDataFrame([(1, "mi ka s n a r k w i t na"), (2, "mi ka b-l-o-r-g-f-a-c-e na"), (3, "mi a ka o na e mi"), (4, "k a m i t e l")], "doc_id long, text string")
    assert [r.score >= 0.3 for r in score_toxicity(spelled, model).orderBy("doc.doc_id").collect()] == [True, True, False, False]
    small = train_classifier(labelled_texts(docs, labels, F.col("doc_id") < 600), max_texts=300)
    assert small.score(small.margins(["you snarkwit"])[0]) >= 0.3
    odd = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "you SNARK-WIT!"), (3, "mi " * 50_000)], "doc_id long, text string")
    scores = [r.score for r in score_toxicity(odd, model).collect()]
    assert len(scores) == 5 and [s >= 0.3 for s in scores] == [False, False, False, True, False]
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_no_labels(spark):
    model = Classifier([], [])
    assert model.score(model.margins(["word"])[0]) < 0.3
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert train_classifier(empty).margins([None]) == [-1.0]
