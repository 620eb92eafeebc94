"""Quality of texts, learned from trusted good texts and unlabelled ones.

Bad texts are of many kinds, and new kinds come up, so no examples of them are needed: positive-unlabelled
learning takes the unlabelled texts as a mixture of good and bad ones. With the share of good ones (the
class prior) known, the risk of a classifier on bad texts is its risk on the unlabelled less that on the
good ones in them; kept from falling below zero, it is minimised together with the risk on the good ones
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). The prior itself is
estimated from how much rarer texts that look like trusted ones are among all than among these.

A text is seen through the make-up of its characters and words, so that the classifier serves any language.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITAL, SMALL, LETTER, DIGIT, SIGN, SPACE = range(6)
KINDS = {"Lu": CAPITAL, "Ll": SMALL, "L": LETTER, "M": LETTER, "N": DIGIT, "Z": SPACE, "C": SPACE}


def _kind(point: int) -> int:
    category = unicodedata.category(chr(point))
    return KINDS.get(category, KINDS.get(category[0], SIGN))


KIND = np.array([_kind(p) for p in range(0x10000)], np.int8)


def make_up(text: str | None) -> list[float]:
    """A text's measures, each a share or a bounded ratio; those of an empty text are 0."""
    if not text or text.isspace():
        return [0.0] * 13
    kinds = KIND[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 0xFFFF)]
    pairs = np.bincount(kinds[:-1] * 6 + kinds[1:], minlength=36) / len(kinds)
    shares = np.bincount(kinds, minlength=6) / len(kinds)
    words = text.split()
    n = len(words)
    repeats = sum(map(str.__eq__, words[1:], words))
    return [*shares.tolist(), float(pairs[SIGN * 7]), float(pairs[CAPITAL * 7]), float(pairs[SPACE * 6 + SIGN]),
            repeats / n, Counter(words).most_common(1)[0][1] / (n + 10), 1 / (1 + len(text) / n), 1 / (1 + n)]


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


class Classifier(NamedTuple):
    """A logistic classifier over standardised measures; the last weight is the bias."""
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def rows(self, measures: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((measures - self.mean) / self.spread, -8, 8), np.ones(len(measures))])

    def score(self, measures: np.ndarray) -> np.ndarray:
        return _logistic(self.rows(measures) @ self.weights)


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 2000, rate: float = 0.05, ridge: float = 1e-4) -> Classifier:
    """Minimises the non-negative risk of taking bad texts for good ones and the reverse, with logistic losses.

    Where the estimated risk on bad texts is below zero, the classifier has learned the sample by heart, and a
    step back is taken instead. Steps follow Adam.
    """
    model = Classifier(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6, np.zeros(unlabelled.shape[1] + 1))
    good, unlabelled = model.rows(good), model.rows(unlabelled)
    w, drift, scale = model.weights, np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        on_good, on_all = good @ w, unlabelled @ w
        risk_on_bad = np.logaddexp(0, on_all).mean() - prior * np.logaddexp(0, on_good).mean()
        bad = _logistic(on_all) @ unlabelled / len(unlabelled) - prior * (_logistic(on_good) @ good) / len(good)
        slope = ridge * w + (bad - prior * (_logistic(-on_good) @ good) / len(good) if risk_on_bad >= 0 else -bad)
        drift, scale = 0.9 * drift + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
        w -= rate * drift / (1 - 0.9 ** step) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return model


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from both samples' scores.

    Above any limit lie at least as many unlabelled texts as the good ones in them, so that the lowest
    ratio of both shares bounds the prior, closely where the limit leaves out the bad ones. The upper half of
    the good texts is always kept, as ratios of few texts say little.
    """
    limits = np.quantile(good, np.linspace(0, 0.5, 51))
    return float(min(1.0, *((unlabelled >= t).mean() / (good >= t).mean() for t in limits)))


def train_classifier(docs: DataFrame, trusted: DataFrame, max_texts: int = 20_000) -> Classifier | None:
    """A classifier from all ``docs`` (``doc_id, text``), of which those in ``trusted`` (``doc_id``) are good.

    It learns from at most ``max_texts`` of each, chosen by a hash of the id. Ids are chosen first, so that no
    text is shuffled, and only the texts' measures reach Spark's driver. A null ``doc_id`` is never chosen, and a
    repeated one counts once. Without a text on either side there is nothing to learn: None.
    """
    measure = F.pandas_udf(lambda texts: pd.Series([make_up(t) for t in texts], dtype=object), "array<double>")
    chosen = [ids.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
              .select("doc_id", F.lit(good).alias("good")) for good, ids in ((0, docs), (1, trusted))]
    by_id = chosen[0].unionByName(chosen[1]).groupBy("doc_id").agg(F.min("good").alias("least"), F.max("good").alias("good"))
    # At most twice ``max_texts`` ids, which every task can hold.
    rows = (docs.select("doc_id", "text").join(F.broadcast(by_id), "doc_id")
            .select("doc_id", "least", "good", measure("text").alias("measures"))
            .groupBy("doc_id").agg(F.min("least").alias("least"), F.max("good").alias("good"), F.min("measures").alias("measures")).collect())
    good, all_ = (np.array([r.measures for r in rows if r[column] == value]) for column, value in (("good", 1), ("least", 0)))
    if not len(good) or not len(all_):
        return None
    prior = 0.5
    for _ in range(3):  # each classifier tells good texts better, and so their share
        model = fit(good, all_, prior)
        prior = class_prior(model.score(good), model.score(all_))
    return fit(good, all_, prior)


def quality(text: str | Column, model: Classifier | None) -> Column:
    """The probability that a text is a good one, from 0 to 1; 0.5 for all without a classifier.

    Whole texts are measured. Null and empty texts share a score of their own, and equal texts score equally.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(0.5, index=texts.index, dtype=float)
        return pd.Series(model.score(np.array([make_up(t) for t in texts])), index=texts.index)

    return score(text)
