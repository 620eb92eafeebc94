"""Toxicity of texts by a subsequence string kernel.

Two words are alike if they share subsequences of three letters, where gaps cost a factor each: so
"id.iot" and "idiiot" stay close to "idiot". A support vector machine over the kernel with a set of landmark
words (Nyström features) tells insults from other words. A text is as toxic as its worst word. Letters
that stand one by one, as in "i d i o t", are read as a word too.

Only texts carry labels. Words and word beginnings that stand in toxic texts far more often than
chance allows are taken as insults, words of clean texts as harmless ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAPS = [(a, b, 0.5 ** (a + b)) for a in range(3) for b in range(3)]
LETTERS, START = 32, 31
SIGNS = ".,;:!?|%*&$#()[]{}<>\"'`~^_=+/\\-"
STEMS = (4, 5, 6, 7)
TEXTS_AT_ONCE = 500
_SPELLED = re.compile(r"(?<!\S)\w(?:[^\w\n]{1,3}\w){3,}(?!\S)")


def words_in(text: str | None) -> set[str]:
    """A text's words in lower case, and words spelled letter by letter."""
    text = (text or "").lower()
    return {*text.split(), *("".join(filter(str.isalnum, m)) for m in _SPELLED.findall(text))} or {""}


def letters(word: str) -> np.ndarray:
    """Codes below 32: the start, then a to z as 1 to 26; other characters share the rest."""
    points = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.concatenate([[START], np.where((points >= 97) & (points <= 122), points - 96, 27 + points % 4)]).astype(np.int64)


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of gaps: whose word and which three letters they are, and the weight."""
    coded = [letters(w) for w in words]
    code, owner = np.concatenate(coded), np.repeat(np.arange(len(words)), [len(c) for c in coded])
    for a, b, weight in GAPS:
        second, third = 1 + a, 2 + a + b
        n = len(code) - third
        if n > 0:
            inside = np.flatnonzero(owner[:n] == owner[third:])
            yield owner[inside], (code[inside] * LETTERS + code[inside + second]) * LETTERS + code[inside + third], weight


def kernel(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Products of each word's subsequence weights with the rows of ``landmarks``."""
    found = np.zeros((len(words), len(landmarks)))
    for at in range(0, len(words), 2000):
        part = words[at:at + 2000]
        for owner, code, weight in subsequences(part):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            if len(first):
                found[at + owner[first]] += weight * np.add.reduceat(landmarks.T[code], first)
    return found


def profile(word: str) -> np.ndarray:
    """A word's subsequence weights, of length one."""
    found = np.zeros(LETTERS ** 3)
    for _, code, weight in subsequences([word]):
        np.add.at(found, code, weight)
    return found / (np.linalg.norm(found) or 1)


def support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    for _ in range(50):
        inside = y * (x @ w) < 1
        part = x[inside] * weight[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + ridge, part.T @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


class Classifier:
    """Scores words by one weight for each subsequence, which the landmarks' weights add up to."""

    def __init__(self, insults: list[str], harmless: list[str], landmarks: int = 192, max_words: int = 1_000_000):
        self.known, self.max_words, self.middle, self.slope = {}, max_words, 0.0, 4.0
        self.weights, self.bias = np.zeros(LETTERS ** 3), -1.0
        if not insults or not harmless:
            return
        chosen = [*insults[:landmarks * 3 // 4], *harmless[:landmarks // 4]]
        rows = np.array([profile(w) for w in chosen])
        values, vectors = np.linalg.eigh(rows @ rows.T)
        keep = values > 1e-6
        spread = vectors[:, keep] / np.sqrt(values[keep])
        words = [*insults, *harmless]
        y = np.repeat([1.0, -1.0], [len(insults), len(harmless)])
        each = np.where(y > 0, len(harmless) / len(insults) / 10, 1.0) / len(words)
        w = support_vectors(kernel(words, rows) @ spread, y, np.maximum(each, 1 / len(words)))
        self.weights, self.bias = (spread @ w[:-1]) @ rows, w[-1]

    def _learn(self, words: list[str]) -> None:
        scores = np.full(len(words), self.bias)
        for owner, code, weight in subsequences([w.strip(SIGNS) for w in words]):
            scores += np.bincount(owner, self.weights[code], len(words)) * weight
        self.known.update(zip(words, scores.tolist()))

    def margins(self, texts: list[str | None]) -> list[float]:
        """The score of each text's worst word; that of no word for an empty text."""
        found = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            each = [words_in(t) for t in texts[at:at + TEXTS_AT_ONCE]]
            words = set().union(*each)
            missing = words.difference(self.known)
            if missing:
                if len(self.known) > self.max_words:
                    self.known, missing = {}, words
                self._learn(list(missing))
            found += [max(map(self.known.__getitem__, e)) for e in each]
        return found

    def calibrate(self, margins: np.ndarray, toxic: np.ndarray, limit: float) -> None:
        """Scores reach ``limit`` at the margin that parts the labelled texts best (F1)."""
        order = np.argsort(-margins)
        hits = np.cumsum(toxic[order])
        quality = 2 * hits / (np.arange(1, len(order) + 1) + max(toxic.sum(), 1))
        best = int(np.argmax(quality))
        lower = margins[order[min(best + 1, len(order) - 1)]]
        self.middle = (margins[order[best]] + lower) / 2 - math.log(limit / (1 - limit)) / self.slope

    def score(self, margin: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * (margin - self.middle)))))


def _term_counts(labelled: DataFrame) -> DataFrame:
    """``term, whole, toxic, clean``: in how many texts of either label a word, or a word beginning, stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {w.strip(SIGNS) for w in (text or "").lower().split()}
                held[toxic].update((w, True) for w in words)
                held[toxic].update({(w[:n], False) for w in words for n in STEMS if len(w) > n})
        for toxic, counts in held.items():
            terms = list(counts)
            for at in range(0, len(terms), 100_000):
                part = terms[at:at + 100_000]
                n = pa.array([counts[t] for t in part], pa.int64())
                zero = pa.array([0] * len(part), pa.int64())
                yield pa.record_batch([pa.array([t for t, _ in part], pa.string()), pa.array([w for _, w in part], pa.bool_()),
                                       n if toxic else zero, zero if toxic else n], names=["term", "whole", "toxic", "clean"])

    return (labelled.select("text", "toxic").mapInArrow(count, "term string, whole boolean, toxic long, clean long")
            .groupBy("term", "whole").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _insults(terms, toxic: int, clean: int, tried: int) -> list[str]:
    """Terms whose share of toxic texts is too high for chance among ``tried`` terms; the most telling first."""
    base = toxic / max(toxic + clean, 1)
    share = terms["toxic"] / (terms["toxic"] + terms["clean"])
    cap = share.clip(1e-9, 1 - 1e-9)
    surprise = (terms["toxic"] + terms["clean"]) * (cap * np.log(cap / base) + (1 - cap) * np.log((1 - cap) / (1 - base)))
    return terms[(share > max(0.8, base)) & (surprise > math.log(tried) + 3)].assign(surprise=surprise).sort_values(
        ["surprise", "term"], ascending=[False, True])["term"].tolist()


def train_classifier(labelled: DataFrame, limit: float = 0.3, max_texts: int = 20_000, max_words: int = 20_000) -> Classifier:
    """A classifier from ``doc_id, text, toxic``: from about ``max_texts`` texts and ``max_words`` of their harmless words at most."""
    texts = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    sums = [F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")]
    toxic, total = texts.agg(*sums).first()
    if total > max_texts:
        texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(total)) < max_texts)
        toxic, total = texts.agg(*sums).first()
    counts = _term_counts(texts).persist()
    tried = max(counts.count(), 1)
    telling = counts.where("toxic >= 3 and toxic > 4 * clean").orderBy(F.desc("toxic"), "term", "whole").limit(max_words).toPandas()
    plain = counts.where("whole and clean > 0 and length(term) > 0").orderBy(F.xxhash64("term")).limit(max_words).toPandas()
    counts.unpersist()
    insults = list(dict.fromkeys(_insults(telling, toxic, total - toxic, tried))) if 0 < toxic < total else []
    model = Classifier(insults, plain["term"].tolist())
    found = _margins(texts, model).toPandas()
    if len(found):
        model.calibrate(found["margin"].to_numpy(), found["toxic"].to_numpy(), limit)
    return model


def _margins(texts: DataFrame, model: Classifier) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(shared.value.margins(batch.column("text").to_pylist()), pa.float64()),
                                   batch.column("toxic")], names=["margin", "toxic"])

    return texts.mapInArrow(run, "margin double, toxic int")


def labelled_texts(docs: DataFrame, labels: DataFrame, may_learn: Column, max_texts: int = 20_000) -> DataFrame:
    """``doc_id, text, toxic`` of the labelled documents that ``may_learn`` admits: at most ``max_texts``, chosen by a hash of the id."""
    chosen = (labels.where(may_learn & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc, score``: every row, whole in the struct ``doc``, with its ``text``'s toxicity from 0 to 1.

    Whole texts are scored. Null and empty texts get the score of no word, repeated rows are
    returned as often as they come, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc")
            texts = doc.field(doc.type.get_field_index("text")).to_pylist()
            yield pa.record_batch([doc, pa.array(list(map(shared.value.score, shared.value.margins(texts))), pa.float64())], names=["doc", "score"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, score double")
