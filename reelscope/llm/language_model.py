"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts a word's vector as the sum of vectors for the two words before it. Its
output symbols are the most frequent words and, for all others, classes by their last two
bytes. Each task trains the same start model on the texts it reads, by noise-contrastive
estimation in numpy, and Spark averages the results. Then all tokens of a class come
together, and every word of the class gets a vector of its own, trained the same way: the
context predicts a group within the class and the word within the group. So the vocabulary is
that of the corpus, and no task holds more of it than a class. Batched matrix products give
the exact normaliser of every context at each level.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.session import cut_lineage

END = b" "  # closes each text; no word holds white space
DOCS_AT_ONCE = 500


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8").lower().split(), END]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_AT_ONCE):
            yield batch.slice(at, DOCS_AT_ONCE)


def word_counts(docs: DataFrame, most_held: int = 300_000) -> DataFrame:
    """``word, n`` over all texts, counted within each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(words_of(text))
                if len(held) > most_held:
                    yield rows()
                    held.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Corpus counts of the ``known`` most frequent words and the output symbol of every word."""

    place: dict[bytes, int]
    count: np.ndarray
    symbol: np.ndarray
    frequent: int
    first: list[int]  # symbol of each class of last bytes
    splits: list[int]  # and how many symbols it has
    symbol_tokens: np.ndarray
    tokens: int
    words: int

    def class_of(self, word: bytes) -> int:
        tail = zlib.crc32(word[-2:]) % len(self.splits)
        return self.first[tail] + zlib.crc32(word) % self.splits[tail]

    @property
    def end(self) -> int:
        return int(self.symbol[self.place[END]]) if END in self.place else self.class_of(END)

    def read(self, texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """All words of the texts in one list, with each text's first position, the words' places (-1: not held) and symbols."""
        each = [words_of(t) for t in texts]
        starts = np.cumsum([0, *map(len, each[:-1])])
        words = list(chain.from_iterable(each))
        place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        symbol = self.symbol[place]
        classes: dict[bytes, int] = {}
        for at in np.flatnonzero(place < 0).tolist():
            word = words[at]
            if word not in classes:
                classes[word] = self.class_of(word)
            symbol[at] = classes[word]
        return words, starts, place, symbol


def vocabulary(counts: DataFrame, known: int, frequent: int, classes: int, class_tokens: int = 2_000_000) -> Vocabulary:
    """Tables for the driver: at most ``known`` of the most frequent words and one total for each class.

    A class of last bytes with more than about ``class_tokens`` tokens is split by word, and a word with
    more becomes a symbol of its own, so classes don't grow with the corpus.
    """
    level = F.floor(F.log2("n") * 16).cast("int")
    above = 0  # the lowest level from which on words are few enough
    lowest = 10_000
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        above += row["count"]
        if above > known:
            break
        lowest = row["level"]
    top = counts.where(level >= lowest).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, count = [bytes(w) for w in top["word"]], top["n"].to_numpy(np.int64)
    frequent = max(frequent, int((count > class_tokens).sum()))
    own = min(frequent, len(words))
    tail = (F.crc32(F.substring("word", -2, 2)) % classes).cast("int")
    sizes = np.zeros(classes)
    for row in counts.groupBy(tail.alias("tail")).agg(F.sum("n").alias("n")).collect():
        sizes[row["tail"]] = row["n"]
    for w, n in zip(words[:own], count.tolist()):
        sizes[zlib.crc32(w[-2:]) % classes] -= n
    splits = np.maximum(1, np.ceil(sizes / class_tokens)).astype(int)
    first = (frequent + np.cumsum(splits) - splits).tolist()
    of_class = F.get(F.lit(first), tail) + F.crc32("word") % F.get(F.lit(splits.tolist()), tail)
    totals = counts.groupBy(of_class.cast("int").alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    found = Vocabulary(dict(zip(words, range(len(words)))), np.append(count, 0), np.zeros(len(words) + 1, np.int64), frequent, first,
                       splits.tolist(), np.zeros(frequent + splits.sum()), int(totals["n"].sum()), int(totals["words"].sum()))
    found.symbol[:-1] = [i if i < own else found.class_of(w) for i, w in enumerate(words)]
    found.symbol_tokens[totals["class"]] = totals["n"]
    for i, w in enumerate(words[:own]):
        found.symbol_tokens[[i, found.class_of(w)]] += count[i], -count[i]
    return found


def contexts(symbol: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each; texts begin as if ends stood before them."""
    one, two = np.concatenate([[end], symbol[:-1]]), np.concatenate([[end, end], symbol[:-2]])[:len(symbol)]
    one[starts], two[starts] = end, end
    return one, two


def short_order(places: np.ndarray, size: int) -> np.ndarray:
    """A stable order of numbers below ``size``; numpy sorts short integers in linear time."""
    return np.argsort(places.astype(np.int16) if size < 1 << 15 else places, kind="stable")


class Model:
    """Vectors of the word before, the word two before and the predicted symbol, and the symbols' biases, side by side."""

    def __init__(self, vocab: Vocabulary, size: int = 16, seed: int = 5):
        share = vocab.symbol_tokens + 0.5
        self.noise = share / share.sum()
        self.size, self.rng = size, np.random.default_rng(seed)
        self.table = self.rng.normal(0, 0.1, (len(share), 3 * size + 1)).astype(np.float32)
        self.table[:, -1] = np.log(self.noise)
        self.seen = np.full_like(self.table, 1e-2)

    def parts(self, table: np.ndarray) -> tuple[np.ndarray, ...]:
        d = self.size
        return table[:, :d], table[:, d:2 * d], table[:, 2 * d:3 * d], table[:, -1]

    def train(self, one: np.ndarray, two: np.ndarray, target: np.ndarray, samples: int = 16, batch: int = 1024, rate: float = 0.1) -> None:
        """Noise-contrastive estimation with Adagrad steps: tell each target from ``samples`` draws by corpus share."""
        odds = np.log(samples * self.noise).astype(np.float32)
        d = self.size
        for at in range(0, len(target), batch):
            a, b, t = one[at:at + batch], two[at:at + batch], target[at:at + batch]
            drawn = self.rng.choice(len(self.noise), samples, p=self.noise)
            before, further, output, bias = map(np.ascontiguousarray, self.parts(self.table))
            guess, wanted = before.take(a, 0) + further.take(b, 0), output.take(t, 0)
            right = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, wanted) + bias.take(t) - odds.take(t)))
            wrong = -1 / (1 + np.exp(odds[drawn] - bias[drawn] - guess @ output[drawn].T))
            back = right[:, None] * wanted + wrong @ output[drawn]
            slope = np.zeros_like(self.table)
            guess_right = np.empty((len(t), d + 1), np.float32)
            np.multiply(guess, right[:, None], out=guess_right[:, :d])
            guess_right[:, d] = right
            for columns, symbol, rows in ((slice(0, d), a, back), (slice(d, 2 * d), b, back), (slice(2 * d, None), t, guess_right)):
                order = short_order(symbol, len(self.table))
                first = np.flatnonzero(np.diff(symbol.take(order), prepend=-1))
                slope[symbol.take(order.take(first)), columns] = np.add.reduceat(rows.take(order, 0), first)
            np.add.at(slope[:, 2 * d:], drawn, np.column_stack([wrong.T @ guess, wrong.sum(0)]))
            self.seen += slope * slope
            self.table += rate * slope / np.sqrt(self.seen)

    def normalisers(self, one: np.ndarray, two: np.ndarray, held: int = 1 << 22, most_known: int = 1 << 22) -> np.ndarray:
        """The logarithm of the summed symbol weights after each pair of words before.

        Only pairs that occur are computed, with about ``held`` products at once, and kept for later texts while they are few enough.
        """
        before, further, output, bias = map(np.ascontiguousarray, self.parts(self.table))
        pairs, which = np.unique(one * np.int64(len(bias)) + two, return_inverse=True)
        known, values = getattr(self, "known", (np.zeros(0, np.int64), np.zeros(0, np.float32)))
        new = np.setdiff1d(pairs, known, assume_unique=True)
        if len(known) + len(new) > most_known:
            known, values, new = known[:0], values[:0], pairs
        found, step = np.empty(len(new), np.float32), max(1, held // len(bias))
        for at in range(0, len(new), step):
            a, b = np.divmod(new[at:at + step], len(bias))
            weight = (before.take(a, 0) + further.take(b, 0)) @ output.T + bias
            found[at:at + step] = np.log(np.exp(weight, out=weight).sum(1))
        place = np.searchsorted(known, new)
        self.known = known, values = np.insert(known, place, new), np.insert(values, place, found)
        return values.take(np.searchsorted(known, pairs)).take(which)

    def log_probability(self, one: np.ndarray, two: np.ndarray, target: np.ndarray) -> np.ndarray:
        before, further, output, bias = map(np.ascontiguousarray, self.parts(self.table))
        weight = np.einsum("ij,ij->i", before.take(one, 0) + further.take(two, 0), output.take(target, 0))
        return weight + bias.take(target) - self.normalisers(one, two)


def trained_model(docs: DataFrame, vocab: Vocabulary, size: int = 16) -> Model:
    """One model from all ``docs``: the average of the tasks' models, weighted by their tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, tokens = shared.value, 0
        model = Model(vocab, size)
        for batch in _slices(batches):
            _, starts, _, symbol = vocab.read(batch.column(0).to_pylist())
            model.train(*contexts(symbol, starts, vocab.end), symbol)
            tokens += len(symbol)
        if tokens:
            table = model.table.astype(np.float64)
            yield pa.record_batch([pa.array(range(len(table)), pa.int32()), pa.array([float(tokens)] * len(table)), pa.array(table.tolist())],
                                  names=["symbol", "weight", "row"])

    model = Model(vocab, size)
    trained = docs.select("text").mapInArrow(train, "symbol int, weight double, row array<double>")
    means = [(F.sum(F.col("row")[i] * F.col("weight")) / F.sum("weight")).alias(f"c{i}") for i in range(model.table.shape[1])]
    found = trained.groupBy("symbol").agg(*means).toPandas().sort_values("symbol")
    if len(found):
        model.table = found.drop(columns="symbol").to_numpy(np.float32)
    return model


class Level:
    """A softmax below the symbols: context vectors that start from those of the level above, and outputs that start from their ``share``."""

    def __init__(self, before: np.ndarray, further: np.ndarray, share: np.ndarray):
        self.share = share / share.sum()
        self.rng = np.random.default_rng(5)
        output = self.rng.normal(0, 0.1, (len(share), before.shape[1] + 1)).astype(np.float32)
        output[:, -1] = np.log(self.share)
        self.tables = [before.copy(), further.copy(), output]
        self.seen = [np.full_like(t, 1e-2) for t in self.tables]

    def context(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The predicted vectors, with a one for the bias at the end."""
        before, further, output = self.tables
        found = np.ones((len(one), output.shape[1]), np.float32)
        np.add(before.take(one, 0), further.take(two, 0), out=found[:, :-1])
        return found

    def _move(self, which: int, places: np.ndarray, rows: np.ndarray, rate: float) -> None:
        order = short_order(places, len(self.tables[which]))
        ordered = places.take(order)
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        moved, slope = ordered.take(first), np.add.reduceat(rows.take(order, 0), first)
        seen = self.seen[which].take(moved, 0) + slope * slope
        self.seen[which][moved] = seen
        self.tables[which][moved] += rate * slope / np.sqrt(seen)

    def train(self, one: np.ndarray, two: np.ndarray, target: np.ndarray, samples: int = 16, batch: int = 1024, rate: float = 0.1) -> None:
        """Noise-contrastive estimation with Adagrad steps, as for the symbols."""
        odds = np.log(samples * self.share).astype(np.float32)
        draws = np.searchsorted(np.cumsum(self.share)[:-1], self.rng.random((-(-len(target) // batch), samples)), side="right")
        output = self.tables[2]
        for drawn, at in zip(draws, range(0, len(target), batch)):
            a, b, t = one[at:at + batch], two[at:at + batch], target[at:at + batch]
            guess, wanted, noise = self.context(a, b), output.take(t, 0), output.take(drawn, 0)
            right = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, wanted) - odds.take(t)))
            wrong = -1 / (1 + np.exp(odds.take(drawn) - guess @ noise.T))
            back = (right[:, None] * wanted + wrong @ noise)[:, :-1]
            self._move(0, a, back, rate)
            self._move(1, b, back, rate)
            self._move(2, np.concatenate([t, drawn]), np.concatenate([guess * right[:, None], wrong.T @ guess]), rate)

    def log_probability(self, one: np.ndarray, two: np.ndarray, target: np.ndarray, held: int = 1 << 17) -> np.ndarray:
        """Of each target among all outputs, with about ``held`` products at once."""
        found, step = np.empty(len(target), np.float32), max(1, held // len(self.share))
        output = np.ascontiguousarray(self.tables[2].T)
        for at in range(0, len(target), step):
            weight = self.context(one[at:at + step], two[at:at + step]) @ output
            wanted = weight[np.arange(len(weight)), target[at:at + step]]
            found[at:at + step] = wanted - np.log(np.exp(weight, out=weight).sum(1))
        return found


def word_scores(model: Model, one: np.ndarray, two: np.ndarray, word: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of a class its word's count in training and the word's log-probability within the class.

    Words are put into groups by frequency, about as many groups as words in each. Words without a training token share one place.
    """
    words, code = np.unique(word, return_inverse=True)
    count = np.bincount(code[training], minlength=len(words))
    order = np.argsort(-count, kind="stable")
    known = np.count_nonzero(count)
    rank = np.empty(len(words), np.int64)
    rank[order] = np.minimum(np.arange(len(words)), known)
    share = np.append(count[order[:known]], 0.5)
    size = int(np.ceil(np.sqrt(len(share))))
    place = rank[code]
    group = place // size
    found = np.zeros(len(word))
    top = Level(*model.parts(model.table)[:2], np.add.reduceat(share, np.arange(0, len(share), size)))
    if len(top.share) > 1:
        top.train(one[training], two[training], group[training])
        found += top.log_probability(one, two, group)
    by_group = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=len(top.share)))
    for g, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
        own, within = by_group[start:end], share[g * size:(g + 1) * size]
        if len(own) and len(within) > 1:
            level, a, b, target, learned = Level(*top.tables[:2], within), one[own], two[own], place[own] - g * size, training[own]
            level.train(a[learned], b[learned], target[learned])
            found[own] += level.log_probability(a, b, target)
    return count[code], found


PARTIAL = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double"


def score_texts(docs: DataFrame, held_out: Column, known: int = 100_000, frequent: int = 448, classes: int = 64) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``doc_id, text``.

    Counts and the model come from all texts that aren't ``held_out``. ``score`` is the text's log10 probability
    under the model. ``base_score`` is that from word counts alone: the sum over tokens of
    ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``. ``n_known`` counts tokens that the training texts have.

    The ``frequent`` most frequent words (more in a large corpus) are scored where the text is read. The tokens of all others are dealt by class, where
    their words are counted, trained and scored, so no vocabulary has to fit in memory; the ``known`` most frequent words are dealt by
    number. A null or empty text is its end alone. A row whose ``held_out`` is null is held out. Repeated rows are
    scored as often as they come; an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    training = rows.where("not held_out")
    vocab = vocabulary(cut_lineage(word_counts(training)), known, frequent, classes)
    model = trained_model(training, vocab)
    shared = docs.sparkSession.sparkContext.broadcast((vocab, model))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, model = shared.value
        row = TaskContext.get().partitionId() << 36
        whole = np.log10(vocab.tokens + 0.5 * (vocab.words + 1))
        for batch in _slices(batches):
            words, starts, place, symbol = vocab.read(batch.column("text").to_pylist())
            one, two = contexts(symbol, starts, vocab.end)
            symbols = model.log_probability(one, two, symbol) / np.log(10)
            length = np.diff(starts, append=len(words))
            own = symbol < vocab.frequent
            count = np.where(own, vocab.count[place], 0)
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            # The tokens of each class in one row, each with twice its text's place in the batch, and one more if held out.
            rest = np.flatnonzero(~own)
            rest = rest[np.argsort(symbol[rest], kind="stable")]
            ends = np.flatnonzero(np.diff(symbol[rest], append=-1)) + 1
            number = place[rest]
            for at in np.flatnonzero(number < 0).tolist():
                number[at] = ~(int.from_bytes(blake2b(words[rest[at]], digest_size=8).digest()) >> 1)
            text = np.repeat(np.arange(len(starts)) * 2 + held, length)[rest]
            packed = [[values[a:b].astype(kind).tobytes() for a, b in zip([0, *ends[:-1]], ends)]
                      for values, kind in ((text, np.uint16), (one[rest], np.uint32), (two[rest], np.uint32), (number, np.int64))]
            texts, dealt = len(starts), len(ends)

            def column(values: np.ndarray | pa.Array, kind: pa.DataType) -> pa.Array:
                return pa.concat_arrays([pa.array(values, kind), pa.nulls(dealt, kind)])

            yield pa.record_batch([
                pa.array([-1 - row] * texts + symbol[rest[ends - 1]].tolist(), pa.int64()),
                pa.array([*range(row, row + texts), *[row] * dealt], pa.int64()),
                column(batch.column("doc_id"), pa.int64()), column(batch.column("held_out"), pa.bool_()), column(length, pa.int64()),
                column(np.add.reduceat((count > 0).astype(np.int64), starts), pa.int64()),
                column(np.add.reduceat(np.where(own, np.log10(count + 0.5), 0), starts) - length * whole, pa.float64()),
                column(np.add.reduceat(symbols, starts), pa.float64()),
                *(pa.array([None] * texts + values, pa.binary()) for values in packed)],
                names=["class", "row", "doc_id", "held_out", "n_tokens", "n_known", "base", "model", "texts", "one", "two", "words"])
            row += texts

    def score(part: pa.Table) -> pa.Table:
        names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "model"]
        if part.column("class")[0].as_py() < 0:  # texts, with what their frequent words and classes add
            return part.select(names)
        part = part.sort_by("row")
        text, one, two, word = (np.frombuffer(b"".join(part.column(c).to_pylist()), kind) for c, kind in (
            ("texts", np.uint16), ("one", np.uint32), ("two", np.uint32), ("words", np.int64)))
        sizes = [len(x) // 2 for x in part.column("texts").to_pylist()]
        row = np.repeat(part.column("row").to_numpy(), sizes) + (text >> 1)
        count, within = word_scores(shared.value[1], one, two, word, text % 2 == 0)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        return pa.table([row[first], pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.bool_()), np.zeros(len(first), np.int64),
                         np.add.reduceat((count > 0).astype(np.int64), first), np.add.reduceat(np.log10(count + 0.5), first),
                         np.add.reduceat(within, first) / np.log(10)], names=names)

    dealt = rows.mapInArrow(read, f"class long, {PARTIAL}, texts binary, one binary, two binary, words binary")
    return (dealt.groupBy("class").applyInArrow(score, PARTIAL).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("model").alias("score"))
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(vocab.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
