"""Runs of repeated phrases in texts, found on a grammar of the texts' words.

A run is a stretch of words with a smallest period q that holds at least four periods and six words,
and that no neighbouring word extends. Texts are read in groups. A group's words are compressed by
replacing repeated pairs of symbols by new ones (Re-Pair), until no pair is left twice; what remains of
each text is paired up as a balanced tree. Every run crosses the boundary between the two halves of the
smallest symbol that holds it, so each boundary is searched once, however often its symbol stands in the
texts. The runs found are then placed wherever their symbol stands, and those inside a longer run of the
same period are left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MIN_PERIODS, MIN_WORDS = 4, 6
MODULUS = 2 ** 31 - 1
WORDS_AT_ONCE = 60_000
TRIED_AT_ONCE = 1_000_000
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Symbols(NamedTuple):
    """Places of symbols: which symbol, where it starts, where its second half starts and where it ends."""
    name: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Positions of the first row of each distinct combination of all keys but the last, in ascending order of all."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(k[order]) != 0 for k in keys[:-1]], axis=0)
    return order[new]


def replace_pairs(words: np.ndarray) -> tuple[list[Symbols], np.ndarray]:
    """Replaces repeated pairs by new symbols until none is left twice: the replaced places, and where the remaining symbols start.

    Each round takes every pair that is more frequent than the pairs overlapping it. Ties are broken
    by a scrambled number, which keeps the symbols of long repeated passages balanced. A pair that stands
    alone once never repeats later, whatever its symbols grow into.
    """
    symbols, at, found, names = words, np.arange(len(words)), [], int(words.max(initial=0)) + 1
    left = np.arange(max(len(words) - 1, 0))  # first symbols of the pairs that may still repeat
    while len(left):
        distinct, pair = np.unique(symbols[left] * names + symbols[left + 1], return_inverse=True)
        beside = np.diff(left, prepend=-2) == 1
        first = np.flatnonzero(~beside | (np.diff(pair, prepend=-1) != 0))
        apart = (np.arange(len(pair)) - np.repeat(first, np.diff(first, append=len(pair)))) % 2 == 0
        counts = np.bincount(pair[apart], minlength=len(distinct))
        rank = np.where(apart & (counts[pair] > 1), (counts[pair] << 32) + pair * 2654435761 % 2 ** 32, -1)
        above = rank[1:] > rank[:-1]
        chosen = (rank >= 0) & (~beside | np.append(True, above)) & np.append(~beside[1:] | ~above & (rank[1:] != rank[:-1]), True)
        chosen &= np.bincount(pair[chosen], minlength=len(distinct))[pair] > 1
        if not chosen.any():
            break
        new, name = np.unique(pair[chosen], return_inverse=True)
        place, left = left[chosen], left[~chosen & (counts[pair] > 1)]
        found.append(Symbols(names + name, at[place], at[place + 1], np.append(at, len(words))[place + 2]))
        symbols = symbols.copy()
        symbols[place] = names + name
        symbols, at, names = np.delete(symbols, place + 1), np.delete(at, place + 1), names + len(new)
        left = left - np.searchsorted(place, left)
    return found, at


def balanced_trees(start: np.ndarray, end: np.ndarray, text: np.ndarray, names: int) -> list[Symbols]:
    """Joins neighbouring symbols of each text two by two, until one is left for each text."""
    found = []
    while len(start):
        first = np.flatnonzero(np.diff(text, prepend=-1))
        even = (np.arange(len(text)) - np.repeat(first, np.diff(first, append=len(text)))) % 2 == 0
        left = np.flatnonzero(even[:-1] & (text[:-1] == text[1:]))
        if not len(left):
            break
        found.append(Symbols(names + np.arange(len(left)), start[left], start[left + 1], end[left + 1]))
        end = end.copy()
        end[left] = end[left + 1]
        start, end, text, names = start[even], end[even], text[even], names + len(left)
    return found


class Blocks:
    """Compares stretches of words by polynomial hashes, which equal stretches always share."""

    def __init__(self, words: np.ndarray, base: int):
        self.power = np.ones(1, np.int64)
        while len(self.power) <= len(words):
            self.power = np.append(self.power, self.power * (int(self.power[-1]) * base % MODULUS) % MODULUS)
        self.sums = np.append(0, np.cumsum((words + 1) * self.power[:len(words)] % MODULUS) % MODULUS)

    def repeat(self, at: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` equal those ``period`` words later."""
        here, later = (self.sums[i + length] - self.sums[i] for i in (at, at + period))
        return (here * self.power[period] - later) % MODULUS == 0

    def reach(self, at: np.ndarray, period: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
        """How many words after (or before) ``at`` equal those ``period`` words later, up to ``limit``."""
        length = np.zeros_like(at)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            longer = length + (1 << bit)
            possible = np.flatnonzero(longer <= limit)
            n = longer[possible]
            same = self.repeat(at[possible] - (n if back else 0), n, period[possible])
            length[possible[same]] = n[same]
        return length


def crossing_runs(words: np.ndarray, blocks: Blocks, places: Symbols) -> Iterator[np.ndarray]:
    """``place, start, end, period`` of the runs inside each place that cross its middle.

    Such a run has two periods on one side of the middle at least, so that the words there repeat at once.
    """
    tried = (places.end - places.start) // MIN_PERIODS
    total = np.cumsum(tried)
    for part in np.split(np.arange(len(tried)), np.flatnonzero(np.diff(total // TRIED_AT_ONCE)) + 1):
        place = np.repeat(part, tried[part])
        period = np.arange(len(place)) - np.repeat(np.cumsum(tried[part]) - tried[part], tried[part]) + 1
        for before in (False, True):
            # ``at`` starts the part of the run that repeats one period later.
            at = places.middle[place] - (2 * period if before else 0)
            inside = np.flatnonzero((at >= places.start[place]) & (at + 2 * period <= places.end[place]))
            inside = inside[words[at[inside]] == words[at[inside] + period[inside]]]
            inside = inside[blocks.repeat(at[inside], period[inside], period[inside])]
            p, q, a = place[inside], period[inside], at[inside]
            start = a - blocks.reach(a, q, a - places.start[p], back=True)
            end = a + q + blocks.reach(a, q, places.end[p] - a - q, back=False)
            yield np.stack([p, start, end, q])[:, end - start >= np.maximum(MIN_PERIODS * q, MIN_WORDS)]


def find_runs(words: np.ndarray, text: np.ndarray, base: int = 1_000_003) -> np.ndarray:
    """``start, end, period`` of all runs, by start and period.

    ``words`` holds the numbered words of several texts, each followed by a number of its own, and
    ``text`` each word's text, -1 for those numbers.
    """
    found, at = replace_pairs(words)
    end = np.append(at, len(words))[1:]
    inside = text[at] >= 0
    names = int(max([words.max(initial=0), *(f.name.max() for f in found)])) + 1
    found += balanced_trees(at[inside], end[inside], text[at[inside]], names)
    if not found:
        return np.zeros((3, 0), np.int64)
    places = Symbols(*map(np.concatenate, zip(*found)))
    order = np.argsort(places.name, kind="stable")
    places = Symbols(*(column[order] for column in places))
    _, first, often = np.unique(places.name, return_index=True, return_counts=True)
    runs = np.concatenate(list(crossing_runs(words, Blocks(words, base), Symbols(*(c[first] for c in places)))), axis=1)
    symbol, start, end, period = runs[:, first_of_each(*runs)]

    # Each run moves along to every place of its symbol.
    times = often[symbol]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    move = places.start[np.repeat(first[symbol], times) + nth] - np.repeat(places.start[first[symbol]], times)
    start, end, period = np.repeat(start, times) + move, np.repeat(end, times) + move, np.repeat(period, times)

    order = np.lexsort([-end, start, period])
    start, end, period = start[order], end[order], period[order]
    reach = period * (len(words) + 1) + end
    longest = reach > np.append(0, np.maximum.accumulate(reach)[:-1])
    runs = np.stack([start, end, period])[:, longest]
    runs = runs[:, first_of_each(*runs)]
    if all(np.array_equal(words[s:e - q], words[s + q:e]) for s, e, q in runs.T):
        return runs
    return find_runs(words, text, base + 2)  # two different stretches had the same hash


def collapse(texts: list[bytes | None]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Each text's runs as ``start, length, period``, and its words without the repetitions, joined by a space."""
    each = [(t or b"").split() for t in texts]
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    counts = np.array([len(words) for words in each], np.int64)
    first = np.cumsum(counts + 1) - counts - 1
    text = np.repeat(np.arange(len(each)), counts + 1)
    words = np.zeros(len(text), np.int64)
    ends = first + counts
    text[ends] = -1
    words[text >= 0] = np.fromiter(map(known.__getitem__, chain.from_iterable(each)), np.int64, counts.sum())
    words[ends] = len(known) + np.arange(len(each))
    start, end, period = find_runs(words, text)
    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
    kept = np.cumsum(change) == 0
    runs: list[list[tuple[int, int, int]]] = [[] for _ in each]
    for t, s, e, q in zip(text[start].tolist(), start.tolist(), end.tolist(), period.tolist()):
        runs[t].append((s - int(first[t]), e - s, q))
    for t in {t for t, r in enumerate(runs) if r}:
        each[t] = [each[t][i] for i in np.flatnonzero(kept[first[t]:ends[t]])]
    return runs, [b" ".join(words) for words in each]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: every row of ``doc_id, text`` with its runs and its text without their repetitions.

    ``runs`` lists ``start, length, period`` in words, by start and period; ``collapsed`` keeps each run's first
    period and joins words by one space. Words part at ASCII white space. Texts are searched whole. Null and
    empty texts have no runs and an empty ``collapsed``, repeated rows are returned as often as they come, a
    null ``doc_id`` stays null, further columns aren't read, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            # About eight bytes a word; a longer text makes a group of its own.
            for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(size // (8 * WORDS_AT_ONCE))) + 1):
                if len(part):
                    at, n = int(part[0]), len(part)
                    runs, collapsed = collapse(texts.slice(at, n).cast(pa.binary()).to_pylist())
                    yield pa.record_batch([
                        ids.slice(at, n),
                        pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs],
                                 pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                        pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
