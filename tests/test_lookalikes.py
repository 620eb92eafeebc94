"""Near copies against comparing everything with everything, on names and histories that the tests make up."""

from __future__ import annotations

import os
import random
import re

from reelscope import jobs
from reelscope.plans import lookalikes
from reelscope.plans.catalogue import title_year_parse
from tests.conftest import data_root


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_similar_titles(parsed):
    names = {}
    for r in parsed:
        if r.year is not None and r.name:
            key = r.year, r.year_end, re.sub(r"[ \t\n\x0b\f\r]+", " ", r.name.lower())
            names[key] = min(r.movieId, names.get(key, r.movieId))
    keys = sorted(names)
    return sorted((y, e, a, b, names[y, e, a], names[y, e, b], d) for i, (y, e, a) in enumerate(keys) for z, f, b in keys[i + 1:]
                  if (y, e) == (z, f) and abs(len(a) - len(b)) <= 2 and re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", b) and (d := edits(a, b)) <= 2)


def test_similar_titles_miss_no_pair(spark):
    rng = random.Random(4)
    names = ["", "a", "ab", "é", "é😀", "Iron Orchard", "Iron  orchard", "Iron Orchard 2", "Iron Orchard 3", "x" * 3000, "x" * 2999 + "yz"]
    for _ in range(40):
        name = "".join(rng.choices("abc é1", k=rng.randint(1, 14)))
        for _ in range(8):
            at, kind = rng.randrange(len(name) + 1), rng.randrange(3)
            name = name[:at] + ("" if kind == 0 else rng.choice("abcé")) + name[at + (kind < 2):]
            names.append(name)
    rows = [(i, f"{n} ({1990 + i % 2})") for i, n in enumerate(names)] + [(9000 + i, f"{n} (1990-1991)") for i, n in enumerate(names[:30])]
    movies = spark.createDataFrame([*rows, (9998, None), (9999, "no year")], "movieId long, title string")
    found = sorted(map(tuple, lookalikes.similar_titles(movies).collect()))
    expected = plain_similar_titles(title_year_parse(movies).collect())
    assert found == expected and len(found) > 100
    assert lookalikes.similar_titles(movies.limit(0)).count() == 0


def test_similar_titles_of_the_catalogue(spark):
    tables = os.path.join(data_root(), "sf0.1")
    movies = spark.read.parquet(f"{tables}/movies.parquet")
    assert sorted(map(tuple, jobs.similar_titles(spark, tables).collect())) == plain_similar_titles(title_year_parse(movies).collect())


def test_copied_rating_histories(spark):
    rng = random.Random(6)
    histories = {u: {m: rng.randint(1, 10) / 2 for m in rng.sample(range(400), rng.choice([19, 25, 60]))} for u in range(60)}
    for u in range(60, 400):
        copy = dict(histories[rng.randrange(60)])
        for m in rng.sample(sorted(copy), rng.choice([0, 0, 1, 2, 5, 9])):
            copy[m] = copy[m] % 5 + 0.5 if rng.random() < 0.5 else copy.pop(m)
        histories[u] = copy
    rows = [(u, m, f" {s}" if m % 2 else f"{s:g}", 100 + m) for u, own in histories.items() for m, s in own.items()]
    rows += [(1, 1000, "bad", 5), (2, None, "4", 5), (3, next(iter(histories[3])), "0.5", 1)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating string, timestamp long")
    expected = {}
    for a, own in histories.items():
        for b, other in histories.items():
            if a < b and min(len(own), len(other)) >= 20:
                shared = len(own.items() & other.items())
                likeness = shared / (len(own) + len(other) - shared)
                if likeness >= 0.8:
                    expected[a, b] = shared, likeness
    found = {(r.user_a, r.user_b): (r.shared, r.likeness) for r in lookalikes.copied_rating_histories(ratings).collect()}
    assert found.items() <= expected.items()
    assert len(found) >= 0.95 * len(expected) > 500
    assert all(pair in found for pair, (_, likeness) in expected.items() if likeness == 1)
