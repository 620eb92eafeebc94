"""Reports and picks from landed files, and files landed twice: against plainer ways to compute them."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelscope import jobs
from reelscope.functions.scores import VALID_SCORES
from reelscope.plans import new_releases, resent_files
from reelscope.sources.landing import drop_date
from tests.conftest import assert_same_rows, data_root, duckdb_frame

REPORT = ["report", "item_key", "title", "value"]


def as_set(df, columns=REPORT):
    return sorted(tuple(f"{x:.9g}" if isinstance(x, float) else repr(x) for x in r) for r in df.select(columns).collect())


def test_backfill_replaces_only_the_dates_of_the_run(spark, scratch_dir):
    tables, every = os.path.join(data_root(), "sf0.001"), ["drop_date", *REPORT]
    dates = [r.d for r in spark.read.parquet(f"{tables}/export_lines.parquet").select(drop_date("file").alias("d")).distinct().orderBy("d").collect()]
    at_once = as_set(jobs.backfill_reports(spark, tables, out_dir=f"{scratch_dir}/a"), every)
    first = as_set(jobs.backfill_reports(spark, tables, dates[3:], out_dir=f"{scratch_dir}/b"), every)
    assert 0 < len(first) < len(at_once)
    assert as_set(jobs.backfill_reports(spark, tables, dates[:4], out_dir=f"{scratch_dir}/b"), every) == at_once
    short = as_set(jobs.backfill_reports(spark, tables, dates[:1], k=1, out_dir=f"{scratch_dir}/b"), every)
    assert [r for r in short if r[0] != repr(dates[0])] == [r for r in at_once if r[0] != repr(dates[0])] and len(short) < len(at_once)


def test_resent_files_match_reference_sql(spark):
    tables = os.path.join(data_root(), "sf0.01")
    assert_same_rows(jobs.resent_landing_files(spark, tables), duckdb_frame(tables, resent_files.RESENT_LANDING_FILES_SQL))


def plain_resent(rows, min_share):
    contents = defaultdict(set)
    for file, n, line in rows:
        line = line[:-1] if line.endswith("\r") else line
        if n > 1 and line.strip():
            contents[file].add(line)
    order = sorted(contents, key=lambda f: (f.split("/")[1], f))
    pairs = [(a, b, len(contents[a]), len(contents[a] & contents[b])) for i, a in enumerate(order) for b in order[:i]]
    return sorted((a, b, n, shared, shared / n) for a, b, n, shared in pairs if shared / n >= min_share)


@pytest.mark.parametrize("min_share", [0.3, 0.8, 1.0])
def test_no_resent_file_is_missed(spark, min_share):
    rng = random.Random(5)
    contents = [["", " ", "\r"], ["all hold this"], ["b", "b\r", "b\r\r"]]
    for size in (1, 2, 5, 10, 40):
        first = [f"{size} {i}" for i in range(size)] + ["all hold this"]
        contents += [first, first[::-1] + first]
        contents += [[x if rng.random() > p else f"{x} {rng.random()}" for x in first] for p in (0.1, 0.2, 0.4, 0.8)]
    rng.shuffle(contents)
    rows = [(f"landing/2026-11-{rng.randint(1, 9):02}/s/{i}.csv", n, line) for i, lines in enumerate(contents) for n, line in enumerate(["header", *lines], 1)]
    found = resent_files.resent_landing_files(spark.createDataFrame(rows + rows[:9], "file string, line_no long, line string"), min_share)
    expected = plain_resent(rows, min_share)
    assert sorted(map(tuple, found.collect())) == expected and expected


def test_no_files(spark):
    lines = spark.createDataFrame([("landing/2026-11-01/s/a.csv", 1, "header")], "file string, line_no long, line string")
    assert resent_files.resent_landing_files(lines).count() == 0
    with pytest.raises(ValueError):
        resent_files.resent_landing_files(lines, 0)


def plain_picks(ratings, movies, releases, k):
    tags = {m: set(g.split("|")) if g is not None else set() for m, g in movies}
    data = defaultdict(list)
    for user, movie, rating in ratings:
        try:
            score = float(rating)
        except (TypeError, ValueError):
            continue
        if movie in tags and score in VALID_SCORES:
            data[user].append((score, tags[movie]))
    picks = []
    for user, own in data.items():
        mean = sum(s for s, _ in own) / len(own)
        fits = []
        for movie, title, genres in releases:
            tastes = [(sum(s - mean for s, t in own if tag in t)) / (sum(tag in t for _, t in own) + 5) for tag in sorted(set(genres.split("|")))] if genres is not None else []
            if tastes:
                fits.append((-round(sum(tastes) / len(tastes), 6), movie, title))
        picks += [(user, rank, movie, title, -fit) for rank, (fit, movie, title) in enumerate(sorted(fits, key=lambda f: f[:2])[:k], 1)]
    return sorted(picks)


@pytest.mark.parametrize("block_sets", [1, 3, 512])
def test_picks_suit_the_viewers(spark, block_sets):
    rng = random.Random(6)
    genres = lambda: rng.choice([None, "", "A|A", "a", "A|"] + ["|".join(rng.sample("ABCDEFG", rng.randint(1, 3))) for _ in range(9)])
    movies = [(m, genres()) for m in range(40)]
    releases = [(m, rng.choice([None, f"title {m}"]), genres()) for m in range(100, 160)]
    ratings = [(u, rng.choice([None, *range(45)]), rng.choice(["5", "4.0", " 3.5", "1", "0.5", "bad", "NaN", "6.0", None])) for u in range(30) for _ in range(rng.randint(1, 25))]
    catalogue = spark.createDataFrame(movies, "movieId long, genres string")
    merged = spark.createDataFrame([(m, None, g) for m, g in movies] + releases, "movieId long, title string, genres string")
    tastes = new_releases.viewer_tastes(spark.createDataFrame(ratings, "userId long, movieId long, rating string"), catalogue)
    for k in (1, 4, 100):
        found = sorted(map(tuple, new_releases.new_release_picks(tastes, new_releases.new_movies(catalogue, merged), k, block_sets).collect()))
        expected = plain_picks(ratings, movies, releases, k)
        assert [r[:4] for r in found] == [r[:4] for r in expected]
        assert [r[4] for r in found] == pytest.approx([r[4] for r in expected], abs=1.1e-6)
    assert new_releases.new_release_picks(tastes, new_releases.new_movies(catalogue, catalogue.withColumn("title", F.lit("t")))).count() == 0


def test_picks_are_new_movies(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.01")
    found = jobs.new_release_picks(spark, tables, out_dir=scratch_dir)
    movies = spark.read.parquet(f"{tables}/movies.parquet")
    assert found.count() > 0 and found.join(movies, "movieId").count() == 0
    assert found.groupBy("userId").count().where("count > 10").count() == 0


def test_content_viewers_skip_large_sets(spark, monkeypatch):
    met, best = [], new_releases._best_of_sets
    monkeypatch.setattr(new_releases, "_best_of_sets", lambda tastes, sets, *rest: met.append(sets.first().tags) or best(tastes, sets, *rest))
    releases = spark.createDataFrame([(1, "a", ["A"]), (2, "b", ["A"]), (3, "c", ["A", "B"]), (4, "d", ["A", "B", "C"])], "movieId long, title string, tags array<string>")
    tastes = spark.createDataFrame([(7, {"A": 1.0, "B": 0.5})], "userId long, tastes map<string,double>")
    assert [tuple(r) for r in new_releases.new_release_picks(tastes, releases, 2).collect()] == [(7, 1, 1, "a", 1.0), (7, 2, 2, "b", 1.0)]
    assert met == [["A"]]
