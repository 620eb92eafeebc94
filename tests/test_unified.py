"""Trends, and tables from several sources: against reference SQL and rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from reelscope import jobs
from reelscope.plans import trends, unified
from tests.conftest import assert_same_rows, data_root, duckdb_frame


@pytest.mark.parametrize("name,sql", [
    ("rater_retention", trends.RATER_RETENTION_SQL),
    ("movie_rating_trend", trends.MOVIE_RATING_TREND_SQL),
    ("duplicate_movies", unified.DUPLICATE_MOVIES_SQL),
    ("rating_bursts", trends.RATING_BURSTS_SQL),
])
def test_jobs_match_reference_sql(spark, name, sql):
    tables = os.path.join(data_root(), "sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, tables), duckdb_frame(tables, sql))


def test_most_rated_copy_of_a_movie_is_kept(spark):
    movies = spark.createDataFrame([(1, "The  Tide (1990)"), (2, " the tide (1990-1990)"), (3, "The Tide (1991)"), (4, "The Tide"), (5, "THE TIDE (1990)")],
                                   "movieId long, title string")
    ratings = spark.createDataFrame([(2,), (2,), (5,), (5,), (1,), (None,)], "movieId long")
    assert sorted(map(tuple, unified.duplicate_movies(movies, ratings).collect())) == [(1, 2, 1), (2, 2, 2), (5, 2, 2)]


def test_catalogue_history(spark):
    movies = spark.createDataFrame([(1, "A", "x"), (2, None, None)], "movieId long, title string, genres string")
    drops = spark.createDataFrame([
        ("landing/2026-11-01/a/movies.csv", 2, 1, "A", "x"), ("landing/2026-11-02/a/movies.csv", 2, 1, "B", "x"),
        ("landing/2026-11-02/b/movies.csv", 2, 1, "C", None), ("landing/2026-11-03/a/movies.csv", 3, 1, "A", "x"),
        ("landing/2026-11-03/a/movies.csv", 4, 2, None, None), ("landing/2026-11-03/a/movies.csv", 5, 3, "N", "y"),
    ], "file string, line_no long, movieId long, title string, genres string")
    assert sorted(map(tuple, unified.catalogue_history(movies, drops).collect())) == [
        (1, 1, "A", "x", None, "2026-11-02"), (1, 2, "C", None, "2026-11-02", "2026-11-03"), (1, 3, "A", "x", "2026-11-03", None),
        (2, 1, None, None, None, None), (3, 1, "N", "y", "2026-11-03", None)]


def test_planted_burst_is_found_and_a_steady_share_is_none(spark):
    month = lambda m: int(dt.datetime(2020 + m // 12, m % 12 + 1, 5, tzinfo=dt.timezone.utc).timestamp())
    rows = [(movie, month(m)) for m in range(24) for movie, n in ((1, 10 + 5 * m), (2, 2 if m < 15 else 40), (3, 20 + 10 * m)) for _ in range(n)]
    ratings = spark.createDataFrame([*rows, (None, month(1)), (4, 0)], "movieId long, timestamp long")
    found = {r.movieId: r for r in trends.rating_bursts(ratings).collect()}
    assert found.keys() == {1, 2, 3} and found[2].month == "2021-04" and found[2].changed
    steady = trends.rating_bursts(ratings.where("movieId != 2")).collect()
    assert len(steady) == 2 and not any(r.changed for r in steady)
    assert trends.rating_bursts(ratings.where("movieId = 4")).count() == 0


def test_ratings_get_the_version_of_their_day(spark):
    day = lambda d: dt.datetime(2026, 11, d, 23, 59, 59)
    ratings = spark.createDataFrame([(u, m, 4.0, day(d)) for u, (m, d) in enumerate([(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 9)])],
                                    "userId long, movieId long, score double, rated_at timestamp")
    history = spark.createDataFrame([(1, 1, "A", "x", None, "2026-11-02"), (1, 2, None, "y", "2026-11-02", "2026-11-03"), (1, 3, "C", None, "2026-11-03", None),
                                     (2, 1, "N", "z", "2026-11-02", None)],
                                    "movieId long, version int, title string, genres string, valid_from string, valid_to string")
    found = unified.rating_as_catalogued(ratings, history).orderBy("userId").collect()
    assert [tuple(r)[4:] for r in found] == [(1, "A", "x"), (2, None, "y"), (3, "C", None), (None,) * 3, (1, "N", "z"), (None,) * 3]


def test_catalogued_ratings_are_the_current_ones(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.001")
    found = jobs.rating_as_catalogued(spark, tables, scratch_dir).toPandas()
    ratings = jobs.unified_ratings(spark, tables, f"{scratch_dir}/ratings").toPandas()
    versions = jobs.catalogue_history(spark, tables, f"{scratch_dir}/catalogue").toPandas()
    joined = ratings.merge(versions, on="movieId", how="inner")
    day = joined["rated_at"].dt.strftime("%Y-%m-%d")
    joined = joined[(joined["valid_from"].isna() | (joined["valid_from"] <= day)) & (joined["valid_to"].isna() | (joined["valid_to"] > day))]
    expected = ratings.merge(joined[["userId", "movieId", "version", "title", "genres"]], on=["userId", "movieId"], how="left")
    by_pair = lambda rows: rows.sort_values(["userId", "movieId"])[["userId", "movieId", "score", "rated_at", "version", "title", "genres"]].reset_index(drop=True)
    assert len(found) == len(ratings) and by_pair(found).astype(str).replace("None", "nan").equals(
        by_pair(expected).astype(found.dtypes[by_pair(expected).columns].to_dict()).astype(str).replace("None", "nan"))


def test_current_ratings(spark):
    schema = "userId long, movieId long, rating string, timestamp long"
    t = 1_700_000_000
    stored = spark.createDataFrame([(1, 1, "4.0", t), (1, 2, "3", t), (1, None, "3", t), (2, 1, "bad", 0)], schema)
    files = spark.createDataFrame([(1, 1, "4", t), (1, 2, "3.5", t)], schema)
    log = spark.createDataFrame([(1, 1, "5", dt.datetime.fromtimestamp(t - 9)), (3, 1, "2", dt.datetime.fromtimestamp(t))],
                                "userId long, movieId long, rating string, event_time timestamp")
    rows = unified.all_ratings(stored, files, log)
    found = unified.current_ratings(rows).select("userId", "movieId", "score", "source", "versions")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 4.0, "history", 3), (1, 2, 3.5, "file", 2), (3, 1, 2.0, "stream", 1)]
    rejected = unified.rejected_ratings(rows).select("source", "userId", "reason").collect()
    assert sorted(map(tuple, rejected)) == [("history", 1, "null_movie"), ("history", 2, "bad_score"), ("history", 2, "bad_time")]


@pytest.mark.parametrize("name", ["unified_ratings", "refresh_reports_from_files", "catalogue_history"])
def test_rerun_adds_nothing(spark, scratch_dir, name):
    tables, out = os.path.join(data_root(), "sf0.001"), f"{scratch_dir}/{name}"
    first, second = (sorted(map(repr, getattr(jobs, name)(spark, tables, out_dir=out).collect())) for _ in range(2))
    assert first and first == second
