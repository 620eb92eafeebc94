"""The three reports and their shared aggregate against reference SQL and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelscope import jobs
from reelscope.plans import reports
from tests.conftest import assert_same_rows, duckdb_frame

# Made-up catalogue and ratings for the test, with odd rows: a bad score, a null score,
# a repeat, a padded score, a movie missing from the catalogue and a null movieId.
MOVIES = [(1, "Alpha (2001)", "Drama|Comedy"), (2, "Beta, The (2002)", "Drama"),
          (3, "Gamma (2003)", "(no genres listed)"), (4, "Delta (2004)", None),
          (5, "Unrated (2005)", "Western"), (10, "Kappa (2010)", "Comedy|Comedy")]
RATINGS = [(1, 1, "4.0", 1000), (2, 1, "5", 1001), (3, 1, "3.0", 1002),
           (1, 2, "4.5", 1003), (1, 2, "4.5", 1003), (1, 3, "5.0", 1004),
           (1, 4, "1.0", 1005), (2, 4, "bad", 1006), (3, 4, None, 1007),
           (4, 4, "2.0", 1008), (1, 10, "4.0", 1009), (2, 10, " 5.0 ", 1010),
           (1, 99, "5.0", 1011), (2, 99, "5.0", 1012), (5, None, "1.0", 1013)]


@pytest.fixture()
def small(spark):
    movies = spark.createDataFrame(MOVIES, "movieId bigint, title string, genres string")
    ratings = spark.createDataFrame(RATINGS, "userId bigint, movieId bigint, rating string, timestamp bigint")
    return movies, ratings


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_best_rated_threshold_counts_rows(small):
    movies, ratings = small
    got = as_dict(reports.best_rated_items(movies, ratings, min_count=2, k=10), "movieId", "avgRating")
    assert got == {10: 4.5, 2: 4.5, 1: 4.0, 4: 1.5}


def test_best_rated_missing_winner_uses_slot(small):
    movies, ratings = small
    got = as_dict(reports.best_rated_items(movies, ratings, min_count=2, k=2), "movieId", "avgRating")
    assert got == {2: 4.5}


def test_best_rated_bad_scores_count_but_not_in_mean(small):
    movies, ratings = small
    got = as_dict(reports.best_rated_items(movies, ratings, min_count=4, k=10), "movieId", "avgRating")
    assert got == {4: 1.5}
    assert reports.best_rated_items(movies, ratings, min_count=5000).count() == 0


def test_best_rated_nan_ranks_first(spark, small):
    movies, ratings = small
    extra = spark.createDataFrame([(9, 5, "NaN", 1), (8, 5, "1.0", 2)], ratings.schema)
    rows = reports.best_rated_items(movies, ratings.unionByName(extra), min_count=2, k=1).collect()
    assert rows[0]["movieId"] == 5 and rows[0]["avgRating"] != rows[0]["avgRating"]


def test_tag_average_weighted_by_rating(small):
    movies, ratings = small
    got = as_dict(reports.tag_average_rating(movies, ratings), "genres", "avgRating")
    assert set(got) == {"Drama", "Comedy", "(no genres listed)"}
    assert got["Drama"] == pytest.approx(4.2)
    assert got["Comedy"] == pytest.approx(30 / 7)
    assert got["(no genres listed)"] == 5.0


def test_tag_average_forms_agree(small):
    movies, ratings = small
    direct = as_dict(reports.tag_average_rating_direct(movies, ratings), "genres", "avgRating")
    rewritten = as_dict(reports.tag_average_rating(movies, ratings), "genres", "avgRating")
    assert direct == pytest.approx(rewritten)


def test_most_rated_counts_rows(small):
    movies, ratings = small
    got = reports.most_rated_items(movies, ratings, k=3).collect()
    assert {r["movieId"]: r["ratingCnt"] for r in got} == {4: 4, 1: 3, 2: 2}


def test_top_k_has_no_full_sort(small):
    movies, ratings = small
    plan = reports.most_rated_items(movies, ratings)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job,sql", [
    (jobs.best_rated_items, reports.BEST_RATED_ITEMS_SQL),
    (jobs.most_rated_items, reports.MOST_RATED_ITEMS_SQL),
    (jobs.tag_average_rating, reports.TAG_AVERAGE_RATING_SQL),
    (jobs.movie_rating_stats, reports.MOVIE_RATING_STATS_SQL),
])
def test_reports_match_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duckdb_frame(sf01, sql))


def test_best_rated_low_threshold_matches_sql(spark, sf01):
    sql = reports.BEST_RATED_ITEMS_SQL.replace(">= 5000", ">= 30")
    assert_same_rows(jobs.best_rated_items(spark, sf01, min_count=30), duckdb_frame(sf01, sql))


def test_answers_do_not_depend_on_partitioning(spark, sf01):
    movies = spark.read.parquet(f"{sf01}/movies.parquet")
    ratings = spark.read.parquet(f"{sf01}/ratings.parquet")
    a = reports.tag_average_rating(movies, ratings).orderBy("genres").collect()
    b = reports.tag_average_rating(movies.repartition(3), ratings.repartition(17, F.rand())).orderBy("genres").collect()
    assert [(r[0], repr(r[1])) for r in a] == [(r[0], repr(r[1])) for r in b]
