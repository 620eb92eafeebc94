"""Sketches and sampling against exact answers computed from the same tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from reelscope.functions.scores import valid_score
from reelscope.plans import activity, sketches
from tests.conftest import data_root


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "ratings.parquet"))


def test_distinct_raters_within_error(ratings):
    est = sketches.approx_distinct_raters(ratings).withColumnRenamed("raters", "est")
    exact = activity.movie_distinct_raters(ratings)
    pairs = [(r["raters"], r["est"]) for r in exact.join(est, "movieId").collect()]
    assert len(pairs) == exact.count() == est.count()
    within10 = sum(abs(e - x) <= 0.1 * x for x, e in pairs) / len(pairs)
    assert within10 >= 0.95
    assert all(abs(e - x) <= 0.3 * x for x, e in pairs)
    assert all(abs(e - x) <= 0.02 * x for x, e in pairs if x <= 100)


def test_monthly_distinct_users_within_error(ratings):
    exact = {r["month"]: r["users"] for r in activity.monthly_rating_volume(ratings).collect()}
    est = {r["month"]: r["users"] for r in sketches.approx_monthly_distinct_users(ratings).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.1 * exact[m] for m in exact)


def test_median_rank_error(ratings):
    scores = (ratings.where("movieId IS NOT NULL").select("movieId", valid_score("rating").alias("s"))
              .where("s IS NOT NULL").groupBy("movieId").agg(F.sort_array(F.collect_list("s")).alias("all")))
    got = {r["movieId"]: (r["n"], r["median"]) for r in sketches.approx_median_rating(ratings).collect()}
    for r in scores.collect():
        vals = r["all"]
        n, median = got[r["movieId"]]
        assert n == len(vals)
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(vals) if v == median]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_quantile_rank_error(ratings):
    vals = sorted(r[0] for r in ratings.select(valid_score("rating")).where("1=1").collect() if r[0] is not None)
    n = len(vals)
    for r in sketches.approx_score_quantiles(ratings).collect():
        target = math.ceil(r["q"] * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.001 * n + 1


def test_heavy_hitters_guarantees(ratings):
    n = ratings.count()
    exact = {r["movieId"]: r["c"] for r in ratings.where("movieId IS NOT NULL").groupBy("movieId")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["movieId"]: r["est"] for r in sketches.approx_heavy_hitter_movies(ratings.repartition(5), 0.01).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[m] >= (0.01 - 0.001) * n for m in got)
    assert all(abs(got[m] - exact[m]) <= 0.001 * n for m in got)


def test_stratified_sample_bounds_and_repeatability(spark, ratings):
    f = 0.1
    sample = sketches.stratified_rating_sample(ratings, f, seed=7, stratum_rows=500)
    again = sketches.stratified_rating_sample(ratings, f, seed=7, stratum_rows=500)
    kept = {r["movieId"]: r["k"] for r in sample.groupBy("movieId").agg(F.count(F.lit(1)).alias("k")).collect()}
    sizes = {r["movieId"]: r["n"] for r in ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("n")).collect()}
    for m, n in sizes.items():
        assert abs(kept.get(m, 0) - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    pool = {tuple(r[:4]): r[4] for r in ratings.groupBy(*ratings.columns).count().collect()}
    drawn = {tuple(r[:4]): r[4] for r in sample.groupBy(*ratings.columns).count().collect()}
    assert all(pool.get(row, 0) >= k for row, k in drawn.items())


def test_sample_does_not_depend_on_the_files(spark):
    rows = [(u, m, "4.0", 100 * u + m) for u in range(200) for m in range(5)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating string, timestamp long")
    first = sketches.stratified_rating_sample(ratings.coalesce(1), stratum_rows=50).collect()
    second = sketches.stratified_rating_sample(ratings.repartition(7), stratum_rows=50).collect()
    assert sorted(first) == sorted(second) and len(first) == 100


def test_sample_of_a_row_with_very_many_copies(spark):
    # Made-up ratings: one row stands there a hundred thousand times.
    ratings = spark.range(100_000).selectExpr("1L AS userId", "7L AS movieId", "'4.0' AS rating", "5L AS timestamp").unionByName(
        spark.range(1000).selectExpr("id AS userId", "7L AS movieId", "'3.0' AS rating", "id AS timestamp"))
    found = sketches.stratified_rating_sample(ratings, stratum_rows=300)
    assert found.count() == 10_100
    assert 0 < found.where("rating = '3.0'").count() < 300
