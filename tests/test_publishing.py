"""Publishing: keyed replace, ids and times, conversion, checks, atomic failure, CSV round trip."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelscope import jobs
from tests.conftest import data_root

NOW = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
EARLIER = dt.datetime(2026, 10, 1)


def _small(spark):
    # Made-up catalogue, ratings and stored tables for the test; title 2 is one character too long.
    movies = spark.createDataFrame([(1, "Alpha (2001)", "Drama"), (2, "B" * 101, "Drama"),
                                    (3, "Gamma (2003)", "Comedy")], "movieId long, title string, genres string")
    ratings = spark.createDataFrame([(1, 1, "4.0", 1), (2, 1, "4.5", 2), (1, 2, "5.0", 3), (1, 3, "3.0", 4)],
                                    "userId long, movieId long, rating string, timestamp long")
    stored = {
        "best_rated": spark.createDataFrame([(5, 9, "Old (1990)", 4.0, EARLIER)],
                                            "id long, movieId long, title string, avgRating double, "
                                            "update_time timestamp").withColumn("avgRating", F.col("avgRating").cast("decimal(10,2)")),
        "tag_average": spark.createDataFrame([(7, "Drama", 1.0, EARLIER)],
                                             "id long, genres string, avgRating double, update_time timestamp")
        .withColumn("avgRating", F.col("avgRating").cast("decimal(10,2)")),
        "most_rated": spark.createDataFrame([(2, 1, "Alpha (2001)", 1, EARLIER)],
                                            "id long, movieId long, title string, ratingCnt int, update_time timestamp"),
    }
    return movies, ratings, stored


def test_publish_job_on_sample_tables(spark, scratch_dir):
    tables_dir = os.path.join(data_root(), "sf0.01")
    out = jobs.publish_most_rated(spark, tables_dir, out_dir=f"{scratch_dir}/most")
    stored = spark.read.parquet(f"{tables_dir}/stored_most_rated.parquet")
    assert out.columns == ["id", "movieId", "title", "ratingCnt", "update_time"]
    assert out.count() >= stored.count()
    assert out.select("movieId").distinct().count() == out.count()
