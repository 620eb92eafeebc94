"""CSV scans with a declared schema, and analyses in SQL."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelscope.plans import reports, sql_reports
from reelscope.sources.csv_files import (
    MOVIE_CSV_FIELDS,
    RATING_CSV_FIELDS,
    csv_scan,
    typed_movies,
    typed_ratings,
)
from tests.conftest import data_root


def test_csv_binds_by_position_and_keeps_quotes(spark, scratch_dir):
    # A made-up CSV file for the test: a renamed header, quoting, a short and a long row.
    path = os.path.join(scratch_dir, "movies.csv")
    with open(path, "w") as out:
        out.write('x,y,z\n2,"Say ""Hi"", Bob",p\n3,short\n4,long,p,extra\n')
    rows = {r["movieId"]: (r["title"], r["genres"]) for r in csv_scan(spark, path, MOVIE_CSV_FIELDS).collect()}
    assert rows == {"2": ('Say "Hi", Bob', "p"), "3": ("short", None), "4": ("long", "p")}


def test_csv_round_trip_of_the_tables(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.01")
    movies = spark.read.parquet(f"{tables}/movies.parquet")
    ratings = spark.read.parquet(f"{tables}/ratings.parquet")
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    movies.write.options(**keep_spaces).csv(f"{scratch_dir}/m", header=True, quote='"', escape='"')
    ratings.write.options(**keep_spaces).csv(f"{scratch_dir}/r", header=True, quote='"', escape='"')
    back_m = typed_movies(csv_scan(spark, f"{scratch_dir}/m", MOVIE_CSV_FIELDS))
    back_r = typed_ratings(csv_scan(spark, f"{scratch_dir}/r", RATING_CSV_FIELDS))
    # CSV has no empty-versus-null distinction on read: an empty score comes back null.
    expected = ratings.withColumn("rating", F.when(F.col("rating") != "", F.col("rating")))
    assert sorted(map(tuple, back_r.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert sorted(r[0] for r in back_m.select("movieId").collect()) == sorted(
        r[0] for r in movies.select("movieId").collect())
    a = {r["movieId"]: r["ratingCnt"] for r in reports.most_rated_items(back_m, back_r).collect()}
    b = {r["movieId"]: r["ratingCnt"] for r in reports.most_rated_items(movies, ratings).collect()}
    assert a == b


def test_tag_pair_lift_counted_by_hand(spark):
    rows = [(1, "A|B"), (2, "B|A|A"), (3, "A"), (4, "C|"), (5, None), (6, "B|C")]
    found = {tuple(r) for r in sql_reports.tag_pair_lift(spark.createDataFrame(rows, "movieId long, genres string")).collect()}
    assert found == {("A", "B", 2, 2 * 5 / 9), ("B", "C", 1, 1 * 5 / 6), ("", "C", 1, 1 * 5 / 2)}
