"""Activity and distribution analyses over ratings: per user, per movie, per period.

Scale: every analysis is a grouped aggregate (partial aggregation before the
shuffle absorbs hot movies and the hot rater). Distinct counts are planned by
Spark as a two-level aggregation keyed first by (group, value), which spreads
a hot group over many tasks. Analyses that need tags join the tags to a
per-movie (or per-movie-and-period) pre-aggregate, never to raw facts, unless
the output is itself per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.scores import (
    epoch_month,
    epoch_timestamp,
    epoch_year,
    is_valid_time,
    valid_score,
)
from reelscope.functions.tags import explode_tags
from reelscope.operators.aggregates import mean_of
from reelscope.operators.joins import lookup_join
from reelscope.operators.topk import by_count_then_key, top_k


def movie_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Per non-null movieId: exact distinct raters and row count."""
    return (ratings.where(F.col("movieId").isNotNull()).groupBy("movieId")
            .agg(F.countDistinct("userId").alias("raters"), F.count(F.lit(1)).alias("ratingCnt")))


def most_active_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most rating rows, with their distinct movie counts.

    Counting rows per user is one partial aggregation; distinct movies are
    then counted only for the k winners (a broadcast semi-join of k keys).
    """
    counts = ratings.groupBy("userId").agg(F.count(F.lit(1)).alias("ratingCnt"))
    winners = top_k(counts, k, by_count_then_key("ratingCnt", "userId"))
    movies = (ratings.join(F.broadcast(winners.select("userId")), "userId", "left_semi")
              .groupBy("userId").agg(F.countDistinct("movieId").alias("movies")))
    return lookup_join(winners, movies, "userId").select("userId", "ratingCnt", "movies")


def movie_popularity_rank(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rated movie with its row count, competition rank and catalogue flag.

    The rank of a count is 1 plus the number of movies with a larger count,
    computed over the histogram of counts (at most sqrt(2N) distinct values
    for N rows), so no single task orders all movies.
    """
    counts = (ratings.where(F.col("movieId").isNotNull())
              .groupBy("movieId").agg(F.count(F.lit(1)).alias("ratingCnt")))
    hist = counts.groupBy("ratingCnt").agg(F.count(F.lit(1)).alias("_movies"))
    above = Window.orderBy(F.col("ratingCnt").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("ratingCnt", (F.coalesce(F.sum("_movies").over(above), F.lit(0)) + 1)
                        .cast("long").alias("rank"))
    known = movies.select("movieId").distinct().withColumn("in_catalogue", F.lit(True))
    return (counts.join(ranks, "ratingCnt").join(known, "movieId", "left")
            .select("movieId", "ratingCnt", "rank",
                    F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue")))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per rater: rows, distinct movies, valid-score count and mean, valid time span."""
    scored = ratings.select("userId", "movieId", valid_score("rating").alias("_s"),
                            F.when(is_valid_time("timestamp"), F.col("timestamp")).alias("_t"))
    return scored.groupBy("userId").agg(
        F.count(F.lit(1)).alias("ratingCnt"),
        F.countDistinct("movieId").alias("movies"),
        F.count("_s").alias("scoreCnt"),
        F.avg("_s").alias("avgScore"),
        epoch_timestamp(F.min("_t")).alias("first_time"),
        epoch_timestamp(F.max("_t")).alias("last_time"))


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """Per UTC month (``YYYY-MM``) of valid times: rows, distinct users and movies, mean valid score."""
    r = ratings.where(is_valid_time("timestamp"))
    return r.groupBy(epoch_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("userId").alias("users"),
        F.countDistinct("movieId").alias("movies"),
        F.avg(valid_score("rating")).alias("avgScore"))


def movie_monthly_counts(ratings: DataFrame) -> DataFrame:
    """Rows per movie and UTC month, for non-null movies and valid times."""
    r = ratings.where(F.col("movieId").isNotNull() & is_valid_time("timestamp"))
    return r.groupBy("movieId", epoch_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"))


def movie_yearly_average(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC rating year: rows and mean valid score."""
    r = ratings.where(F.col("movieId").isNotNull() & is_valid_time("timestamp"))
    return r.groupBy("movieId", epoch_year("timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(valid_score("rating")).alias("avgScore"))


def genre_yearly_average(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per tag and UTC rating year: (rating, tag) pairs and their mean valid score.

    Ratings are reduced to one row per movie and year before the tag join.
    """
    per_movie_year = (ratings.where(F.col("movieId").isNotNull() & is_valid_time("timestamp"))
                      .select("movieId", epoch_year("timestamp").alias("year"), valid_score("rating").alias("_v"))
                      .groupBy("movieId", "year")
                      .agg(F.count(F.lit(1)).alias("_rows"), F.count("_v").alias("_n"), F.sum("_v").alias("_s")))
    tags = explode_tags(movies.select("movieId", "genres"), "genres", "tag")
    return (tags.join(per_movie_year, "movieId")
            .groupBy(F.col("tag").alias("genres"), "year")
            .agg(F.sum("_rows").alias("pairs"), F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
            .select("genres", "year", "pairs", mean_of("_s", "_n").alias("avgScore")))


def user_genre_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rater and tag: (rating, tag) pairs and their mean valid score.

    Ratings meet their movie's genres, go to their user, and only there become
    one row per tag. So a task sums into one row per user and tag that it holds,
    and never keeps one per user and movie, of which there are almost as many as ratings.
    """
    scored = ratings.where(F.col("movieId").isNotNull()).select("userId", "movieId", valid_score("rating").alias("_v"))
    by_user = scored.join(movies.select("movieId", "genres"), "movieId").select("userId", "genres", "_v").repartition("userId")
    return (explode_tags(by_user, "genres", "tag")
            .groupBy("userId", F.col("tag").alias("genres"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.count("_v").alias("_n"), F.sum("_v").alias("_s"))
            .select("userId", "genres", "pairs", mean_of("_s", "_n").alias("avgScore")))


def movie_score_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per movie and valid score value."""
    s = valid_score("rating")
    return (ratings.where(F.col("movieId").isNotNull()).select("movieId", s.alias("score"))
            .where(F.col("score").isNotNull())
            .groupBy("movieId", "score").agg(F.count(F.lit(1)).alias("rows")))


def score_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per valid score value and their share of all valid-score rows."""
    counts = (ratings.select(valid_score("rating").alias("score")).where(F.col("score").isNotNull())
              .groupBy("score").agg(F.count(F.lit(1)).alias("rows")))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


# Reference answers in DuckDB SQL over the tables ``movies`` and ``ratings``.
_VS = ("CASE WHEN TRY_CAST(trim(rating) AS DOUBLE) IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) "
       "THEN TRY_CAST(trim(rating) AS DOUBLE) END")
_VT = '"timestamp" >= 788918400 AND "timestamp" < 1798761600'

MOVIE_DISTINCT_RATERS_SQL = """
SELECT movieId, count(DISTINCT userId) AS raters, count(*) AS ratingCnt
FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
"""

MOST_ACTIVE_USERS_SQL = """
SELECT userId, count(*) AS ratingCnt, count(DISTINCT movieId) AS movies
FROM ratings GROUP BY userId ORDER BY ratingCnt DESC, userId LIMIT 10
"""

MOVIE_POPULARITY_RANK_SQL = """
WITH c AS (SELECT movieId, count(*) AS ratingCnt FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId)
SELECT movieId, ratingCnt, rank() OVER (ORDER BY ratingCnt DESC) AS rank,
       movieId IN (SELECT movieId FROM movies) AS in_catalogue
FROM c
"""

USER_RATING_STATS_SQL = f"""
SELECT userId, count(*) AS ratingCnt, count(DISTINCT movieId) AS movies,
       count({_VS}) AS scoreCnt, avg({_VS}) AS avgScore,
       to_timestamp(min(CASE WHEN {_VT} THEN "timestamp" END)) AS first_time,
       to_timestamp(max(CASE WHEN {_VT} THEN "timestamp" END)) AS last_time
FROM ratings GROUP BY userId
"""

MONTHLY_RATING_VOLUME_SQL = f"""
SELECT strftime(make_timestamp("timestamp" * 1000000), '%Y-%m') AS month, count(*) AS rows,
       count(DISTINCT userId) AS users, count(DISTINCT movieId) AS movies, avg({_VS}) AS avgScore
FROM ratings WHERE {_VT} GROUP BY 1
"""

MOVIE_MONTHLY_COUNTS_SQL = f"""
SELECT movieId, strftime(make_timestamp("timestamp" * 1000000), '%Y-%m') AS month, count(*) AS rows
FROM ratings WHERE movieId IS NOT NULL AND {_VT} GROUP BY 1, 2
"""

MOVIE_YEARLY_AVERAGE_SQL = f"""
SELECT movieId, CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year, count(*) AS rows, avg({_VS}) AS avgScore
FROM ratings WHERE movieId IS NOT NULL AND {_VT} GROUP BY 1, 2
"""

GENRE_YEARLY_AVERAGE_SQL = f"""
WITH t AS (SELECT movieId, unnest(string_split(genres, '|')) AS tag FROM movies)
SELECT t.tag AS genres, CAST(year(make_timestamp(r."timestamp" * 1000000)) AS INTEGER) AS year,
       count(*) AS pairs, avg({_VS.replace('rating', 'r.rating')}) AS avgScore
FROM t JOIN ratings r ON r.movieId = t.movieId
WHERE {_VT.replace('"timestamp"', 'r."timestamp"')}
GROUP BY 1, 2
"""

USER_GENRE_PROFILE_SQL = f"""
WITH t AS (SELECT movieId, unnest(string_split(genres, '|')) AS tag FROM movies)
SELECT r.userId, t.tag AS genres, count(*) AS pairs, avg({_VS.replace('rating', 'r.rating')}) AS avgScore
FROM t JOIN ratings r ON r.movieId = t.movieId GROUP BY 1, 2
"""

MOVIE_SCORE_HISTOGRAM_SQL = f"""
SELECT movieId, {_VS} AS score, count(*) AS rows
FROM ratings WHERE movieId IS NOT NULL AND {_VS} IS NOT NULL GROUP BY 1, 2
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT {_VS} AS score, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE {_VS} IS NOT NULL GROUP BY 1
"""
