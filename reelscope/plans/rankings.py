"""Per-group rankings: best-rated and most-rated movies per genre tag or release year.

Scale: ratings reduce to the per-movie aggregate first; the ranking then runs
over movie-sized rows. The per-group limit is planned with a partial
``WindowGroupLimit`` before the shuffle, so even a tag carried by most movies
sends only k rows per map partition to its final task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.tags import distinct_tags
from reelscope.operators.aggregates import min_support_filter
from reelscope.operators.topk import by_average_then_key, by_count_then_key, top_k_per_group
from reelscope.plans.catalogue import release_year
from reelscope.plans.reports import DEFAULT_K, DEFAULT_MIN_COUNT, movie_rating_stats


def _movie_distinct_tags(movies: DataFrame) -> DataFrame:
    return movies.select("movieId", "title", F.explode(distinct_tags("genres")).alias("genres"))


def genre_best_rated(movies: DataFrame, ratings: DataFrame, min_count: int = DEFAULT_MIN_COUNT,
                     k: int = DEFAULT_K, stats: DataFrame | None = None) -> DataFrame:
    """Per tag, the k best mean scores among catalogue movies with >= ``min_count`` rows."""
    stats = stats if stats is not None else movie_rating_stats(ratings)
    eligible = min_support_filter(stats, min_count).select("movieId", "ratingCnt", "avgRating")
    ranked = top_k_per_group(_movie_distinct_tags(movies).join(eligible, "movieId"),
                             "genres", k, by_average_then_key())
    return ranked.select("genres", "rank", "movieId", "title", "avgRating", "ratingCnt")


def genre_most_rated(movies: DataFrame, ratings: DataFrame, k: int = DEFAULT_K,
                     stats: DataFrame | None = None) -> DataFrame:
    """Per tag, the k catalogue movies with the most rating rows."""
    counts = (stats.select("movieId", "ratingCnt") if stats is not None else
              ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratingCnt")))
    ranked = top_k_per_group(_movie_distinct_tags(movies).join(counts, "movieId"),
                             "genres", k, by_count_then_key())
    return ranked.select("genres", "rank", "movieId", "title", "ratingCnt")


def release_year_best_rated(movies: DataFrame, ratings: DataFrame, min_count: int = DEFAULT_MIN_COUNT,
                            k: int = DEFAULT_K, stats: DataFrame | None = None) -> DataFrame:
    """Per release year, the k best mean scores among movies with >= ``min_count`` rows."""
    stats = stats if stats is not None else movie_rating_stats(ratings)
    eligible = min_support_filter(stats, min_count).select("movieId", "ratingCnt", "avgRating")
    dated = (movies.select("movieId", "title", release_year("title").alias("year"))
             .where(F.col("year").isNotNull()))
    ranked = top_k_per_group(dated.join(eligible, "movieId"), "year", k, by_average_then_key())
    return ranked.select("year", "rank", "movieId", "title", "avgRating", "ratingCnt")


# Reference answers in DuckDB SQL over ``movies`` and ``ratings`` (min_count 5000, k 10).
_STATS = """stats AS (SELECT movieId, count(*) AS ratingCnt, avg(TRY_CAST(trim(rating) AS DOUBLE)) AS avgRating
                FROM ratings GROUP BY movieId)"""

GENRE_BEST_RATED_SQL = f"""
WITH {_STATS},
tags AS (SELECT DISTINCT movieId, title, unnest(string_split(genres, '|')) AS genres FROM movies),
ranked AS (
  SELECT t.genres, t.movieId, t.title, s.avgRating, s.ratingCnt,
         row_number() OVER (PARTITION BY t.genres ORDER BY s.avgRating DESC NULLS LAST, t.movieId) AS rank
  FROM tags t JOIN stats s ON s.movieId = t.movieId WHERE s.ratingCnt >= 5000)
SELECT genres, CAST(rank AS INTEGER) AS rank, movieId, title, avgRating, ratingCnt FROM ranked WHERE rank <= 10
"""

GENRE_MOST_RATED_SQL = """
WITH stats AS (SELECT movieId, count(*) AS ratingCnt FROM ratings GROUP BY movieId),
tags AS (SELECT DISTINCT movieId, title, unnest(string_split(genres, '|')) AS genres FROM movies),
ranked AS (
  SELECT t.genres, t.movieId, t.title, s.ratingCnt,
         row_number() OVER (PARTITION BY t.genres ORDER BY s.ratingCnt DESC, t.movieId) AS rank
  FROM tags t JOIN stats s ON s.movieId = t.movieId)
SELECT genres, CAST(rank AS INTEGER) AS rank, movieId, title, ratingCnt FROM ranked WHERE rank <= 10
"""

RELEASE_YEAR_BEST_RATED_SQL = rf"""
WITH {_STATS},
dated AS (
  SELECT movieId, title, CAST(regexp_extract(regexp_replace(title, '^\s+|\s+$', '', 'g'),
                                             '\(([0-9]{{4}})(-[0-9]{{4}})?\)$', 1) AS INTEGER) AS year
  FROM movies WHERE regexp_matches(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\(([0-9]{{4}})(-[0-9]{{4}})?\)$')),
ranked AS (
  SELECT d.year, d.movieId, d.title, s.avgRating, s.ratingCnt,
         row_number() OVER (PARTITION BY d.year ORDER BY s.avgRating DESC NULLS LAST, d.movieId) AS rank
  FROM dated d JOIN stats s ON s.movieId = d.movieId WHERE s.ratingCnt >= 5000)
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, movieId, title, avgRating, ratingCnt
FROM ranked WHERE rank <= 10
"""


def bayesian_best_rated(movies: DataFrame, ratings: DataFrame, prior_count: int = 100, k: int = DEFAULT_K,
                        stats: DataFrame | None = None) -> DataFrame:
    """The k best movies by damped mean: (n * mean + m * C) / (n + m).

    n is a movie's readable-score count, C the mean of all readable scores and
    m = ``prior_count`` the weight of the prior, so a movie with few ratings is
    pulled towards C instead of being cut by a threshold. Movies without a
    readable score, and NaN means, are left out; ties go to the smaller movieId.
    Catalogue movies only; the aggregate is per movie, C one more aggregate of it.
    """
    stats = stats if stats is not None else movie_rating_stats(ratings)
    usable = stats.where((F.col("scoreCnt") > 0) & ~F.isnan("scoreSum") & F.col("movieId").isNotNull())
    prior = usable.agg((F.sum("scoreSum") / F.sum("scoreCnt")).alias("c")).first()["c"]
    if prior is None:
        return movies.sparkSession.createDataFrame(
            [], "movieId bigint, title string, damped double, avgRating double, scoreCnt bigint")
    m = F.lit(float(prior_count))
    scored = usable.join(movies.select("movieId", "title"), "movieId").select(
        "movieId", "title", ((F.col("scoreSum") + m * F.lit(prior)) / (F.col("scoreCnt") + m)).alias("damped"),
        "avgRating", "scoreCnt")
    return scored.orderBy(F.col("damped").desc(), F.col("movieId").asc()).limit(k)


BAYESIAN_BEST_RATED_SQL = """
WITH s AS (SELECT movieId, count(TRY_CAST(trim(rating) AS DOUBLE)) AS scoreCnt,
                  sum(TRY_CAST(trim(rating) AS DOUBLE)) AS scoreSum,
                  avg(TRY_CAST(trim(rating) AS DOUBLE)) AS avgRating
           FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId),
u AS (SELECT * FROM s WHERE scoreCnt > 0 AND NOT isnan(scoreSum)),
c AS (SELECT sum(scoreSum) / sum(scoreCnt) AS c FROM u)
SELECT u.movieId, m.title, (u.scoreSum + 100 * c.c) / (u.scoreCnt + 100) AS damped, u.avgRating, u.scoreCnt
FROM u JOIN movies m ON m.movieId = u.movieId, c
ORDER BY damped DESC, u.movieId LIMIT 10
"""
