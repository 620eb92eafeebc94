"""The three rating reports and the per-movie aggregate they share.

* best-rated movies: the k highest mean scores among movies with at least
  ``min_count`` rating rows;
* tag average: the mean score per genre tag, a rating counting once for each
  tag occurrence of its movie;
* most-rated movies: the k movies with the most rating rows.

Semantics kept on purpose: the limit comes before the title join, so a winner
missing from the catalogue uses up its slot; the threshold counts rows, not
readable scores; ratings are not de-duplicated; the ranking uses the
unrounded mean; ties go to the smaller movieId.

Scale: every report reduces the facts to one row per movie with a partial
(map-side) aggregation first, so the fact table is shuffled only as partial
aggregates and a hot movie costs nothing extra. The tag report joins tags to
that per-movie aggregate instead of to the facts, which keeps the join
movie-sized; since scores are halves, sums are exact and both forms agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.scores import score_number
from reelscope.functions.tags import explode_tags
from reelscope.operators.aggregates import (
    average_by_group,
    count_by_key,
    mean_of,
    min_support_filter,
    rating_stats,
)
from reelscope.operators.joins import lookup_join, tag_fact_join
from reelscope.operators.topk import by_average_then_key, by_count_then_key, top_k

# Default threshold and list length of the reports.
DEFAULT_MIN_COUNT = 5000
DEFAULT_K = 10


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movieId: ratingCnt, scoreCnt, scoreSum and avgRating (null movieId is one row)."""
    return rating_stats(ratings, "movieId", "rating").select(
        "movieId", "ratingCnt", "scoreCnt", "scoreSum", "avgRating")


def best_rated_items(movies: DataFrame, ratings: DataFrame | None = None,
                     min_count: int = DEFAULT_MIN_COUNT, k: int = DEFAULT_K,
                     stats: DataFrame | None = None) -> DataFrame:
    """The k best mean scores among movies with at least ``min_count`` rows, with titles.

    Pass ``stats`` (from :func:`movie_rating_stats`) to reuse a computed aggregate.
    """
    if stats is None:
        stats = movie_rating_stats(ratings)
    winners = top_k(min_support_filter(stats, min_count).select("movieId", "avgRating"),
                    k, by_average_then_key())
    return lookup_join(winners, movies.select("movieId", "title")).select(
        "movieId", "title", "avgRating")


def most_rated_items(movies: DataFrame, ratings: DataFrame | None = None,
                     k: int = DEFAULT_K, stats: DataFrame | None = None) -> DataFrame:
    """The k movies with the most rating rows, with titles."""
    counts = count_by_key(ratings) if stats is None else stats.select("movieId", "ratingCnt")
    winners = top_k(counts, k, by_count_then_key())
    return lookup_join(winners, movies.select("movieId", "title")).select(
        "movieId", "title", "ratingCnt")


def movie_tags(movies: DataFrame) -> DataFrame:
    """One row per movie and tag occurrence: ``movieId, genres`` (the tag)."""
    return explode_tags(movies.select("movieId", "genres"), "genres", "tag").select(
        "movieId", F.col("tag").alias("genres"))


def tag_average_rating(movies: DataFrame, ratings: DataFrame | None = None,
                       stats: DataFrame | None = None) -> DataFrame:
    """Mean score per genre tag, weighted by rating, from the per-movie aggregate."""
    if stats is None:
        stats = movie_rating_stats(ratings)
    joined = tag_fact_join(movie_tags(movies),
                           stats.select("movieId", "scoreCnt", "scoreSum"))
    return (joined.groupBy("genres")
            .agg(F.sum("scoreCnt").alias("_n"), F.sum("scoreSum").alias("_s"))
            .select("genres", mean_of("_s", "_n").alias("avgRating")))


def tag_average_rating_direct(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The tag average in its direct form: every rating joined to every tag.

    Kept as the specification that :func:`tag_average_rating` must equal; it
    shuffles a fact-sized join and is not meant for large inputs.
    """
    joined = tag_fact_join(movie_tags(movies), ratings.select("movieId", "rating"))
    return average_by_group(joined, "genres", score_number("rating"))


# Reference answers in DuckDB SQL over the tables ``movies`` and ``ratings``,
# with the default parameters (min_count 5000, k 10).
MOVIE_RATING_STATS_SQL = """
SELECT movieId,
       count(*) AS ratingCnt,
       count(TRY_CAST(trim(rating) AS DOUBLE)) AS scoreCnt,
       sum(TRY_CAST(trim(rating) AS DOUBLE)) AS scoreSum,
       avg(TRY_CAST(trim(rating) AS DOUBLE)) AS avgRating
FROM ratings GROUP BY movieId
"""

BEST_RATED_ITEMS_SQL = """
WITH stats AS (
  SELECT movieId, avg(TRY_CAST(trim(rating) AS DOUBLE)) AS avgRating
  FROM ratings GROUP BY movieId HAVING count(*) >= 5000),
winners AS (
  SELECT * FROM stats ORDER BY avgRating DESC NULLS LAST, movieId ASC NULLS LAST LIMIT 10)
SELECT w.movieId, m.title, w.avgRating FROM winners w JOIN movies m ON m.movieId = w.movieId
"""

TAG_AVERAGE_RATING_SQL = """
SELECT t.tag AS genres, avg(TRY_CAST(trim(r.rating) AS DOUBLE)) AS avgRating
FROM (SELECT movieId, unnest(string_split(genres, '|')) AS tag FROM movies) t
JOIN ratings r ON r.movieId = t.movieId
GROUP BY t.tag
"""

MOST_RATED_ITEMS_SQL = """
WITH counts AS (SELECT movieId, count(*) AS ratingCnt FROM ratings GROUP BY movieId),
winners AS (SELECT * FROM counts ORDER BY ratingCnt DESC, movieId ASC NULLS LAST LIMIT 10)
SELECT w.movieId, m.title, w.ratingCnt FROM winners w JOIN movies m ON m.movieId = w.movieId
"""
