"""Catalogue transforms: title parsing, the movie-tag bridge and tag statistics.

Scale: the catalogue grows with the data, so nothing here broadcasts it. Tag
pairs are counted with blocked matrix products, never by listing the pairs of
each movie's tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.tags import distinct_tags, explode_tags
from reelscope.operators.cooccurrence import cooccurrence
from reelscope.sinks.keyed import assign_ids

# A title ends with its release year or year range in brackets: "(1995)" or "(1990-1994)".
TITLE_YEAR_PATTERN = r"(?s)^(.*?)\s*\(([0-9]{4})(?:-([0-9]{4}))?\)$"


def trim_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def title_year_parse(movies: DataFrame) -> DataFrame:
    """Split each title into ``name`` and release ``year``/``year_end``.

    A title (trimmed) ending in ``(YYYY)`` or ``(YYYY-YYYY)`` gives those years,
    ``year_end`` equal to ``year`` for a single year; otherwise the years are
    null and the name is the trimmed title. Other brackets stay in the name.
    """
    t = trim_space(F.col("title"))
    has_year = t.rlike(TITLE_YEAR_PATTERN)
    year = F.regexp_extract(t, TITLE_YEAR_PATTERN, 2).cast("int")
    year_end = F.regexp_extract(t, TITLE_YEAR_PATTERN, 3)
    return movies.select(
        "movieId",
        F.when(has_year, trim_space(F.regexp_extract(t, TITLE_YEAR_PATTERN, 1))).otherwise(t).alias("name"),
        F.when(has_year, year).alias("year"),
        F.when(has_year, F.when(year_end == "", year).otherwise(year_end.cast("int"))).alias("year_end"))


def release_year(title: str | Column = "title") -> Column:
    """The first release year at the end of a title, or null."""
    t = trim_space(F.col(title) if isinstance(title, str) else title)
    return F.when(t.rlike(TITLE_YEAR_PATTERN),
                  F.regexp_extract(t, TITLE_YEAR_PATTERN, 2).cast("int"))


def movie_genre_bridge(movies: DataFrame) -> DataFrame:
    """One row per movie and tag occurrence: ``movieId, pos, tag`` (pos is 1-based)."""
    return explode_tags(movies.select("movieId", "genres"), "genres", "tag", pos="pos")


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Movies carrying each unordered pair of different tags, ``tag_a < tag_b``.

    Tag co-occurrence over movies, by the blocked matrix products of
    :func:`reelscope.operators.cooccurrence.cooccurrence`. Tags are numbered in
    code-point order first, so the pair order of the numbers is that of the tags.
    """
    tags = movies.select("movieId", F.explode(distinct_tags("genres")).alias("tag"))
    ids = assign_ids(tags.select("tag").distinct(), "tag", 0, "tag_id")
    entries = tags.join(ids, "tag").select(F.col("movieId").alias("row"), F.col("tag_id").alias("item"),
                                           F.lit(1.0).alias("value"))
    pairs = cooccurrence(entries, 1)
    return (pairs.join(ids.select(F.col("tag_id").alias("item_a"), F.col("tag").alias("tag_a")), "item_a")
            .join(ids.select(F.col("tag_id").alias("item_b"), F.col("tag").alias("tag_b")), "item_b")
            .select("tag_a", "tag_b", F.col("co").alias("movies")))


def genre_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per tag in the catalogue: distinct movies carrying it and rating rows reaching it."""
    tags = explode_tags(movies.select("movieId", "genres"), "genres", "tag")
    per_movie = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("_rows"))
    joined = tags.join(per_movie, "movieId", "left")
    return joined.groupBy(F.col("tag").alias("genres")).agg(
        F.countDistinct("movieId").alias("movieCnt"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("ratingCnt"))


# Reference answers in DuckDB SQL over the tables ``movies`` and ``ratings``.
TITLE_YEAR_PARSE_SQL = r"""
WITH t AS (SELECT movieId, regexp_replace(title, '^\s+|\s+$', '', 'g') AS t FROM movies),
p AS (SELECT movieId, t, regexp_matches(t, '^(.*?)\s*\(([0-9]{4})(-([0-9]{4}))?\)$', 's') AS m FROM t)
SELECT movieId,
       CASE WHEN m THEN regexp_replace(regexp_extract(t, '^(.*?)\s*\(([0-9]{4})(-([0-9]{4}))?\)$', 1, 's'), '^\s+|\s+$', '', 'g') ELSE t END AS name,
       CASE WHEN m THEN CAST(regexp_extract(t, '\(([0-9]{4})(-([0-9]{4}))?\)$', 1) AS INTEGER) END AS year,
       CASE WHEN m THEN CAST(coalesce(nullif(regexp_extract(t, '\(([0-9]{4})(-([0-9]{4}))?\)$', 3), ''),
                                      regexp_extract(t, '\(([0-9]{4})(-([0-9]{4}))?\)$', 1)) AS INTEGER) END AS year_end
FROM p
"""

MOVIE_GENRE_BRIDGE_SQL = """
SELECT movieId, CAST(generate_subscripts(string_split(genres, '|'), 1) AS INTEGER) AS pos,
       unnest(string_split(genres, '|')) AS tag
FROM movies WHERE genres IS NOT NULL
"""

GENRE_PAIR_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS tag FROM movies)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS movies
FROM t a JOIN t b ON a.movieId = b.movieId AND a.tag < b.tag
GROUP BY 1, 2
"""

GENRE_RATING_COUNTS_SQL = """
WITH t AS (SELECT movieId, unnest(string_split(genres, '|')) AS tag FROM movies),
r AS (SELECT movieId, count(*) AS n FROM ratings GROUP BY movieId)
SELECT t.tag AS genres, count(DISTINCT t.movieId) AS movieCnt,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS ratingCnt
FROM t LEFT JOIN r ON r.movieId = t.movieId GROUP BY t.tag
"""
