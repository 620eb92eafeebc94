"""Tables brought together from stored history, file drops and the live log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.scores import epoch_date, epoch_timestamp, is_valid_time, valid_score
from reelscope.operators.aggregates import count_by_key
from reelscope.plans.catalogue import title_year_parse
from reelscope.sources.landing import drop_date

# Sources of ratings, the preferred one first.
SOURCES = ["history", "file", "stream"]


def all_ratings(history: DataFrame, files: DataFrame, stream: DataFrame) -> DataFrame:
    """``source, userId, movieId, rating, timestamp`` of every source, with the time in epoch seconds."""
    columns = ["userId", "movieId", "rating", "timestamp"]
    stream = stream.withColumn("timestamp", F.unix_seconds("event_time"))
    frames = [df.select(F.lit(name).alias("source"), *columns) for name, df in zip(SOURCES, (history, files, stream))]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def rejected_ratings(rows: DataFrame) -> DataFrame:
    """One row for each rating that isn't clean and each reason."""
    reasons = F.array_compact(F.array(
        F.when(F.col("movieId").isNull(), "null_movie"), F.when(valid_score("rating").isNull(), "bad_score"),
        F.when(~is_valid_time("timestamp"), "bad_time")))
    return rows.select("*", F.explode(reasons).alias("reason"))


def current_ratings(rows: DataFrame) -> DataFrame:
    """The current clean rating of each user and movie, and how many clean ones there are.

    The latest wins, then the higher score, then the preferred source. All three are packed into one number, whose
    maximum Spark keeps in a hash table; for a struct with text it would sort all ratings, before and after the shuffle.
    """
    clean = rows.where(F.col("movieId").isNotNull() & valid_score("rating").isNotNull() & is_valid_time("timestamp"))
    sources = F.array(*map(F.lit, reversed(SOURCES)))
    # From the lowest bit: 2 for the source, 4 for the score in halves (1 to 10), and the seconds.
    packed = (F.col("timestamp") * 64 + (valid_score("rating") * 2).cast("long") * 4 + F.array_position(sources, F.col("source")))
    best = (clean.select("userId", "movieId", packed.alias("_w")).repartition("userId", "movieId")
            .groupBy("userId", "movieId").agg(F.max("_w").alias("_w"), F.count(F.lit(1)).alias("versions")))
    return best.select("userId", "movieId", (F.shiftright("_w", 2).bitwiseAND(F.lit(15)) / 2).alias("score"),
                       epoch_timestamp(F.shiftright("_w", 6)).alias("rated_at"),
                       F.element_at(sources, F.col("_w").bitwiseAND(F.lit(3)).cast("int")).alias("source"), "versions")


def catalogue_history(movies: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Every version of each movie's title and genres, with the drop dates from and up to which it holds.

    The catalogue row comes first and has no date. Of several drops on one date the last counts, and a
    version equal to the one before it is left out. The current version has no ``valid_to``.
    """
    text = ["title", "genres"]
    first = movies.select("movieId", F.lit(None).cast("string").alias("valid_from"),
                          F.struct(F.lit("").alias("file"), F.lit(0).cast("long").alias("line_no"), *text).alias("v"))
    drops = export_rows.select("movieId", drop_date("file").alias("valid_from"), F.struct("file", "line_no", *text).alias("v"))
    dated = (first.unionByName(drops).groupBy("movieId", "valid_from").agg(F.max("v").alias("v"))
             .select("movieId", "valid_from", "v.title", "v.genres"))
    in_order = Window.partitionBy("movieId").orderBy(F.col("valid_from").asc_nulls_first())  # one row per drop date at most
    before = F.lag(F.struct(*text)).over(in_order)
    changed = dated.withColumn("_before", before).where(F.col("_before").isNull() | ~F.struct(*text).eqNullSafe(F.col("_before")))
    return changed.select("movieId", F.row_number().over(in_order).alias("version"), *text, "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"))


def rating_as_catalogued(ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Each rating with the version, title and genres that its movie had on the day (UTC) of the rating.

    ``history`` is that of :func:`catalogue_history`, where at most one version holds on a day; a rating from before its
    movie's first version, or of a movie in no catalogue, keeps nulls. The join is by movie with the days as a
    condition, so that Spark can split the ratings of a popular movie over several tasks.
    """
    day = epoch_date(F.unix_seconds("rated_at")).cast("string")
    holds = (F.coalesce(F.col("h.valid_from") <= F.col("r._day"), F.lit(True))
             & F.coalesce(F.col("h.valid_to") > F.col("r._day"), F.lit(True)))
    return (ratings.withColumn("_day", day).alias("r").join(history.alias("h"), (F.col("r.movieId") == F.col("h.movieId")) & holds, "left")
            .select("r.userId", "r.movieId", "r.score", "r.rated_at", "h.version", "h.title", "h.genres"))


def duplicate_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies that share name and years with another, their ratings, and the most rated of the group as the one to keep."""
    same = ["_name", "year", "year_end"]
    named = (title_year_parse(movies).where("year is not null and name != ''")
             .select("movieId", F.regexp_replace(F.lower("name"), r"\s+", " ").alias("_name"), "year", "year_end"))
    counted = (named.join(count_by_key(ratings.where("movieId is not null"), "movieId", "ratingCnt"), "movieId", "left")
               .withColumn("ratingCnt", F.coalesce("ratingCnt", F.lit(0))))
    groups = (counted.groupBy(*same).agg(F.max(F.struct("ratingCnt", (-F.col("movieId")).alias("_id"))).alias("_w"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").select(*same, (-F.col("_w._id")).alias("keep_id")))
    return counted.join(groups, same).select("movieId", "keep_id", "ratingCnt")


# Reference answer in DuckDB SQL over the tables ``movies`` and ``ratings``.
DUPLICATE_MOVIES_SQL = r"""
WITH t AS (SELECT movieId, regexp_replace(title, '^\s+|\s+$', '', 'g') AS t FROM movies),
p AS (SELECT movieId, regexp_extract(t, '\(([0-9]{4}(-[0-9]{4})?)\)$', 1) AS y,
             lower(regexp_replace(regexp_replace(t, '\s*\([0-9]{4}(-[0-9]{4})?\)$', ''), '\s+', ' ', 'g')) AS name FROM t),
k AS (SELECT movieId, name, CASE WHEN length(y) = 4 THEN y || '-' || y ELSE y END AS years FROM p WHERE y <> '' AND name <> ''),
c AS (SELECT k.*, (SELECT count(*) FROM ratings r WHERE r.movieId = k.movieId) AS ratingCnt FROM k),
g AS (SELECT *, first_value(movieId) OVER (PARTITION BY name, years ORDER BY ratingCnt DESC, movieId) AS keep_id,
             count(*) OVER (PARTITION BY name, years) AS n FROM c)
SELECT movieId, keep_id, ratingCnt FROM g WHERE n > 1
"""
