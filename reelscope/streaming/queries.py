"""Streaming jobs over the rating log, each runnable as ``job(spark, tables_dir)``.

Each job streams the ``rating_feed`` table of the folder (every file that is
there now, then stops: ``availableNow``), keeps its tables and its stream
checkpoint under ``out_dir`` and returns its result table. Running it again
with the same ``out_dir`` resumes from the checkpoint and processes only new
log files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.scores import score_number
from reelscope.functions.tags import explode_tags
from reelscope.plans import reports
from reelscope.session import work_path
from reelscope.sinks.versioned import TableSet
from reelscope.sources.tables import read_table, table_path
from reelscope.streaming.feed import RECORD_KEY, parse_records, read_feed_stream
from reelscope.streaming.jobs import ingest, lateness_seconds, maintain, run_until_caught_up


def _setup(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None,
           files_per_trigger: int | None, feed_path: str | None = None):
    root = (out_dir or work_path(spark, name)).rstrip("/")
    stream = read_feed_stream(spark, feed_path or table_path(tables_dir, "rating_feed"), files_per_trigger)
    tables = TableSet(spark, f"{root}/tables")
    return stream, tables, f"{root}/checkpoint"


def stream_rating_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         files_per_trigger: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Clean, deduplicated rating records appended from the log; bad records quarantined."""
    stream, tables, checkpoint = _setup(spark, tables_dir, "stream_rating_ingest", out_dir, files_per_trigger,
                                        feed_path)
    return ingest(stream, tables, checkpoint)


def stream_late_arrivals(spark: SparkSession, tables_dir: str, limit: int = 3600, out_dir: str | None = None,
                         files_per_trigger: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Records that arrived more than ``limit`` seconds after their event time."""
    stream, tables, checkpoint = _setup(spark, tables_dir, "stream_late_arrivals", out_dir, files_per_trigger,
                                        feed_path)
    clean = ingest(stream, tables, checkpoint)
    return (clean.select("part_no", "record_offset", "movieId", "event_time", "arrived_at", lateness_seconds().alias("lateness"))
            .where(F.col("lateness") > limit))


def stream_movie_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        files_per_trigger: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Running count of distinct records per movie."""
    stream, tables, checkpoint = _setup(spark, tables_dir, "stream_movie_counts", out_dir, files_per_trigger,
                                        feed_path)
    return _current(maintain(stream, tables, "counts", ["movieId"], checkpoint, _movie_counts), spark,
                    "movieId bigint, ratingCnt bigint")


def _current(totals: DataFrame | None, spark: SparkSession, schema: str) -> DataFrame:
    """The totals, or an empty table if the log has been empty so far."""
    return spark.createDataFrame([], schema) if totals is None else totals


def _movie_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratingCnt"))


def _movie_stats(records: DataFrame) -> DataFrame:
    score = score_number("rating")
    return records.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratingCnt"), F.count(score).alias("scoreCnt"), F.sum(score).alias("scoreSum"))


def stream_tag_average(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       files_per_trigger: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Running mean score per genre tag: the stream joined with the catalogue's tags."""
    stream, tables, checkpoint = _setup(spark, tables_dir, "stream_tag_average", out_dir, files_per_trigger,
                                        feed_path)
    tags = explode_tags(read_table(spark, tables_dir, "movies").select("movieId", "genres"), "genres", "genres")

    def tag_totals(records: DataFrame) -> DataFrame:
        return _movie_stats(records).join(tags, "movieId").groupBy("genres").agg(
            F.sum("ratingCnt").alias("pairs"), F.sum("scoreCnt").alias("scoreCnt"), F.sum("scoreSum").alias("scoreSum"))

    table = _current(maintain(stream, tables, "tags", ["genres"], checkpoint, tag_totals), spark,
                     "genres string, pairs bigint, scoreCnt bigint, scoreSum double")
    return table.select("genres", "pairs", F.when(F.col("scoreCnt") > 0, F.col("scoreSum") / F.col("scoreCnt")).alias("avgRating"))


def stream_best_rated(spark: SparkSession, tables_dir: str, min_count: int = reports.DEFAULT_MIN_COUNT,
                      k: int = reports.DEFAULT_K, out_dir: str | None = None,
                      files_per_trigger: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Best-rated movies over the stream, recomputed from running per-movie stats after each batch."""
    stream, tables, checkpoint = _setup(spark, tables_dir, "stream_best_rated", out_dir, files_per_trigger,
                                        feed_path)
    movies = read_table(spark, tables_dir, "movies")

    def best(stats):
        stats = stats.withColumn("avgRating", F.when(F.col("scoreCnt") > 0, F.col("scoreSum") / F.col("scoreCnt")))
        return {"best_rated": reports.best_rated_items(movies, stats=stats, min_count=min_count, k=k)}

    maintain(stream, tables, "stats", ["movieId"], checkpoint, _movie_stats, derive=best)
    out = tables.read("best_rated")
    return out.select("movieId", "title", "avgRating") if out is not None else \
        spark.createDataFrame([], "movieId bigint, title string, avgRating double")


def stream_hourly_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         files_per_trigger: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Records per movie and event-time hour; late records still count in their own hour."""
    stream, tables, checkpoint = _setup(spark, tables_dir, "stream_hourly_counts", out_dir, files_per_trigger,
                                        feed_path)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600).alias("hour")
    counts = maintain(stream, tables, "hourly", ["movieId", "hour"], checkpoint,
                      lambda records: records.groupBy("movieId", hour).agg(F.count(F.lit(1)).alias("rows")))
    return _current(counts, spark, "movieId bigint, hour timestamp, rows bigint")


def stream_windowed_counts(spark: SparkSession, tables_dir: str, window: str = "1 hour",
                           allowance: str = "2 hours", out_dir: str | None = None,
                           files_per_trigger: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Records per movie and event-time window; records later than the allowance are dropped.

    A record counts if its earliest copy arrives by the end of its window plus ``allowance``,
    so the same records are late however the log is cut into batches.
    """
    stream, tables, checkpoint = _setup(spark, tables_dir, "stream_windowed_counts", out_dir, files_per_trigger,
                                        feed_path)
    keys = ["movieId", "window_start", "window_end"]

    def window_counts(records: DataFrame) -> DataFrame:
        return (records.groupBy("movieId", F.window("event_time", window).alias("w")).agg(F.count(F.lit(1)).alias("rows"))
                .select("movieId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows"))

    counts = maintain(stream, tables, "windows", keys, checkpoint, window_counts,
                      counts=lambda arrival: arrival <= F.window("event_time", window)["end"] + F.expr(f"INTERVAL {allowance}"))
    return _current(counts, spark, "movieId bigint, window_start timestamp, window_end timestamp, rows bigint")


def stream_user_sessions(spark: SparkSession, tables_dir: str, gap: str = "30 minutes",
                         allowance: str = "2 hours", out_dir: str | None = None,
                         files_per_trigger: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Session windows of each user's activity, emitted once the watermark closes them.

    Copies of a record share its event time, so record keys older than the watermark can be forgotten.
    """
    stream, tables, checkpoint = _setup(spark, tables_dir, "stream_user_sessions", out_dir, files_per_trigger,
                                        feed_path)
    records = (parse_records(stream).where("_ok").withWatermark("event_time", allowance)
               .dropDuplicatesWithinWatermark(RECORD_KEY))
    sessions = (records.groupBy("userId", F.session_window("event_time", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("rows"), F.size(F.collect_set("movieId")).cast("long").alias("movies"))
                .select("userId", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                        "rows", "movies"))

    def append(batch, batch_id):
        if tables.meta().get("batch_id", -1) >= batch_id:
            return
        tables.commit(append={"sessions": batch}, meta={"batch_id": batch_id})

    run_until_caught_up(sessions, append, checkpoint, "append")
    out = tables.read("sessions")
    return out if out is not None else spark.createDataFrame(
        [], "userId bigint, session_start timestamp, session_end timestamp, rows bigint, movies bigint")


# Reference answers in DuckDB SQL over the tables ``rating_feed`` and ``movies``:
# the log read whole, records parsed and each record id kept at its earliest arrival.
_FEED_RECORDS = r"""
feed_parsed AS (
  SELECT topic, part_no, record_offset, arrived_at, value,
         string_split(regexp_replace(value, '\r$', ''), ',') AS f
  FROM rating_feed),
feed_first AS (
  SELECT *, row_number() OVER (PARTITION BY topic, part_no, record_offset ORDER BY arrived_at) AS rn
  FROM feed_parsed),
records AS (
  SELECT part_no, record_offset, CAST(trim(f[1]) AS BIGINT) AS userId, CAST(trim(f[2]) AS BIGINT) AS movieId,
         f[3] AS rating, CAST(trim(f[4]) AS BIGINT) AS ts, to_timestamp(CAST(trim(f[4]) AS BIGINT)) AS event_time,
         arrived_at
  FROM feed_first
  WHERE rn = 1 AND value IS NOT NULL AND len(f) >= 4
    AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+')
    AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+'))"""

STREAM_RATING_INGEST_SQL = f"""
WITH {_FEED_RECORDS}
SELECT part_no, record_offset, userId, movieId, rating, event_time, arrived_at FROM records
"""

STREAM_MOVIE_COUNTS_SQL = f"""
WITH {_FEED_RECORDS}
SELECT movieId, count(*) AS ratingCnt FROM records GROUP BY movieId
"""

STREAM_HOURLY_COUNTS_SQL = f"""
WITH {_FEED_RECORDS}
SELECT movieId, to_timestamp(floor(ts / 3600) * 3600) AS hour, count(*) AS rows FROM records GROUP BY 1, 2
"""

STREAM_LATE_ARRIVALS_SQL = f"""
WITH {_FEED_RECORDS}
SELECT part_no, record_offset, movieId, event_time, arrived_at,
       CAST(floor(epoch_us(arrived_at) / 1000000 - ts) AS BIGINT) AS lateness
FROM records WHERE floor(epoch_us(arrived_at) / 1000000 - ts) > 3600
"""

STREAM_TAG_AVERAGE_SQL = f"""
WITH {_FEED_RECORDS},
tags AS (SELECT movieId, unnest(string_split(genres, '|')) AS genres FROM movies)
SELECT t.genres, count(*) AS pairs, avg(TRY_CAST(trim(r.rating) AS DOUBLE)) AS avgRating
FROM records r JOIN tags t ON t.movieId = r.movieId GROUP BY t.genres
"""

STREAM_BEST_RATED_SQL = f"""
WITH {_FEED_RECORDS},
stats AS (SELECT movieId, avg(TRY_CAST(trim(rating) AS DOUBLE)) AS avgRating FROM records
          GROUP BY movieId HAVING count(*) >= 5000),
winners AS (SELECT * FROM stats ORDER BY avgRating DESC NULLS LAST, movieId ASC NULLS LAST LIMIT 10)
SELECT w.movieId, m.title, w.avgRating FROM winners w JOIN movies m ON m.movieId = w.movieId
"""
