"""The rating log as a stream: declared schema, record parsing and deduplication.

Records come from a message log, stored as ``topic, part_no, record_offset,
record_key, value, arrived_at``. A record is identified by (topic, part_no,
record_offset); a redelivery repeats it later with the same value. The value
is a CSV record ``userId,movieId,rating,timestamp`` (event time in epoch
seconds), sometimes dirty: null, junk, a header line, extra fields, bad
scores, spaces or a trailing carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.sources.landing import strict_integer

FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799  # the years 1 to 9999, which timestamps can hold

RECORD_KEY = ["topic", "part_no", "record_offset"]

CLEAN_COLUMNS = ["part_no", "record_offset", "userId", "movieId", "rating", "event_time", "arrived_at"]


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log stored as parquet at ``path`` (a folder, or a single file), schema declared.

    New files in the folder are picked up as they land; ``files_per_trigger``
    bounds the size of each micro-batch.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).load(p.getParent().toString())
    return reader.load(path)


def _fields(value: Column) -> Column:
    return F.split(F.regexp_replace(value, "\r$", ""), ",", -1)


def parse_records(feed: DataFrame) -> DataFrame:
    """Parse each record's value; adds ``userId, movieId, rating, event_time`` and ``_ok``.

    A record parses when its value has at least four comma-separated fields
    (extra ones ignored) and userId, movieId and timestamp, trimmed, are
    integers; the rating is kept as text exactly.
    """
    f = _fields(F.col("value"))
    user, movie, ts = (strict_integer(F.get(f, 0)), strict_integer(F.get(f, 1)), strict_integer(F.get(f, 3)))
    ok = F.col("value").isNotNull() & (F.size(f) >= 4) & user.isNotNull() & movie.isNotNull() & ts.between(FIRST_SECOND, LAST_SECOND)
    return feed.select(
        *RECORD_KEY, "value", "arrived_at",
        F.when(ok, user).alias("userId"), F.when(ok, movie).alias("movieId"),
        F.when(ok, F.get(f, 2)).alias("rating"), F.when(ok, ts).alias("_ts"),
        F.when(ok, F.timestamp_seconds(ts)).alias("event_time"),
        ok.alias("_ok"))


def first_arrivals(parsed: DataFrame) -> DataFrame:
    """One row per record id within a (batch) frame: the copy with the earliest arrival."""
    cols = [c for c in parsed.columns if c not in RECORD_KEY and c != "arrived_at"]
    first = F.min(F.struct("arrived_at", *cols)).alias("_f")
    return (parsed.groupBy(*RECORD_KEY).agg(first)
            .select(*RECORD_KEY, "_f.arrived_at", *[f"_f.{c}" for c in cols]))


def quarantine_reason() -> Column:
    """Why a record did not parse: null value, fewer than four fields, or a field that is not an integer."""
    f = _fields(F.col("value"))
    return (F.when(F.col("value").isNull(), "null_value")
            .when(F.size(f) < 4, "missing_field")
            .otherwise("bad_field"))
