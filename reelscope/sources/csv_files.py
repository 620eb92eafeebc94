"""Reading headed CSV files with a declared schema.

Columns bind by position: the header line is skipped and its names ignored,
short rows are padded with nulls and extra fields dropped. Quotes follow CSV
rules, with a doubled quote standing for one (``escape='"'``), so titles with
commas and quotes read back whole. Every column is declared as text; the
reports read scores and keys from text themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIE_CSV_FIELDS = ["movieId", "title", "genres"]
RATING_CSV_FIELDS = ["userId", "movieId", "rating", "timestamp"]


def text_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def csv_scan(spark: SparkSession, path: str, fields: list[str], header: bool = True, **options) -> DataFrame:
    """Read CSV at ``path`` (a file, folder or glob) with ``fields`` as text columns, never inferred.

    ``options`` go to Spark's reader, such as ``multiLine`` for quoted line breaks.
    """
    return spark.read.csv(path, schema=text_schema(fields), header=header, quote='"', escape='"',
                          enforceSchema=True, **{"mode": "PERMISSIVE", **options})


def typed_movies(raw: DataFrame) -> DataFrame:
    """Catalogue rows with a numeric key (rows whose key is not an integer are dropped)."""
    from pyspark.sql import functions as F

    from reelscope.sources.landing import strict_integer
    return raw.select(strict_integer(F.col("movieId")).alias("movieId"), "title", "genres") \
              .where(F.col("movieId").isNotNull())


def typed_ratings(raw: DataFrame) -> DataFrame:
    """Rating rows with numeric keys and time; the score stays text."""
    from pyspark.sql import functions as F

    from reelscope.sources.landing import strict_integer
    return raw.select(strict_integer(F.col("userId")).alias("userId"),
                      strict_integer(F.col("movieId")).alias("movieId"), "rating",
                      strict_integer(F.col("timestamp")).alias("timestamp")) \
              .where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull())
