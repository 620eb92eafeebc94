"""Loading CSV files dropped in the landing area, given as one row per line.

The landing table holds ``file, line_no, line``: the path
(``landing/DATE/SITE/name.csv``), the 1-based line number and the text without
its newline. Parsing stays on the JVM: ``from_csv`` applies the CSV rules
(comma separated, double-quoted fields with doubled quotes inside, missing
fields null, extra fields dropped) with a declared all-text schema, never
inferred, and the typed columns are then checked and cast.

The first line of every file is its header and is skipped whatever it holds;
columns bind by position. Blank lines give nothing. Lines that cannot be loaded
go to a quarantine frame with their position and reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared text schemas of the two file kinds, by position.
MOVIE_FIELDS = ["movieId", "title", "genres"]
RATING_FIELDS = ["userId", "movieId", "rating", "timestamp"]

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


@dataclass
class Loaded:
    """Typed rows and quarantined lines of one load."""

    rows: DataFrame
    quarantine: DataFrame


def file_name(file: str | Column = "file") -> Column:
    """The last piece of a file path."""
    c = F.col(file) if isinstance(file, str) else file
    return F.element_at(F.split(c, "/"), -1)


def drop_date(file: str | Column = "file") -> Column:
    """The drop date of a landing path: the first path piece after ``landing/``."""
    c = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(c, r"(?:^|/)landing/([^/]+)/", 1)


def strict_integer(text: Column) -> Column:
    """Text with surrounding spaces trimmed read as a 64-bit integer, or null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def _data_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose name starts with ``prefix``, header and blank lines removed."""
    body = F.regexp_replace(F.col("line"), "\r$", "")
    return (lines.where(file_name("file").startswith(prefix))
            .where(F.col("line_no") != 1)
            .select("file", "line_no", body.alias("line"))
            .where(F.col("line") != ""))


def _parse(lines: DataFrame, fields: list[str]) -> DataFrame:
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = lines.select("file", "line_no", "line", F.from_csv("line", schema, CSV_OPTIONS).alias("_r"))
    return parsed.select("file", "line_no", "line", *[F.col(f"_r.{f}").alias(f"_{f}") for f in fields])


def _quarantine(parsed: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(reason)) for reason, bad in checks]))
    return (parsed.select("file", "line_no", "line", F.explode(reasons).alias("reason")))


def load_movie_lines(lines: DataFrame) -> Loaded:
    """Catalogue rows from ``movies*`` files: ``file, line_no, movieId, title, genres``.

    A line loads when its first field, trimmed, is an integer. Empty fields are null.
    """
    parsed = _parse(_data_lines(lines, "movies"), MOVIE_FIELDS)
    movie_id = strict_integer(F.col("_movieId"))
    rows = (parsed.where(movie_id.isNotNull())
            .select("file", "line_no", movie_id.alias("movieId"),
                    F.col("_title").alias("title"), F.col("_genres").alias("genres")))
    quarantine = _quarantine(parsed, [
        ("empty_id", F.col("_movieId").isNull() | (F.trim("_movieId") == "")),
        ("bad_id", F.col("_movieId").isNotNull() & (F.trim("_movieId") != "") & movie_id.isNull()),
    ])
    return Loaded(rows, quarantine)


def load_rating_lines(lines: DataFrame) -> Loaded:
    """Rating rows from ``ratings*`` files: ``file, line_no, userId, movieId, rating, timestamp``.

    A line loads when userId, movieId and timestamp, trimmed, are integers; the
    rating stays text exactly as written (empty is null). A file delivered twice
    under one path gives its rows twice.
    """
    parsed = _parse(_data_lines(lines, "ratings"), RATING_FIELDS)
    user, movie, ts = (strict_integer(F.col("_userId")), strict_integer(F.col("_movieId")),
                       strict_integer(F.col("_timestamp")))
    ok = user.isNotNull() & movie.isNotNull() & ts.isNotNull()
    rows = parsed.where(ok).select("file", "line_no", user.alias("userId"), movie.alias("movieId"),
                                   F.col("_rating").alias("rating"), ts.alias("timestamp"))
    quarantine = _quarantine(parsed, [
        ("bad_user", user.isNull()),
        ("bad_movie", movie.isNull()),
        ("bad_time", ts.isNull()),
    ])
    return Loaded(rows, quarantine)
