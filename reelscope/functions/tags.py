"""Column functions for packed genre tags.

Genres arrive as one string of tags separated by a pipe. Tags are taken
literally: no trimming, case folding or de-duplication; an empty string gives
one empty tag, a trailing separator an empty last tag, and null gives no tags.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG_SEPARATOR = "|"


def split_tags(genres: str | Column, sep: str = TAG_SEPARATOR) -> Column:
    """Split a packed tag string into an array, keeping empty pieces.

    The separator is escaped: an unescaped pipe is an empty regex alternation
    and would split between every character.
    """
    c = F.col(genres) if isinstance(genres, str) else genres
    return F.split(c, re.escape(sep), -1)


def explode_tags(df: DataFrame, genres: str = "genres", tag: str = "tag",
                 pos: str | None = None, sep: str = TAG_SEPARATOR) -> DataFrame:
    """One row per tag occurrence of each row (not outer: null genres gives none).

    With ``pos`` set, the 1-based position of the tag is kept as well.
    """
    others = [c for c in df.columns if c != genres]
    arr = split_tags(genres, sep)
    if pos is None:
        return df.select(*others, F.explode(arr).alias(tag))
    return (df.select(*others, F.posexplode(arr).alias("_pos", tag))
              .withColumn(pos, (F.col("_pos") + 1).cast("int"))
              .select(*others, pos, tag))


def distinct_tags(genres: str | Column, sep: str = TAG_SEPARATOR) -> Column:
    """The distinct tags of a packed tag string, in first-seen order."""
    return F.array_distinct(split_tags(genres, sep))
