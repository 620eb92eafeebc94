"""Grouped aggregates over rating facts.

All of them are plain ``groupBy().agg()`` plans: Spark computes partial
aggregates on the map side before the shuffle, so a movie or user that holds a
large share of all rows costs one partial row per input partition, not a hot
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.scores import score_number


def count_by_key(ratings: DataFrame, key: str = "movieId",
                 name: str = "ratingCnt") -> DataFrame:
    """Rows per key; every row counts, null keys form one group."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def rating_stats(ratings: DataFrame, key: str | list[str] = "movieId",
                 rating: str = "rating") -> DataFrame:
    """Per key: row count, readable-score count, score sum and mean, in one pass.

    ``ratingCnt`` counts every row, null and unreadable scores included;
    the mean is over readable scores and null when there are none. A NaN
    score makes the sum and the mean NaN.
    """
    keys = [key] if isinstance(key, str) else list(key)
    scored = ratings.select(*keys, score_number(rating).alias("_score"))
    return (scored.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("ratingCnt"),
                 F.count("_score").alias("scoreCnt"),
                 F.sum("_score").alias("scoreSum"))
            .withColumn("avgRating", mean_of("scoreSum", "scoreCnt")))


def mean_of(total: str | Column, count: str | Column) -> Column:
    """``total / count`` as a double, null when the count is zero."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n > 0, t / n)


def average_by_group(df: DataFrame, group: str | list[str], score: str | Column,
                     name: str = "avgRating") -> DataFrame:
    """Mean of a measure per group of a dimension attribute."""
    groups = [group] if isinstance(group, str) else list(group)
    s = F.col(score) if isinstance(score, str) else score
    return df.groupBy(*groups).agg(F.avg(s).alias(name))


def min_support_filter(stats: DataFrame, min_count: int,
                       count: str = "ratingCnt") -> DataFrame:
    """Keep groups with at least ``min_count`` rows (the threshold is inclusive)."""
    return stats.where(F.col(count) >= F.lit(min_count))
