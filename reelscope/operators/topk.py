"""Top-k selections: global and per group.

A global ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: each
partition keeps its own k best rows and only those reach the final merge, so
no full sort happens. Per-group top-k uses ``row_number`` with a filter on the
rank, which Spark plans with a partial ``WindowGroupLimit`` before the shuffle,
so a very large group sends at most k rows per map partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_average_then_key(avg: str = "avgRating", key: str = "movieId") -> list[Column]:
    """Mean descending (NaN above every number, null last), then key ascending."""
    return [F.col(avg).desc_nulls_last(), F.col(key).asc_nulls_last()]


def by_count_then_key(count: str = "ratingCnt", key: str = "movieId") -> list[Column]:
    """Count descending, then key ascending with null last."""
    return [F.col(count).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: str | list[str], k: int,
                    order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k (no shared ranks)."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
              .where(F.col(rank) <= k)
              .withColumn(rank, F.col(rank).cast("int")))
