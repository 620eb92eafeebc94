"""How raters stay and how the reception of movies changes, month by month.

Scale: ratings shrink to one row per rater or movie and month before any window, and a
window's partition holds at most one row per calendar month, however active its key is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.scores import epoch_date, is_valid_time, valid_score
from reelscope.session import cut_lineage


def _month_number(ts: str) -> Column:
    """Calendar months since year 0, so that months can be subtracted."""
    return F.year(epoch_date(ts)) * 12 + F.month(epoch_date(ts)) - 1


def _month_text(number: str) -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Per month in which raters started, how many of them rate ``month_no`` months later, and their share."""
    active = ratings.where(is_valid_time("timestamp")).select("userId", _month_number("timestamp").alias("_m")).distinct()
    started = active.withColumn("_c", F.min("_m").over(Window.partitionBy("userId")))
    users = started.groupBy("_c", (F.col("_m") - F.col("_c")).alias("month_no")).agg(F.count(F.lit(1)).alias("users"))
    # Nobody of a cohort is missing from its first month, so its largest count is the whole cohort.
    return users.select(_month_text("_c").alias("cohort"), "month_no", "users",
                        (F.col("users") / F.max("users").over(Window.partitionBy("_c"))).alias("share"))


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and month with ratings: count and mean valid score of the twelve months up to it, and the mean of the twelve before."""
    score = valid_score("rating")
    monthly = (ratings.where(F.col("movieId").isNotNull() & is_valid_time("timestamp"))
               .groupBy("movieId", _month_number("timestamp").alias("_m"))
               .agg(F.count(F.lit(1)).alias("_rows"), F.count(score).alias("_n"), F.sum(score).alias("_sum")))
    months = Window.partitionBy("movieId").orderBy("_m")
    window, before = months.rangeBetween(-11, 0), months.rangeBetween(-23, -12)
    return monthly.select("movieId", _month_text("_m").alias("month"), F.sum("_rows").over(window).alias("ratingCnt"),
                          F.try_divide(F.sum("_sum").over(window), F.sum("_n").over(window)).alias("avgScore"),
                          F.try_divide(F.sum("_sum").over(before), F.sum("_n").over(before)).alias("priorAvgScore"))


def _strongest_split(months: list[tuple[int, int]], min_strength: float):
    """For batches of movies with their monthly counts: the split of ``months`` (number, all ratings) with the greatest strength."""
    number = np.array([m for m, _ in months])
    upto = np.cumsum([n for _, n in months])
    before, after = upto[:-1].astype(float), (upto[-1] - upto[:-1]).astype(float)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for movies in batches:
            counts = np.zeros((len(movies), len(number)))
            row = np.repeat(np.arange(len(movies)), movies["months"].map(len))
            counts[row, np.searchsorted(number, np.concatenate(movies["months"].to_list()))] = np.concatenate(movies["counts"].to_list())
            a = np.cumsum(counts, axis=1)
            a, b = a[:, :-1], a[:, -1:] - a[:, :-1]
            share = (a + b) / (before + after)
            with np.errstate(divide="ignore", invalid="ignore"):
                terms = [np.where(x > 0, x * np.log(x / (share * total)), 0.0) for x, total in ((a, before), (b, after))]
            strength = 2 * (terms[0] + terms[1])
            best = strength.argmax(axis=1)  # the first of equals
            at = np.arange(len(movies)), best
            yield pd.DataFrame({"movieId": movies["movieId"], "_m": number[best + 1], "strength": strength[at], "share_before": a[at] / before[best],
                                "share_after": b[at] / after[best], "changed": strength[at] >= min_strength})

    return run


def rating_bursts(ratings: DataFrame, min_strength: float = 25.0) -> DataFrame:
    """Per movie the month from which on its share of all ratings changed most, with the share before and after.

    Every month but the first splits the ratings in two. A split's strength is the likelihood ratio of two shares
    against one throughout, so that a steady share is no change however the volume grows; ``changed`` is true
    from ``min_strength`` on. Ratings of a single month have no split and give no rows. There are 384 valid
    months at most: the list of them, and each movie's counts, are small.
    """
    monthly = cut_lineage(ratings.where(F.col("movieId").isNotNull() & is_valid_time("timestamp"))
                          .groupBy("movieId", _month_number("timestamp").alias("_m")).agg(F.count(F.lit(1)).alias("_n")))
    months = [tuple(r) for r in monthly.groupBy("_m").agg(F.sum("_n")).orderBy("_m").collect()]
    own = F.sort_array(F.collect_list(F.struct("_m", "_n")))
    schema = "movieId bigint, _m int, strength double, share_before double, share_after double, changed boolean"
    if len(months) < 2:
        found = monthly.sparkSession.createDataFrame([], schema)
    else:
        found = (monthly.groupBy("movieId").agg(own.alias("_own"))
                 .select("movieId", F.col("_own._m").alias("months"), F.col("_own._n").alias("counts"))
                 .mapInPandas(_strongest_split(months, min_strength), schema))
    return found.select("movieId", _month_text("_m").alias("month"), "strength", "share_before", "share_after", "changed")


# Reference answers in DuckDB SQL over the table ``ratings``.
RATER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT userId, date_trunc('month', make_timestamp("timestamp" * 1000000)) AS m FROM ratings
           WHERE "timestamp" >= 788918400 AND "timestamp" < 1798761600),
c AS (SELECT userId, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*) AS n FROM c GROUP BY 1)
SELECT strftime(c.c, '%Y-%m') AS cohort, CAST(date_diff('month', c.c, a.m) AS INTEGER) AS month_no,
       count(*) AS users, count(*) / any_value(s.n) AS share
FROM a JOIN c USING (userId) JOIN s ON s.c = c.c GROUP BY 1, 2
"""

MOVIE_RATING_TREND_SQL = """
WITH r AS (SELECT movieId, date_trunc('month', make_timestamp("timestamp" * 1000000)) AS m,
                  CASE WHEN TRY_CAST(trim(rating) AS DOUBLE) IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)
                       THEN TRY_CAST(trim(rating) AS DOUBLE) END AS s
           FROM ratings WHERE movieId IS NOT NULL AND "timestamp" >= 788918400 AND "timestamp" < 1798761600),
k AS (SELECT DISTINCT movieId, m FROM r)
SELECT k.movieId, strftime(k.m, '%Y-%m') AS month,
       count(*) FILTER (WHERE date_diff('month', r.m, k.m) < 12) AS ratingCnt,
       avg(s) FILTER (WHERE date_diff('month', r.m, k.m) < 12) AS avgScore,
       avg(s) FILTER (WHERE date_diff('month', r.m, k.m) >= 12) AS priorAvgScore
FROM k JOIN r ON r.movieId = k.movieId AND date_diff('month', r.m, k.m) BETWEEN 0 AND 23
GROUP BY k.movieId, k.m
"""

RATING_BURSTS_SQL = """
WITH r AS (SELECT movieId, date_trunc('month', make_timestamp("timestamp" * 1000000)) AS m FROM ratings
           WHERE movieId IS NOT NULL AND "timestamp" >= 788918400 AND "timestamp" < 1798761600),
g AS (SELECT m, CAST(count(*) AS DOUBLE) AS n FROM r GROUP BY 1),
s AS (SELECT m, coalesce(sum(n) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pa,
             sum(n) OVER () AS total FROM g),
c AS (SELECT k.movieId, s.m, s.pa, s.total - s.pa AS pb,
             CAST((SELECT count(*) FROM r WHERE r.movieId = k.movieId AND r.m < s.m) AS DOUBLE) AS a, k.n
      FROM (SELECT movieId, CAST(count(*) AS DOUBLE) AS n FROM r GROUP BY 1) k CROSS JOIN s WHERE s.pa > 0),
t AS (SELECT movieId, m, a / pa AS share_before, (n - a) / pb AS share_after,
             2 * (CASE WHEN a > 0 THEN a * ln(a / (n * pa / (pa + pb))) ELSE 0 END
                + CASE WHEN n > a THEN (n - a) * ln((n - a) / (n * pb / (pa + pb))) ELSE 0 END) AS strength FROM c),
o AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY strength DESC, m) AS place FROM t)
SELECT movieId, strftime(m, '%Y-%m') AS month, strength, share_before, share_after, strength >= 25 AS changed FROM o WHERE place = 1
"""
