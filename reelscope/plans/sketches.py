"""Approximate answers in bounded memory, and a stratified sample.

* Distinct counts use HLL sketches (``hll_sketch_agg``, Apache DataSketches):
  at most 2^lg_k registers per group, merged across partitions; small groups
  stay in the sketch's exact list mode, so they are counted without error.
* Quantiles use Spark's mergeable percentile sketch (``percentile_approx``),
  whose rank error is at most n / accuracy.
* Heavy hitters use Misra-Gries summaries: each partition keeps at most k
  counters (vectorised over Arrow batches), summaries are merged by summing,
  and every count is underestimated by at most N / (k + 1).
* The stratified sample keeps, per movie, exactly round(f * n) rows chosen by
  a seeded random order; large strata are split into sub-strata of bounded size
  whose quotas are cut from the running total, so no task orders a hot movie.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.scores import epoch_month, is_valid_time, valid_score
from reelscope.operators.expand import expand_copies
from reelscope.session import cut_lineage

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def distinct_estimate(c: str, lg_k: int = 14):
    """Estimated distinct count of a column within each group (relative error about 1.04 / 2^(lg_k/2))."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))).cast("long")


def approx_distinct_raters(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct raters per non-null movie."""
    return (ratings.where(F.col("movieId").isNotNull()).groupBy("movieId")
            .agg(distinct_estimate("userId", lg_k).alias("raters")))


def approx_monthly_distinct_users(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct raters per UTC month of valid times."""
    return (ratings.where(is_valid_time("timestamp"))
            .groupBy(epoch_month("timestamp").alias("month"))
            .agg(distinct_estimate("userId", lg_k).alias("users")))


def approx_median_rating(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median valid score per movie, with the exact valid-score count ``n``."""
    s = valid_score("rating")
    return (ratings.where(F.col("movieId").isNotNull()).select("movieId", s.alias("score"))
            .where(F.col("score").isNotNull())
            .groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("score", 0.5, accuracy).alias("median")))


def approx_score_quantiles(ratings: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate deciles q = 0.1 .. 0.9 of all valid scores."""
    qs = [round(i / 10, 1) for i in range(1, 10)]
    scores = ratings.select(valid_score("rating").alias("score")).where(F.col("score").isNotNull())
    values = scores.agg(F.percentile_approx("score", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        ((F.col("i") + 1) / 10).cast("double").alias("q"), "value")


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with at most ``k`` counters, plus the partition's row count.

    The row count comes as one row with a null movieId.
    """

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            ids = pdf["movieId"].dropna().astype("int64")
            if ids.empty:
                continue
            counters = counters.add(ids.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        summary = pd.DataFrame({"movieId": pd.array(counters.index.astype("int64"), dtype="Int64"),
                                "est": counters.values.astype("int64")})
        total = pd.DataFrame({"movieId": pd.array([None], dtype="Int64"), "est": [rows]})
        yield pd.concat([summary, total], ignore_index=True)

    return summarize


def approx_heavy_hitter_movies(ratings: DataFrame, phi: float = 0.01, epsilon: float = 0.0005) -> DataFrame:
    """Movies holding at least a ``phi`` share of all rating rows, with estimated counts.

    Each estimate is low by at most ``epsilon * N``; every movie at or above
    ``phi * N`` is reported, and none below ``(phi - epsilon) * N``.
    """
    k = math.ceil(1 / epsilon)
    summaries = ratings.select("movieId").mapInPandas(_misra_gries(k), "movieId long, est long")
    # At most k + 1 rows per partition; one pass over the ratings gives the summaries and N.
    merged = cut_lineage(summaries.groupBy("movieId").agg(F.sum("est").alias("est")))
    total = merged.where(F.col("movieId").isNull()).first()
    n = total["est"] if total is not None else 0
    return (merged.where(F.col("movieId").isNotNull() & (F.col("est") >= F.lit((phi - epsilon) * n)))
            .select("movieId", "est"))


def stratified_rating_sample(ratings: DataFrame, fraction: float = 0.1, seed: int = 42,
                             stratum_rows: int = 100000) -> DataFrame:
    """A sample keeping round(fraction * n) rows of every movie's n rows (null movieId is one stratum).

    Identical rows are counted first and drawn by number, so that no task gathers the copies of a row. The others are
    ordered by a seeded hash of their columns. Strata larger than ``stratum_rows`` are
    split into sub-strata; each sub-stratum's quota is the difference of the
    rounded running totals, so quotas add up to exactly round(fraction * n).
    The same seed and input give the same rows, however the files are split.

    Only large strata need a table of their sub-strata, which is small, so that the rows are shuffled twice:
    to count copies and to draw.
    """
    sizes = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > stratum_rows)
    large = F.broadcast(cut_lineage(sizes.select(F.col("movieId").alias("_pm"), F.ceil(F.col("_n") / stratum_rows).cast("long").alias("_s"))))
    spot = F.pmod(F.xxhash64(F.lit(seed + 1), *RATING_COLUMNS), F.lit(1 << 40)) / (1 << 40)

    def split(rows: DataFrame, how: str) -> DataFrame:
        return (rows.join(large, F.col("movieId").eqNullSafe(F.col("_pm")), how)
                .withColumn("_sub", F.when(F.col("_s").isNotNull(), F.floor(spot * F.col("_s"))).otherwise(F.lit(0)).cast("long")).drop("_pm", "_s"))

    counts = split(ratings, "inner").groupBy("movieId", "_sub").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy("movieId").orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("movieId").alias("_qm"), F.col("_sub").alias("_qs"), F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_from"))
    counted = split(ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")), "left")
    placed = (counted.repartition("movieId", "_sub").withColumn("_u", F.xxhash64(F.lit(seed), *RATING_COLUMNS))
              .join(F.broadcast(starts), F.col("movieId").eqNullSafe(F.col("_qm")) & (F.col("_sub") == F.col("_qs")), "left")
              .withColumn("_from", F.coalesce("_from", F.lit(0))))
    stratum = Window.partitionBy("movieId", "_sub")
    end = F.col("_from") + F.sum("_copies").over(stratum)
    quota = F.round(end * fraction) - F.round(F.col("_from") * fraction)
    before = F.sum("_copies").over(stratum.orderBy("_u", *RATING_COLUMNS).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_copies")
    drawn = placed.withColumn("_drawn", F.least(F.col("_copies"), quota - before).cast("long"))
    return expand_copies(drawn.select(*RATING_COLUMNS, "_drawn"), "_drawn").select(*RATING_COLUMNS)
