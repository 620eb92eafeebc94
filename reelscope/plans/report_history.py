"""The three reports as they stood after each drop of files.

Ratings and catalogue versions are read once, whatever the number of dates. A movie has one row for each date on
which its ratings or its catalogue entry changed, with the totals up to then; it holds until the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.tags import explode_tags
from reelscope.operators.aggregates import mean_of, min_support_filter, rating_stats
from reelscope.operators.topk import by_average_then_key, by_count_then_key, top_k_per_group
from reelscope.plans.unified import catalogue_history
from reelscope.sources.landing import drop_date

TOTALS = ["ratingCnt", "scoreCnt", "scoreSum"]


def movie_states(movies: DataFrame, ratings: DataFrame, movie_drops: DataFrame, rating_drops: DataFrame) -> DataFrame:
    """``movieId, valid_from, valid_to``, the rating totals and the catalogue entry ``entry`` (null: in no catalogue yet).

    Stored ratings and movies hold from the start, which is a null ``valid_from``. Only sums per movie and date are shuffled.
    """
    facts = ratings.select("movieId", "rating", F.lit(None).cast("string").alias("valid_from")).unionByName(
        rating_drops.select("movieId", "rating", drop_date("file").alias("valid_from")))
    added = rating_stats(facts, ["movieId", "valid_from"]).select("movieId", "valid_from", *TOTALS, F.lit(None).alias("entry"))
    entries = catalogue_history(movies, movie_drops).select(
        "movieId", "valid_from", *(F.lit(0).alias(c) for c in TOTALS), F.struct("title", "genres").alias("entry"))
    changes = added.unionByName(entries).groupBy("movieId", "valid_from").agg(
        *(F.sum(c).alias(c) for c in TOTALS), F.max("entry").alias("entry"))
    in_order = Window.partitionBy("movieId").orderBy(F.col("valid_from").asc_nulls_first())
    return changes.select(
        "movieId", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        # Dates without a readable score have no sum; the running one goes on.
        *(F.coalesce(F.sum(c).over(in_order), F.lit(0)).alias(c) for c in TOTALS),
        F.last("entry", ignorenulls=True).over(in_order).alias("entry"))


def report_history(states: DataFrame, dates: list[str], min_count: int, k: int) -> DataFrame:
    """``drop_date, report, item_key, title, value``: the three reports for each of ``dates``, from :func:`movie_states`.

    Each partition reduces its movies to ``k`` a date, or to one sum for each date and tag, before anything is shuffled.
    """
    holds = F.filter(F.array(*map(F.lit, sorted(dates))).cast("array<string>"), lambda d: (
        (F.col("valid_from").isNull() | (F.col("valid_from") <= d)) & (F.col("valid_to").isNull() | (F.col("valid_to") > d))))
    rated = states.where("ratingCnt > 0").select(
        F.explode(holds).alias("drop_date"), "movieId", *TOTALS, mean_of("scoreSum", "scoreCnt").alias("avgRating"), "entry")
    best = top_k_per_group(min_support_filter(rated, min_count), "drop_date", k, by_average_then_key())
    most = top_k_per_group(rated, "drop_date", k, by_count_then_key())
    known = rated.where("entry is not null").select("drop_date", "scoreCnt", "scoreSum", "entry.genres")
    tags = explode_tags(known, "genres", "tag").groupBy("drop_date", "tag").agg(F.sum("scoreCnt").alias("_n"), F.sum("scoreSum").alias("_s"))

    def ranked(name: str, top: DataFrame, value: str) -> DataFrame:
        # As in the reports themselves, a winner that no catalogue holds uses up its place.
        return top.where("entry is not null and movieId is not null").select(
            "drop_date", F.lit(name).alias("report"), F.col("movieId").cast("string").alias("item_key"),
            F.col("entry.title").alias("title"), F.col(value).cast("double").alias("value"))

    averages = tags.select("drop_date", F.lit("tag_average").alias("report"), F.col("tag").alias("item_key"),
                           F.lit(None).cast("string").alias("title"), mean_of("_s", "_n").alias("value"))
    return ranked("best_rated", best, "avgRating").unionByName(averages).unionByName(ranked("most_rated", most, "ratingCnt"))
