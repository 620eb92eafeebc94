"""Newly delivered movies for each viewer, chosen by the viewer's taste in genres.

Nobody has rated these movies yet, so that only their tags can say whom they suit. Movies with the same tags suit a
viewer equally well: tastes are compared with each distinct set of tags, not with each movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.scores import valid_score
from reelscope.functions.tags import split_tags
from reelscope.operators.topk import top_k, top_k_per_group
from reelscope.session import cut_lineage

# Added to a tag's number of ratings, so that a few ratings say little about a taste.
DAMPING = 5


def new_movies(movies: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``movieId, title, tags``: movies of the merged ``catalogue`` that ``movies`` lacks, with their distinct tags, sorted."""
    return (catalogue.join(movies.select("movieId"), "movieId", "left_anti").where("movieId is not null and genres is not null")
            .select("movieId", "title", F.array_sort(F.array_distinct(split_tags("genres"))).alias("tags")))


def viewer_tastes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``userId, tastes``: a map from each tag that a viewer has rated to how far its scores lie above the viewer's mean.

    Valid scores of catalogue movies count, repeated ones as often as they come. Ratings are added up per
    viewer and tag before they are shuffled by viewer.
    """
    scored = ratings.select("userId", "movieId", valid_score("rating").alias("score")).where("score is not null")
    # One more tag, null, stands for the movie as a whole and gives the viewer's mean.
    tags = movies.select("movieId", F.array_distinct(split_tags("genres")).alias("tags")).select(
        "movieId", F.explode(F.array_append(F.coalesce("tags", F.array().cast("array<string>")), F.lit(None).cast("string"))).alias("tag"))
    sums = scored.join(tags, "movieId").groupBy("userId", "tag").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    mean = F.max(F.when(F.col("tag").isNull(), F.col("total") / F.col("n"))).alias("mean")
    of_tags = F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("tag", "n", "total"))).alias("of_tags")
    taste = F.transform("of_tags", lambda t: F.struct(t["tag"], (t["total"] - t["n"] * F.col("mean")) / (t["n"] + DAMPING)))
    return sums.groupBy("userId").agg(mean, of_tags).select("userId", F.map_from_entries(taste).alias("tastes"))


def _best_of_sets(tastes: DataFrame, sets: DataFrame, k: int, block_sets: int) -> DataFrame:
    """``userId, movieId, title, fit``: movies of ``sets``, among them the ``k`` that suit each viewer best.

    The sets are dealt into blocks of about ``block_sets``, and each viewer meets a block as one row.
    """
    blocks = max(1, -(-sets.count() // block_sets))
    dealt = (sets.groupBy(F.pmod(F.xxhash64("tags"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("tags", "movies")).alias("sets")))
    met = tastes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))).join(dealt, "block")

    def unfit(s):  # sorts the best first; adding 0.0 makes a negative zero a plain one
        total = F.aggregate(s["tags"], F.lit(0.0), lambda sum_, tag: sum_ + F.coalesce(F.try_element_at("tastes", tag), F.lit(0.0)))
        return F.round(-total / F.size(s["tags"]), 6) + F.lit(0.0)

    # A set's place is that of its first movie, so that the k best movies lie within the k best sets.
    best_sets = F.slice(F.array_sort(F.transform("sets", lambda s: F.struct(unfit(s).alias("unfit"), s["movies"].alias("movies")))), 1, k)
    best = F.flatten(F.transform(best_sets, lambda s: F.transform(s["movies"], lambda m: F.struct(
        s["unfit"].alias("unfit"), m["movieId"].alias("movieId"), m["title"].alias("title")))))
    return met.select("userId", F.explode(F.slice(F.array_sort(best), 1, k)).alias("p")).select(
        "userId", "p.movieId", "p.title", (F.lit(0.0) - F.col("p.unfit")).alias("fit"))


def new_release_picks(tastes: DataFrame, releases: DataFrame, k: int = 10, block_sets: int = 512) -> DataFrame:
    """``userId, rank, movieId, title, fit``: the ``k`` movies of ``releases`` whose tags suit each viewer best.

    ``fit`` is the mean taste over a movie's tags, 0 for tags that the viewer has not rated; ties go to the smaller
    movieId. Of each set of tags the ``k`` smallest ids are enough. Without new movies there are no picks.

    Small sets come first. No set of n tags suits a viewer better than the n tags they like best, and that mean only falls as n grows. A
    viewer with ``k`` better movies is done, so that few meet the large sets, which are by far the most.
    """
    ranked = top_k_per_group(releases, "tags", k, [F.col("movieId").asc()])
    sets = cut_lineage(ranked.groupBy("tags").agg(F.sort_array(F.collect_list(F.struct("movieId", "title"))).alias("movies")))
    liked = F.array_sort(F.transform(F.map_values("tastes"), lambda t: -F.greatest(t, F.lit(0.0))))
    strongest = F.coalesce(F.array_max(F.transform(F.map_values("tastes"), F.abs)), F.lit(0.0))
    tastes = cut_lineage(tastes.select("userId", "tastes", liked.alias("liked"), (strongest < 4e-7).alias("even")))
    best_first = [F.col("fit").desc(), F.col("movieId").asc()]
    # Everything suits a viewer without likes and dislikes equally well.
    first = top_k(releases.select("movieId", "title", F.lit(0.0).alias("fit")), k, [F.col("movieId").asc()])
    found = tastes.where("even").select("userId").crossJoin(first).select("userId", "movieId", "title", "fit")
    left = tastes.where("not even")
    for n in sorted(r.n for r in sets.select(F.size("tags").alias("n")).distinct().collect()):
        bound = -F.aggregate(F.slice("liked", 1, n), F.lit(0.0), lambda sum_, t: sum_ + t) / n
        last = (top_k_per_group(found, "userId", k, best_first).where(F.col("rank") == k)
                .select("userId", F.col("fit").alias("_last")))
        left = cut_lineage(left.join(last, "userId", "left").where(F.col("_last").isNull() | (bound + 1e-6 >= F.col("_last"))).drop("_last"))
        if left.isEmpty():
            break
        found = cut_lineage(found.unionByName(_best_of_sets(left, sets.where(F.size("tags") == n), k, block_sets)))
    return top_k_per_group(found, "userId", k, best_first).select("userId", "rank", "movieId", "title", "fit")
