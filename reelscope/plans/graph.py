"""The rating graph: users linked to the movies they rated, its connected components and its central movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.graph import connected_components
from reelscope.operators.links import pack_links, pass_back, solve
from reelscope.session import cut_lineage


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Per movie node: its component (smallest movieId in it) and the component's movie and user counts.

    Movies and users share one node id space: movie m is 2m, user u is 2u + 1.
    """
    edges = (ratings.where(F.col("movieId").isNotNull())
             .select((F.col("userId") * 2 + 1).alias("a"), (F.col("movieId") * 2).alias("b")).distinct())
    nodes = connected_components(edges)
    tagged = nodes.select("component", (F.col("node") % 2 == 0).alias("_movie"), F.shiftright("node", 1).alias("_id"))
    sizes = tagged.groupBy("component").agg(
        F.min(F.when(F.col("_movie"), F.col("_id"))).alias("_first_movie"),
        F.count(F.when(F.col("_movie"), 1)).alias("movies"),
        F.count(F.when(~F.col("_movie"), 1)).alias("users"))
    return (tagged.where("_movie").join(sizes, "component")
            .select(F.col("_id").alias("movieId"), F.col("_first_movie").alias("component"), "movies", "users"))


def central_movies(ratings: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 100) -> DataFrame:
    """``movieId, raters, centrality``: movies by their place in the rating graph; all centralities add up to 1.

    Rank spreads along the links (PageRank): each user passes theirs on to the movies they rated in equal
    parts, and each movie to its raters. A rating of someone who rated little else counts for more than one of
    many, and movies gain by sharing raters with central ones. Rounds stop when all movies together move by less than ``tol``.

    Both steps are combined into one from movies to movies, over links that are packed once, and the ranks solved for.
    """
    links = cut_lineage(ratings.where(F.col("movieId").isNotNull()).select(
        F.col("userId").alias("row"), F.col("movieId").alias("item"), F.lit(1.0).alias("value")).distinct())
    raters = cut_lineage(links.groupBy("item").agg(F.count(F.lit(1)).alias("raters")))
    n_movies, n_users = raters.count(), links.select("row").distinct().count()
    if not n_movies:
        return raters.select(F.col("item").alias("movieId"), "raters", F.lit(0.0).alias("centrality"))
    rest = (1 - damping) / (n_movies + n_users)
    packed = pack_links(links, raters)
    own = pass_back(packed, raters.select("item", F.lit(0.0).alias("known")), lambda _, rated: damping * rest / rated)
    equations = raters.join(own, "item").select("item", F.col("raters").cast("double").alias("weight"), (F.lit(rest) + F.col("sum")).alias("total"))
    # What the equations lack is how far the ranks would move in another round.
    parts = solve(packed, equations, lambda total, rated: damping ** 2 * total / rated, F.sum(F.abs("total")), tol, max_rounds)
    ranks = cut_lineage(raters.join(parts, "item").withColumn("rank", F.col("value") * F.col("raters")))
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(F.col("item").alias("movieId"), "raters", (F.col("rank") / total).alias("centrality"))
