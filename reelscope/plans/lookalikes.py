"""Near copies: titles that are probably misspellings of each other, and raters with nearly the same history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.scores import valid_score
from reelscope.plans.catalogue import title_year_parse
from reelscope.plans.history import latest_rating_per_pair
from reelscope.session import cut_lineage

MAX_EDITS = 2
BANDS, ROWS = 20, 5


def _pieces(text: Column, length: Column, shift: int = 0) -> list[Column]:
    """The ``MAX_EDITS + 1`` pieces into which a text of ``length`` characters is cut, taken from ``text`` and moved by ``shift``."""
    pieces = []
    for i in range(MAX_EDITS + 1):
        start, end = (F.floor(length * k / (MAX_EDITS + 1)).cast("int") for k in (i, i + 1))
        pieces.append(F.when(start + shift >= 0, F.struct(
            length.alias("length"), F.lit(i).alias("piece"), F.substring(text, start + shift + 1, end - start).alias("part"))))
    return pieces


def similar_titles(movies: DataFrame) -> DataFrame:
    """Pairs of different names with the same years and digits, one or two edits apart, with the smallest movieId of each.

    Cut into three pieces, a name keeps at least one of them through two edits, moved by two places at most. So
    names meet only where they share such a piece, and the distance is computed for those pairs alone. None is
    missed, and a name gives a fixed number of pieces however long it is.
    """
    name = F.regexp_replace(F.lower("name"), r"\s+", " ")
    years = ["year", "year_end", "digits"]
    names = (title_year_parse(movies).where("year is not null and name != ''").select("movieId", "year", "year_end", name.alias("name"))
             .groupBy("year", "year_end", "name").agg(F.min("movieId").alias("movieId"))
             .withColumns({"digits": F.regexp_replace("name", "[^0-9]", ""), "_length": F.length("name")}))
    names = cut_lineage(names)
    own = F.explode(F.array(*_pieces(F.col("name"), F.col("_length")))).alias("_key")
    # The longer name of a pair looks for pieces of names that are up to two characters shorter.
    sought = F.explode(F.array_distinct(F.array_compact(F.array(*(
        piece for less in range(MAX_EDITS + 1) for shift in range(-MAX_EDITS, MAX_EDITS + 1)
        for piece in _pieces(F.col("name"), F.col("_length") - less, shift)))))).alias("_key")
    shorter = names.select(*years, F.struct("name", "movieId").alias("_s"), own)
    longer = names.select(*years, F.struct("name", "movieId").alias("_l"), sought)
    distance = F.levenshtein("_s.name", "_l.name", MAX_EDITS)
    pairs = (shorter.join(longer, [*years, "_key"]).where(F.col("_s.movieId") != F.col("_l.movieId"))
             .withColumn("distance", distance).where("distance between 1 and 2")
             .select("year", "year_end", F.least("_s", "_l").alias("_a"), F.greatest("_s", "_l").alias("_b"), "distance"))
    return (pairs.groupBy("_a.movieId", F.col("_b.movieId").alias("movie_b"))
            .agg(*(F.first(c).alias(c) for c in ("year", "year_end", "_a", "_b", "distance")))
            .select("year", "year_end", F.col("_a.name").alias("name_a"), F.col("_b.name").alias("name_b"),
                    F.col("_a.movieId").alias("movie_a"), "movie_b", "distance"))


def copied_rating_histories(ratings: DataFrame, min_ratings: int = 20, min_likeness: float = 0.8) -> DataFrame:
    """Pairs of raters whose histories have at least ``min_likeness`` of their (movie, score) pairs in common.

    Histories hold the latest valid scores, ``min_ratings`` at least. Each is reduced to 100 minimum hashes in 20 bands of five,
    and raters who agree in a whole band are compared exactly. Equal histories always agree; of pairs at a
    likeness of 0.8 one in 2,800 is missed, and fewer above it. Raters with equal histories are compared once, as a group.
    """
    token = F.col("movieId") * 16 + (F.col("_s") * 2).cast("int")  # scores are halves up to 5
    scored = (latest_rating_per_pair(ratings).select("userId", "movieId", valid_score("rating").alias("_s"))
              .where(F.col("_s").isNotNull()).select("userId", token.alias("token"))
              .repartition("userId"))  # hashes are then taken where they are needed; partial ones outweigh the ratings
    least = [F.min(F.xxhash64(F.lit(i), "token")) for i in range(BANDS * ROWS)]
    bands = F.array(*(F.xxhash64(F.lit(b), *least[b * ROWS:(b + 1) * ROWS]) for b in range(BANDS)))
    users = scored.groupBy("userId").agg(F.sort_array(F.collect_list("token")).alias("tokens"), bands.alias("bands")).where(F.size("tokens") >= min_ratings)
    users = cut_lineage(users)
    groups = users.groupBy("tokens").agg(F.min("userId").alias("first"), F.first("bands").alias("bands"))
    groups = cut_lineage(groups)
    banded = groups.select("first", F.size("tokens").alias("n"), F.explode("bands").alias("band"))
    a, b = (banded.select("band", F.col("first").alias(f"_{s}"), F.col("n").alias(f"_n{s}")) for s in "ab")
    # Histories of too different lengths can't be alike.
    met = a.join(b, "band").where((F.col("_a") < F.col("_b")) & (F.least("_na", "_nb") >= F.greatest("_na", "_nb") * min_likeness)).select("_a", "_b").distinct()
    tokens = groups.select("first", "tokens")
    compared = (met.join(tokens.select(F.col("first").alias("_a"), F.col("tokens").alias("_ta")), "_a")
                .join(tokens.select(F.col("first").alias("_b"), F.col("tokens").alias("_tb")), "_b")
                .withColumn("shared", F.size(F.array_intersect("_ta", "_tb")).cast("long"))
                .withColumn("likeness", F.col("shared") / (F.size("_ta") + F.size("_tb") - F.col("shared")))
                .where(F.col("likeness") >= min_likeness).select("_a", "_b", "shared", "likeness"))
    itself = groups.select(F.col("first").alias("_a"), F.col("first").alias("_b"), F.size("tokens").cast("long").alias("shared"), F.lit(1.0).alias("likeness"))
    members = users.join(groups.select("tokens", "first"), "tokens").select("first", "userId")
    found = (compared.unionByName(itself).join(members.select(F.col("first").alias("_a"), F.col("userId").alias("_u")), "_a")
             .join(members.select(F.col("first").alias("_b"), F.col("userId").alias("_v")), "_b")
             .where((F.col("_a") != F.col("_b")) | (F.col("_u") < F.col("_v"))))
    return found.select(F.least("_u", "_v").alias("user_a"), F.greatest("_u", "_v").alias("user_b"), "shared", "likeness")
