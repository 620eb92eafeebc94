"""Exact top-k inner-product search in tiles.

Queries and rows are dealt into parts of bounded size. Each pair of parts is a tile: one
matrix product and a partial selection of every query's best rows. Spark merges the
short lists of the tiles, first within each task and then for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT_DOUBLE = 2.0 ** 53
_NONE = np.iinfo(np.int64).min


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products, by products in double precision wherever these are exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    if largest < EXACT_DOUBLE:
        return (queries.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return queries @ rows.T


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query_id, vec_id, score`` of the ``k`` best rows for each query: high scores first, ties to smaller ids."""
    scores = inner_products(queries, rows)
    scores[query_ids[:, None] == row_ids[None, :]] = _NONE
    found = []
    for query_id, row in zip(query_ids, scores):
        at = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k]) if len(row) > k else np.arange(len(row))
        at = at[row[at] != _NONE]
        at = at[np.lexsort((row_ids[at], -row[at]))[:k]]
        found.append((np.full(len(at), query_id), row_ids[at], row[at]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("v").combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                queries_in_tile: int = 1024, rows_in_tile: int = 16_384) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each row of ``vec_id, embedding`` where ``is_query`` holds.

    Components become ``floor(scale * x)`` and the score is the integer inner product; ties go to
    the smaller ``vec_id``. A row isn't its own match. Rows with a null id, a null or empty vector or a
    null or non-finite component take no part, and vectors of different lengths don't match.
    Repeated rows are searched and found as often as they come. An empty table gives no rows.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
        is_query.alias("is_query"), F.size("embedding").alias("dim"), F.xxhash64("vec_id", "embedding").alias("h"))
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    row_parts, query_parts = math.ceil(total / rows_in_tile) or 1, math.ceil(asked / queries_in_tile) or 1

    def parts(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = (rows.where("is_query").select("vec_id", "v", "dim", F.pmod("h", F.lit(query_parts)).cast("int").alias("q"), parts(row_parts).alias("r")))
    right = rows.select("vec_id", "v", "dim", F.pmod("h", F.lit(row_parts)).cast("int").alias("r"), parts(query_parts).alias("q"))

    def search(queries: pa.Table, table: pa.Table) -> pa.Table:
        found = [[], [], []]
        if queries.num_rows and table.num_rows:
            found = best_of_tile(queries.column("vec_id").to_numpy(), _matrix(queries), table.column("vec_id").to_numpy(), _matrix(table), k)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), found)})

    found = left.groupBy("q", "r", "dim").cogroup(right.groupBy("q", "r", "dim")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
