"""Analyses written in SQL over named views.

:func:`sql_over_views` names DataFrames as temporary views and runs a query over them with named parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# How much more often two tags stand together than if movies got their tags independently.
TAG_PAIR_LIFT_SQL = """
WITH listed AS (
  SELECT array_distinct(split(genres, '[|]', -1)) AS tags FROM catalogue WHERE genres IS NOT NULL),
single AS (
  SELECT tag, count(*) AS carriers FROM listed LATERAL VIEW explode(tags) AS tag GROUP BY tag),
together AS (
  SELECT tag_a, tag_b, count(*) AS movies
  FROM listed LATERAL VIEW explode(tags) AS tag_a LATERAL VIEW explode(tags) AS tag_b
  WHERE tag_a < tag_b GROUP BY tag_a, tag_b)
SELECT p.tag_a, p.tag_b, p.movies,
       CAST(p.movies AS DOUBLE) * (SELECT count(*) FROM listed) / (CAST(a.carriers AS DOUBLE) * b.carriers) AS lift
FROM together p JOIN single a ON a.tag = p.tag_a JOIN single b ON b.tag = p.tag_b
"""


def sql_over_views(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword DataFrame registered as a temporary view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def tag_pair_lift(movies: DataFrame) -> DataFrame:
    """``tag_a, tag_b, movies, lift`` for each pair of different tags that some movie carries together."""
    return sql_over_views(movies.sparkSession, TAG_PAIR_LIFT_SQL, catalogue=movies.select("genres"))
