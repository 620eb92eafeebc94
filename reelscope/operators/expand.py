"""Re-expanding counted groups into rows without a hot task.

Some outputs need one row per copy of a counted group (a group of identical
rows may hold a large share of the table). Exploding ``sequence(1, n)`` in one
go would build an n-element array in one task, so the copies are produced in
two steps: first one row per chunk of ``chunk`` copies, redistributed across
partitions, then the copies of each chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_copies(df: DataFrame, count: str, chunk: int = 4096) -> DataFrame:
    """Repeat each row ``count`` times (rows with ``count`` <= 0 vanish)."""
    n = F.col(count)
    chunks = F.sequence(F.lit(0).cast("long"), F.ceil(n / chunk).cast("long") - 1)
    per_chunk = (df.where(n > 0)
                 .withColumn("_chunk", F.explode(chunks))
                 .withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)))
    spread = per_chunk.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns])
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
                  .drop("_chunk", "_size", "_copy"))
