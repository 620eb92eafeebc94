"""A random shuffle of a whole table into shards of equal length.

Two passes: the first scatters the rows evenly into buckets that fit a task's memory, by a
seeded hash; the second shuffles each bucket (Fisher-Yates) and writes it behind the buckets before it.
A row's place in the whole order is its bucket's first place plus its place in the bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.session import work_path

GROUP = 1024


def first_places(scattered: DataFrame) -> DataFrame:
    """``bucket, first``: how many rows lie in the buckets before each one."""
    counts = scattered.groupBy("bucket").count().withColumn("bucket_group", F.floor(F.col("bucket") / GROUP))
    # Running totals within groups of buckets, and over the groups: no task sorts all buckets.
    groups = counts.groupBy("bucket_group").agg(F.sum("count").alias("rows")).select(
        "bucket_group", (F.sum("rows").over(Window.orderBy("bucket_group")) - F.col("rows")).alias("before"))
    inside = F.sum("count").over(Window.partitionBy("bucket_group").orderBy("bucket")) - F.col("count")
    return counts.withColumn("inside", inside).join(groups, "bucket_group").select(
        "bucket", (F.col("before") + F.col("inside")).alias("first"))


def number_copies(rows: DataFrame, enough_bytes: int, tasks: int) -> DataFrame:
    """``row, copy`` from ``row, size``: equal rows that hold more than ``enough_bytes`` together are numbered, all others get 0.

    Equal rows are interchangeable. So they are counted where they lie, and written out again from their number in ``tasks`` tasks.
    """
    marks = [F.xxhash64(F.lit(i), "row").alias(f"mark{i}") for i in (0, 1)]
    path = work_path(rows.sparkSession, "repeated_rows")
    (rows.groupBy(*marks).agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
     .where((F.col("n") > 1) & (F.col("bytes") > enough_bytes)).select("mark0", "mark1").write.parquet(path))
    many = rows.sparkSession.read.parquet(path)
    if many.isEmpty():
        return rows.select("row", F.lit(0).cast("long").alias("copy"))
    marked = rows.select("row", *marks)
    few = marked.join(many, ["mark0", "mark1"], "left_anti").select("row", F.lit(0).cast("long").alias("copy"))
    parts = (marked.join(many, ["mark0", "mark1"], "left_semi").groupBy("row").count()
             .select("row", "count", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(count - 1) div {GROUP}"))).alias("part"))
             .repartition(tasks, "row", "part"))
    copies = F.sequence(F.col("part") * GROUP, F.least("count", (F.col("part") + 1) * GROUP) - 1)
    return few.unionByName(parts.select("row", F.explode(copies).alias("copy")))


def shuffle_into_shards(rows: DataFrame, size: Column, shards: int = 16, seed: int = 7, bucket_bytes: int = 8 << 20) -> DataFrame:
    """``shard, slot, row``: all rows, each whole in the struct ``row``, in random order.

    The shards' lengths differ by one row at most, and slots count from 0 without gaps. ``size`` is a row's bytes,
    and a bucket holds about ``bucket_bytes``. Nulls are values like others. Repeated rows all stay, and are
    spread like others however many they are. With fewer rows than shards some shards are
    empty; an empty table gives no rows. Columns of map type can't be hashed and are refused.
    """
    total, total_bytes = rows.agg(F.count("*"), F.sum(size)).first()
    buckets = max(1, math.ceil((total_bytes or 0) / bucket_bytes))
    whole = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), size.alias("size"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "row", "copy"), F.lit(buckets)).alias("bucket")
    dealt = number_copies(whole, bucket_bytes // 8, buckets).select(bucket, "row")
    # The first places travel as one more row for each bucket, which saves a join with the rows.
    scattered = dealt.withColumn("first", F.lit(None).cast("long")).unionByName(
        first_places(dealt.select("bucket")).select("bucket", "first"), allowMissingColumns=True)
    shuffled = (scattered.repartition(buckets, "bucket").groupBy("bucket")
                .agg(F.max("first").alias("first"), F.collect_list("row").alias("rows"))
                .select("first", F.posexplode(F.shuffle("rows", seed)).alias("place", "row")))
    place = F.col("first") + F.col("place")
    shard = F.expr(f"(first + place) * {shards} div {max(total, 1)}")
    return (shuffled.withColumn("shard", shard.cast("int"))
            .select("shard", (place - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).alias("slot"), "row"))


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write each shard into a folder of its own under ``path`` and return the written rows."""
    shuffled.write.partitionBy("shard").parquet(path)
    spark: SparkSession = shuffled.sparkSession
    return spark.read.schema(shuffled.schema).parquet(path)
