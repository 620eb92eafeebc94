"""Sharding: a permutation of all rows over shards of equal length."""

from pyspark.sql import functions as F

from reelscope.llm.sharding import number_copies, shuffle_into_shards, write_shards


def shuffled(docs, **options):
    return shuffle_into_shards(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 1, **options)


def test_shards_hold_every_row_once(spark, scratch_dir):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.repeat(F.lit("é"), 20)).alias("text"),
                                    F.lit("clash").alias("shard"))
    found = write_shards(shuffled(docs, shards=16, bucket_bytes=2000), f"{scratch_dir}/shards").collect()
    assert sorted(r.row.doc_id for r in found) == list(range(1003))
    assert all(r.row.shard == "clash" for r in found)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [62] * 5 + [63] * 11
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    order = [r.row.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert sum(abs(a - b) == 1 for a, b in zip(order, order[1:])) < 20


def test_few_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "x")], "doc_id long, text string")
    found = shuffled(docs).collect()
    assert len(found) == 3 and {r.slot for r in found} == {0} and len({r.shard for r in found}) == 3
    assert shuffled(docs.limit(0)).count() == 0


def test_many_copies_are_spread(spark):
    copies = spark.range(100_000).selectExpr("1L AS doc_id", "'the same text again' AS text")
    docs = copies.unionByName(spark.range(2, 50_002).selectExpr("id AS doc_id", "repeat('x', 19) AS text"))
    numbered = number_copies(docs.selectExpr("struct(doc_id, text) AS row", "20 AS size"), enough_bytes=1000, tasks=8)
    assert numbered.where("row.doc_id = 1").distinct().count() == 100_000
    assert numbered.where("row.doc_id != 1 and copy = 0").distinct().count() == 50_000 and numbered.count() == 150_000
    found = shuffled(docs, bucket_bytes=100_000)
    shards = found.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last"),
                                        F.count_if(F.col("row.doc_id") == 1).alias("copies")).collect()
    assert len(shards) == 16 and all(r.n == 9375 == r.slots == r.last + 1 and 5500 < r.copies < 7000 for r in shards)
    assert found.select("row.doc_id").distinct().count() == 50_001
