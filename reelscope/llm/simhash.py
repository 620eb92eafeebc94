"""Near-duplicate documents by SimHash fingerprints.

Multi-index hashing: a fingerprint of 64 bits is cut into two halves. If two
fingerprints differ in at most two bits, then either their upper halves are equal, or
their lower halves differ in at most one bit. So a fingerprint's partners all lie in the
table of upper halves under its own upper half, or in the table of lower halves under
a lower half from the ball of radius one. The complete distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.graph import connected_components
from reelscope.session import cut_lineage

HALF = 32
LOW_MASK = (1 << HALF) - 1


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The text's SimHash over its word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingles))
    votes = sum(np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
                for at in range(0, len(hashes), 100_000))
    return int(np.packbits(votes * 2 > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits`` for each row of ``doc_id, text``; a text without words has the bits 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, "doc_id long, bits long")


def close_pairs(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a, b`` of ``node`` whose ``bits`` differ in one to ``max_bits`` (at most two) places."""
    if max_bits > 2:
        raise ValueError("two halves with a ball of radius one find at most two differing bits")
    upper = F.shiftrightunsigned("bits", HALF)
    lower = F.col("bits").bitwiseAND(F.lit(LOW_MASK))
    # Of two lower halves that differ in one bit, the one that lacks it is looked up with it.
    ball = F.filter(F.transform(F.sequence(F.lit(0), F.lit(HALF - 1)), lambda i: F.when(
        F.call_function("getbit", F.col("bits"), i) == 0, lower + F.call_function("shiftleft", F.lit(1).cast("long"), i))),
        lambda x: x.isNotNull())
    table = distinct.select("node", "bits", F.explode(F.array(
        F.struct(F.lit(0).alias("half"), upper.alias("value")), F.struct(F.lit(1).alias("half"), lower.alias("value")))).alias("key"))
    probes = distinct.select("node", "bits", F.explode(F.concat(
        F.array(F.struct(F.lit(0).alias("half"), upper.alias("value"), F.lit(True).alias("same")),
                F.struct(F.lit(1).alias("half"), lower.alias("value"), F.lit(True).alias("same"))),
        F.transform(ball, lambda v: F.struct(F.lit(1).alias("half"), v.alias("value"), F.lit(False).alias("same"))))).alias("key"))
    left = probes.select(F.col("node").alias("a"), F.col("bits").alias("x"), "key.half", "key.value", "key.same")
    right = table.select(F.col("node").alias("b"), F.col("bits").alias("y"), "key.half", "key.value")
    apart = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    return (left.join(right, ["half", "value"])
            .where(((F.col("x") < F.col("y")) | (~F.col("same") & (F.col("x") != F.col("y")))) & (apart <= max_bits))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, bits, component_id``: documents linked through fingerprints at most ``max_bits`` apart.

    The component is the smallest ``doc_id`` that links reach. Equal fingerprints are joined
    before the search, so copies cost one row. Texts without words share the fingerprint 0 and
    link like others. Rows with a null id get their bits and a null component; repeated rows
    are returned as often as they come. An empty table gives no rows.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")))
    linked = connected_components(close_pairs(distinct, max_bits))
    named = (distinct.join(linked, "node", "left")
             .select("bits", F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "bits", "left").select(
        "doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
