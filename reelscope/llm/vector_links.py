"""Near-duplicate vectors by random hyperplanes.

Every vector gets the signs of its products with random hyperplanes, in several tables.
Vectors with the same label and the same signs in a table meet in a bucket and are
compared there by their exact cosine. Links are reduced to one edge for each vector
within its bucket, and distributed connected components join the edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.graph import connected_components
from reelscope.session import cut_lineage


def table_shape(rows: int, min_cosine: float, recall: float, bucket_rows: int = 64) -> tuple[int, int]:
    """Bits for each table, so that unlike vectors spread thinly, and tables, so that links at the limit are found."""
    bits = min(60, max(4, math.ceil(math.log2(max(rows, 1) / bucket_rows + 1))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def signatures(unit: np.ndarray, bits: int, tables: int, seed: int = 17) -> np.ndarray:
    """One signed 64-bit number for each row and table."""
    planes = np.random.default_rng([seed, unit.shape[1]]).standard_normal((unit.shape[1], tables * bits))
    signs = (unit @ planes > 0).reshape(len(unit), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def bucket_links(ids: np.ndarray, copies: np.ndarray, unit: np.ndarray, signs: np.ndarray, side: np.ndarray,
                 table: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a tile the number of vectors it links with, and the smallest id that links reach in the tile.

    Pairs that an earlier table brings together count there. In a tile of two parts, only pairs across them count.
    """
    close = unit @ unit.T >= min_cosine
    np.fill_diagonal(close, False)
    if side.any():
        close &= side[:, None] != side[None, :]
    for earlier in range(table):
        if not close.any():
            break
        close &= signs[:, earlier, None] != signs[None, :, earlier]
    root, far = ids, np.iinfo(np.int64).max
    while True:
        nearer = np.minimum(root, np.where(close, root[None, :], far).min(1))
        if (nearer == root).all():
            return close @ copies, root
        root = nearer


def _search(min_cosine: float, dtype: str):
    """Runs over tiles that arrive one after the other, sorted, and holds one tile and one batch."""
    keys = ["table", "label", "dim", "bucket", "i", "j"]
    schema = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def tile(rows: pa.Table) -> pa.RecordBatch | None:
        unit = np.frombuffer(b"".join(rows.column("vector").to_pylist()), dtype).reshape(rows.num_rows, -1).astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        signs = np.frombuffer(b"".join(rows.column("signs").to_pylist()), np.int64).reshape(rows.num_rows, -1)
        ids, table = rows.column("node").to_numpy(), rows.column("table")[0].as_py()
        side = (rows.column("part").to_numpy() != rows.column("i")[0].as_py()).astype(np.int8)
        links, root = bucket_links(ids, rows.column("copies").to_numpy(), unit, signs, side, table, min_cosine)
        at = np.flatnonzero(links)
        return pa.record_batch([ids[at], links[at], root[at]], schema=schema) if len(at) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*waiting, batch])
            key = np.stack([rows.column(k).to_numpy() for k in keys], axis=1)
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            ends = [0, *cuts.tolist()]
            for start, end in zip(ends, ends[1:]):
                if end - start > 1 and (found := tile(rows.slice(start, end - start))):
                    yield found
            waiting = rows.slice(ends[-1]).to_batches()
        rows = pa.Table.from_batches(waiting) if waiting else None
        if rows is not None and rows.num_rows > 1 and (found := tile(rows)):
            yield found

    return run


def _signed(groups: DataFrame, bits: int, tables: int, dtype: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, dtype) for v in batch.column("embedding").to_pylist()]
            signs = [b""] * len(vectors)
            for dim in {len(v) for v in vectors}:
                at = [i for i, v in enumerate(vectors) if len(v) == dim]
                for i, s in zip(at, signatures(np.array([vectors[i] for i in at], np.float64), bits, tables)):
                    signs[i] = s
            yield pa.record_batch([
                batch.column("node"), batch.column("copies"), batch.column("label"), pa.array([len(v) for v in vectors], pa.int32()),
                pa.array([v.tobytes() for v in vectors]), pa.array([s.tobytes() for s in signs]),
                pa.array([s.tolist() for s in signs], pa.list_(pa.int64()))], names=["node", "copies", "label", "dim", "vector", "signs", "buckets"])

    return groups.select("node", "copies", F.col("label").cast("long"), "embedding").mapInArrow(
        run, "node long, copies long, label long, dim int, vector binary, signs binary, buckets array<long>")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, recall: float = 0.99,
                           part_rows: int = 1024) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Vectors with equal labels link at a cosine of at least ``min_cosine`` (double precision). ``n_links``
    counts a row's links to others, ``component_id`` is the smallest id that links reach, and the row
    whose id it is has ``kept``. The tables are as many as find a link at the limit with the chance ``recall``;
    closer ones are found more often. Equal vectors are joined before the search. A bucket of any
    size is compared in tiles of two parts of about ``part_rows`` rows.

    Rows with a null label, a null, empty or zero vector or a null or non-finite component link with
    nothing. Rows that share an id share its links; a null id keeps a null component. An empty table gives no rows.
    """
    item = vectors.schema["embedding"].dataType.elementType.typeName()
    dtype = "<f4" if item == "float" else "<f8"
    usable = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.col("label")).alias("label"), "embedding")
    groups = cut_lineage(rows.where("label is not null").groupBy("label", "embedding")
                         .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    bits, tables = table_shape(groups.count(), min_cosine, recall)
    met = cut_lineage(_signed(groups, bits, tables, dtype))
    placed = met.select("node", "copies", "label", "dim", "vector", "signs", F.posexplode("buckets").alias("table", "bucket"))
    bucket = ["table", "label", "dim", "bucket"]
    large = (met.select("label", "dim", F.posexplode("buckets").alias("table", "bucket")).groupBy(*bucket).count()
             .where(F.col("count") > part_rows).select(*bucket, F.ceil(F.col("count") / part_rows).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    tiles = (placed.join(large, bucket, "left")
             .withColumn("part", F.pmod(F.xxhash64("node", "vector"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select(*bucket, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                     "part", "node", "copies", "vector", "signs"))
    order = [*bucket, "i", "j"]
    found = cut_lineage(tiles.repartition(*order).sortWithinPartitions(*order)
                        .mapInArrow(_search(min_cosine, dtype), "node long, links long, root long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = groups.join(links, "node", "left").join(components, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return (rows.join(named, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
