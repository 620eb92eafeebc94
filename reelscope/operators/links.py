"""Sums that pass along links from items to rows and back, such as from movies to their raters.

Fits over a rating table take this step in every round. Joining all links with both ends each time would shuffle a
partial sum for nearly every link, twice a round. Here the links of a row are packed together once, as arrays
that name items by their place. A task then takes both halves of the step for one pack, and only the items' values
and sums are shuffled. A pack holds about as many links as there are items, or more, so that these never outgrow the links.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.session import cut_lineage

# What a row passes back, from the sums over its links and their numbers.
Step = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PackedLinks(NamedTuple):
    """``packs`` holds the links by row, ``items`` the ids of each block of items in order."""

    packs: DataFrame
    items: DataFrame
    n_packs: int
    n_blocks: int


def _flat(part: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(part.column(name)).to_numpy()


def _row(**arrays: np.ndarray | pa.Array) -> dict[str, pa.Array]:
    """Each array as the only value of a column of arrays."""
    return {name: pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a)) for name, a in arrays.items()}


def _by_block(items: DataFrame, n_blocks: int, *columns: str) -> DataFrame:
    """``columns`` of the items as one array for each block, in the order of the items' ids."""
    return (items.groupBy(F.pmod(F.xxhash64("item"), F.lit(n_blocks)).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("item", *(c for c in columns if c != "item")))).alias("_e"))
            .select("block", *(F.col(f"_e.{c}").alias(c) for c in columns)))


def _for_packs(blocks: DataFrame, n_packs: int) -> DataFrame:
    return blocks.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(n_packs - 1)).cast("array<long>")))


def _pack(links: pa.Table, blocks: pa.Table) -> pa.Table:
    items = _flat(blocks.sort_by("block"), "item")
    order = np.argsort(items)
    place = order[np.searchsorted(items, links.column("item").to_numpy(), sorter=order)].astype(np.int32)
    rows = links.column("row").combine_chunks().dictionary_encode("encode")
    codes = rows.indices.to_numpy()
    by_row = np.argsort(codes, kind="stable")
    packed = _row(row=rows.dictionary, size=np.bincount(codes), place=place[by_row], value=links.column("value").to_numpy()[by_row])
    return pa.table({"pack": blocks.column("pack").combine_chunks()[:1], **packed})


def pack_links(links: DataFrame, items: DataFrame, links_per_pack: int = 1 << 21, cells: int = 1 << 22) -> PackedLinks:
    """Pack ``links`` (``row, item, value``) for :func:`pass_back`. ``items`` lists each ``item`` of theirs once.

    Small tables are dealt into eight packs, so that there are tasks enough. ``cells`` bounds the sums that are added up in one task.
    """
    n_links, n_items = links.count(), items.count()
    n_packs = max(8, -(-n_links // max(links_per_pack, n_items)))
    n_blocks = max(1, -(-n_items * n_packs // cells))
    blocks = cut_lineage(_by_block(items, n_blocks, "item"))
    dealt = links.select(F.pmod(F.xxhash64("row"), F.lit(n_packs)).alias("pack"), "row", "item", F.col("value").cast("double").alias("value"))
    packs = dealt.groupBy("pack").cogroup(_for_packs(blocks, n_packs).groupBy("pack")).applyInArrow(
        _pack, "pack long, row array<long>, size array<long>, place array<int>, value array<double>")
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return PackedLinks(cut_lineage(packs.repartition(parts, "pack")), blocks, n_packs, n_blocks)


def _row_values(pack: pa.Table, blocks: pa.Table, step: Step, less: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each row passes back, the size of each row, and the item that each link leads to."""
    place, size = _flat(pack, "place"), _flat(pack, "size")
    met = _flat(blocks, "known")[place]
    if less:
        met = _flat(pack, "value") - met
    return step(np.add.reduceat(met, np.cumsum(size) - size), size), size, place


def _met(links: PackedLinks, values: DataFrame, columns: list[str]):
    # Dealt like the packs, so that Spark leaves these where they are.
    known = _for_packs(_by_block(values, links.n_blocks, "known"), links.n_packs).repartition(links.packs.rdd.getNumPartitions(), "pack")
    return links.packs.select("pack", *columns).groupBy("pack").cogroup(known.groupBy("pack"))


def pass_back(links: PackedLinks, values: DataFrame, step: Step, less: bool = False) -> DataFrame:
    """``item, sum``: each row adds up what its items pass on, and each item what its rows pass back after ``step``.

    ``values`` has the number ``known`` for every item. With ``less``, a link passes on its own value less the one that comes along it, both ways.
    """
    def passed(pack: pa.Table, blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        ends = np.cumsum([0, *pc.list_value_length(blocks.column("known")).to_pylist()])
        own, size, place = _row_values(pack, blocks, step, less)
        back = np.repeat(own, size)
        sums = np.bincount(place, _flat(pack, "value") - back if less else back, ends[-1]).astype(float)  # without links, counts are integers
        return pa.table({"block": blocks.column("block"), "sum": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sums))})

    def added(parts: pa.Table, items: pa.Table) -> pa.Table:
        ids = _flat(items, "item")
        return pa.table({"item": ids, "sum": _flat(parts, "sum").reshape(-1, len(ids)).sum(axis=0)})

    sums = _met(links, values, ["size", "place", "value"] if less else ["size", "place"]).applyInArrow(passed, "block long, sum array<double>")
    return sums.groupBy("block").cogroup(links.items.groupBy("block")).applyInArrow(added, "item long, sum double")


def row_values(links: PackedLinks, values: DataFrame, step: Step, less: bool = False) -> DataFrame:
    """``row, n, value``: the number of each row's links, and what it would pass back in :func:`pass_back`."""
    def own(pack: pa.Table, blocks: pa.Table) -> pa.Table:
        value, size, _ = _row_values(pack, blocks.sort_by("block"), step, less)
        return pa.table({"row": pc.list_flatten(pack.column("row")), "n": size, "value": value})

    return _met(links, values, ["row", "size", "place", "value"]).applyInArrow(own, "row long, n long, value double")


def solve(links: PackedLinks, equations: DataFrame, step: Step, off: Column, tol: float, max_rounds: int) -> DataFrame:
    """``item, value``: the values that, times their ``weight`` and less what :func:`pass_back` gives for them, equal ``total``.

    ``equations`` has ``item, weight, total``. Conjugate gradients take few rounds; they stop when ``off``, an aggregate over ``weight`` and what
    the equations still lack (``total``), is below ``tol``. What a row passes back must be in proportion to its sum.
    """
    measures = F.sum(F.col("total") * F.col("total") / F.col("weight")), off
    state = cut_lineage(equations.select("item", "weight", F.lit(0.0).alias("value"), "total", (F.col("total") / F.col("weight")).alias("way")))
    length, left = state.agg(*measures).first()
    for _ in range(max_rounds):
        if left is None or left < tol:
            return state.select("item", "value")
        passed = pass_back(links, state.select("item", F.col("way").alias("known")), step)
        state = cut_lineage(state.join(passed, "item").withColumn("moved", F.col("weight") * F.col("way") - F.col("sum")).drop("sum"))
        size = length / state.agg(F.sum(F.col("way") * F.col("moved"))).first()[0]
        state = state.select("item", "weight", (F.col("value") + size * F.col("way")).alias("value"),
                             (F.col("total") - size * F.col("moved")).alias("total"), "way")
        before, (length, left) = length, state.agg(*measures).first()
        state = state.withColumn("way", F.col("total") / F.col("weight") + length / before * F.col("way"))
    if left < tol:
        return state.select("item", "value")
    raise RuntimeError(f"the values were still off by {left} after {max_rounds} rounds")
