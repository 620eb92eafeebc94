"""Orders of items that many rows share.

A row holds items, each once, at places that say which comes first. Each item of a row is sent on with those
that come after it, and a task finds all orders that begin with one item: it counts what follows, keeps what
enough rows hold, and goes on from there. Only flat arrays are shuffled, however long a row or an order is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _longer(start: list[int], items: np.ndarray, row: np.ndarray, code: np.ndarray, step: np.ndarray,
            min_rows: int, max_length: int | None) -> Iterator[tuple[list[int], int]]:
    """The orders that begin with ``start`` and are longer, with their numbers of rows.

    ``row``, ``code`` (an index of ``items``) and ``step`` describe what comes after ``start``, in order for each row.
    """
    n = np.bincount(code, minlength=len(items))
    often = n >= min_rows
    items, n = items[often], n[often]
    yield from ((start + [item], count) for item, count in zip(items.tolist(), n.tolist()))
    if not len(items) or len(start) + 1 == max_length:
        return
    # Whatever is too rare here is too rare in every longer order.
    kept = often[code]
    row, code, step = row[kept], (np.cumsum(often) - 1)[code[kept]], step[kept]
    end = np.searchsorted(row, row, "right")
    found = np.split(np.argsort(code, kind="stable"), np.cumsum(n)[:-1])
    for item, at in zip(items.tolist(), found):
        left = end[at] - at - 1
        if np.count_nonzero(left) < min_rows:
            continue
        after = np.arange(left.sum()) + np.repeat(at + 1 - (np.cumsum(left) - left), left)
        after = after[step[after] > np.repeat(step[at], left)]
        yield from _longer(start + [item], items, row[after], code[after], step[after], min_rows, max_length)


def _orders_from_one_item(min_rows: int, max_length: int | None) -> Callable[[pa.Table], pa.Table]:
    def run(part: pa.Table) -> pa.Table:
        after, later = (part.column(name).combine_chunks() for name in ("after", "later"))
        row = pc.list_parent_indices(after).to_numpy()
        items, code = np.unique(pc.list_flatten(after).to_numpy(), return_inverse=True)
        step = np.cumsum(pc.list_flatten(later).to_numpy(zero_copy_only=False))
        # What stands at the same place as the first item has no order with it.
        sizes = pc.list_value_length(after).to_numpy()
        before = np.concatenate([[0], step])[np.cumsum(sizes) - sizes]
        kept = step > before[row]
        found = list(_longer([part.column("item")[0].as_py()], items, row[kept], code[kept], step[kept], min_rows, max_length))
        return pa.table({"items": pa.array([items for items, _ in found], pa.list_(pa.int64())), "rows": pa.array([n for _, n in found], pa.int64())})

    return run


def frequent_orders(entries: DataFrame, min_rows: int, max_length: int | None = None) -> DataFrame:
    """``items, rows``: every order of two or more items in which at least ``min_rows`` rows hold them.

    ``entries`` has one row per (row, item), with the item's ``place``, which can be of any type that sorts. Items
    at equal places of a row have no order. Others may stand between the items of an order.
    """
    frequent = entries.groupBy("item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    rows = (entries.join(frequent, "item", "left_semi").groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("place", "item"))).alias("_e")).where(F.size("_e") > 1))
    later = F.transform("_e", lambda e, i: (i == 0) | (e["place"] != F.get("_e", i - 1)["place"]))
    each = rows.select(F.col("_e.item").alias("_items"), later.alias("_later")).select("_items", "_later", F.posexplode("_items").alias("_at", "item"))
    rest = [F.slice(c, F.col("_at") + 2, F.size("_items")).alias(name) for c, name in (("_items", "after"), ("_later", "later"))]
    return (each.where(F.col("_at") + 1 < F.size("_items")).select("item", *rest)
            .groupBy("item").applyInArrow(_orders_from_one_item(min_rows, max_length), "items array<bigint>, rows long"))
