"""Sums along packed links against a dense table of the same links."""

from __future__ import annotations

import numpy as np
import pytest

from reelscope.operators import links
from reelscope.operators.links import pack_links, pass_back, row_values


def test_sums_equal_a_dense_table(spark):
    rng = np.random.default_rng(4)
    held = rng.random((9, 12)) < 0.4
    held[0], held[:, 0] = True, True
    value, known = rng.random(held.shape), rng.random(12)
    table = spark.createDataFrame([(int(u), int(m) * 7, float(value[u, m])) for u, m in zip(*held.nonzero())], "row long, item long, value double")
    values = spark.createDataFrame([(m * 7, float(known[m])) for m in range(12)], "item long, known double")
    packed = pack_links(table, values.select("item"), links_per_pack=5, cells=40)
    assert packed.n_packs > 1 and packed.n_blocks > 1
    mean = lambda total, n: total / n
    for less in (False, True):
        rows = (np.where(held, value - known if less else known, 0)).sum(axis=1) / held.sum(axis=1)
        sums = np.where(held, value - rows[:, None] if less else rows[:, None], 0).sum(axis=0)
        assert dict(map(tuple, pass_back(packed, values, mean, less).collect())) == pytest.approx({m * 7: sums[m] for m in range(12)})
    assert {r.row: (r.n, r.value) for r in row_values(packed, values, mean, True).collect()} == {
        u: (held[u].sum(), pytest.approx(rows[u])) for u in range(9)}
