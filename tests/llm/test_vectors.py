"""Vector links and exact search against plain numpy."""

import numpy as np
from pyspark.sql import functions as F

from reelscope.llm.top_matches import inner_products, top_matches
from reelscope.llm.vector_links import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, part int"


def rows_with_near_copies(seed=0):
    rng, rows = np.random.default_rng(seed), []
    for c in range(60):
        centre = rng.standard_normal(16)
        for _ in range(rng.integers(1, 8)):
            v = centre + rng.standard_normal(16) * rng.choice([0, .05, .2, .3])
            rows.append((len(rows), v.astype(np.float32).tolist(), int(c % 3), 0))
    return rows


ODD = [(900, None, 1, 0), (901, [], 1, 0), (902, [0.0] * 16, 1, 0), (903, [float("nan")] * 16, 1, 0), (904, [1.0] * 15 + [None], 1, 0),
       (905, [1.0] * 16, None, 0), (906, [1.0] * 16, None, 0), (907, [float("inf")] * 16, 1, 0), (908, [1.0, 2.0], 1, 0)]


def test_links_match_all_pairs(spark):
    rows = rows_with_near_copies()
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + ODD, SCHEMA), recall=0.9999, part_rows=20).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(close, False)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.minimum(root, np.where(close, root[None, :], len(rows)).min(1))
    assert sum(found[i].n_links for i in range(len(rows))) == close.sum()
    assert [found[i].component_id for i in range(len(rows))] == root.tolist()
    assert all(found[i].kept == (found[i].component_id == i) for i in found)
    assert all(found[r[0]].n_links == 0 and found[r[0]].component_id == r[0] for r in ODD)


def test_large_groups_of_copies(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal(16)
    rows = [(i, (base if i % 2 else base + rng.standard_normal(16) * .01).astype(np.float32).tolist(), 1, 0) for i in range(300)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), part_rows=32).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(299, 0)}
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_top_matches(spark):
    rows = rows_with_near_copies(2)
    rows += [(len(rows) + i, r[1], 0, 0) for i, r in enumerate(rows[:40])]  # ties
    found = top_matches(spark.createDataFrame(rows + ODD, SCHEMA), F.col("vec_id") % 10 == 0, k=5, queries_in_tile=7, rows_in_tile=50).collect()
    whole = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64)
    expected = []
    for q in range(0, len(rows), 10):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(rows)) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    assert sorted(tuple(r) for r in found if r.query_id < 900) == expected
    assert top_matches(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_inner_products_beyond_double_precision():
    a, b = np.array([[2**31 + 1, 3]]), np.array([[2**30 + 1, 5]])
    assert inner_products(a, b)[0, 0] == (2**31 + 1) * (2**30 + 1) + 15
