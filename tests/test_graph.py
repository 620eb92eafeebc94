"""Connected components against a plain union-find over the same edges."""

from __future__ import annotations

import os

import numpy as np
import pytest

from reelscope.operators.graph import connected_components
from reelscope.plans.graph import central_movies, rating_graph_components
from tests.conftest import data_root


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_on_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(1, i) for i in range(200, 260)]
    loose = [(500, 501), (502, 503), (503, 500)]
    edges = chain + hub + loose
    got = {r["node"]: r["component"]
           for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == _union_find(edges)


def test_rating_graph_matches_union_find(spark):
    ratings = spark.read.parquet(os.path.join(data_root(), "odd", "ratings.parquet"))
    rows = ratings.where("movieId IS NOT NULL").select("userId", "movieId").distinct().collect()
    roots = _union_find([(2 * r[0] + 1, 2 * r[1]) for r in rows])
    groups = {}
    for node, root in roots.items():
        groups.setdefault(root, []).append(node)
    want = {}
    for members in groups.values():
        movies = [n // 2 for n in members if n % 2 == 0]
        users = [n for n in members if n % 2 == 1]
        for m in movies:
            want[m] = (min(movies), len(movies), len(users))
    got = {r["movieId"]: (r["component"], r["movies"], r["users"])
           for r in rating_graph_components(ratings).collect()}
    assert got == want


def test_rating_graph_keeps_large_ids(spark):
    big = 2 ** 60 + 1
    ratings = spark.createDataFrame([(5, big), (5, big + 2), (6, 7)], "userId long, movieId long")
    assert {tuple(r) for r in rating_graph_components(ratings).collect()} == {(big, big, 2, 1), (big + 2, big, 2, 1), (7, 7, 1, 1)}


def test_central_movies_equal_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    # Made-up ratings: movie 0 is rated by all, the others by few.
    links = {(u, 0) for u in range(30)} | {(int(u), int(m)) for u, m in zip(rng.integers(0, 30, 60), rng.integers(1, 12, 60))}
    movies = sorted({m for _, m in links})
    step = np.zeros((30 + len(movies),) * 2)
    for u, m in links:
        step[u, 30 + movies.index(m)] = step[30 + movies.index(m), u] = 1
    step /= step.sum(axis=0)
    rank = np.linalg.solve(np.eye(len(step)) - 0.85 * step, np.full(len(step), 0.15 / len(step)))[30:]
    ratings = spark.createDataFrame([*links, *links, (1, None)], "userId long, movieId long")
    found = {r.movieId: r for r in central_movies(ratings, tol=1e-9).collect()}
    assert [found[m].centrality for m in movies] == pytest.approx((rank / rank.sum()).tolist(), abs=1e-7)
    assert found[0].raters == 30 and len(found) == len(movies)
    assert central_movies(ratings.limit(0)).count() == 0
