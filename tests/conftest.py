"""Shared fixtures: one local Spark session and the sample data folders.

The sample tables live in the folder named by the TEST_DATA_DIR environment
variable, which holds the sf0.001, sf0.01 and sf0.1 folders.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelscope-test-")
    session = (SparkSession.builder.master("local[8]")
               .appName("reelscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="reelscope-case-")


TABLES = ["movies", "ratings", "rating_feed", "export_lines", "stored_best_rated",
          "stored_tag_average", "stored_most_rated"]


def duckdb_frame(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB with the folder's tables as views."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (5, v)
    if isinstance(v, (float, int, decimal.Decimal)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return (1, "nan")
        return (2, f)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (3, v)
    return (4, v)


def rows_of(names: list[str], rows: list[tuple], columns: list[str]) -> list[tuple]:
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]],
                     columns: list[str] | None = None, rel_tol: float = 1e-9):
    columns = columns or list(spark_df.columns)
    got = spark_df.collect()
    g = rows_of(list(spark_df.columns), [tuple(r) for r in got], columns)
    e = rows_of(expected[0], expected[1], columns)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    g.sort(key=_sort_key)
    e.sort(key=_sort_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if x[0] == 2 and y[0] == 2:
                assert math.isclose(x[1], y[1], rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


def _sort_key(row):
    return tuple((t, round(v, 6) if t == 2 else v) if t != 3 else (t, v.isoformat()) for t, v in row)
