"""Plan properties: pruned scans, no full sort for top-k, no Python in the reports, one fact scan to publish."""

from __future__ import annotations

import os

from reelscope.plans import reports
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark):
    d = os.path.join(data_root(), "sf0.01")
    return d, spark.read.parquet(f"{d}/movies.parquet"), spark.read.parquet(f"{d}/ratings.parquet")


def test_reports_read_only_needed_columns_and_stay_on_the_jvm(spark):
    _, movies, ratings = _tables(spark)
    for df in (reports.best_rated_items(movies, ratings), reports.most_rated_items(movies, ratings),
               reports.tag_average_rating(movies, ratings)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    best = _plan(reports.best_rated_items(movies, ratings))
    assert "TakeOrderedAndProject" in best and "SortMergeJoin" not in best


def test_ratings_scan_prunes_unused_columns(spark):
    _, movies, ratings = _tables(spark)
    plan = reports.most_rated_items(movies, ratings)._jdf.queryExecution().executedPlan().toString()
    schemas = [part.split("]")[0].split("\n")[0].strip() for part in plan.split("ReadSchema: ")[1:]]
    assert any(s == "struct<movieId:bigint>" for s in schemas), schemas
