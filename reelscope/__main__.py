"""Command line: run one job over a table folder and write its result.

    spark-submit --py-files reelscope.zip reelscope/__main__.py best_rated_items \\
        --tables hdfs:///ml --out hdfs:///out/best --set min_count=5000 --set k=10
    python -m reelscope --list

Jobs are the functions of :mod:`reelscope.jobs` and :mod:`reelscope.streaming.queries`.
Without ``--out`` the first rows are shown instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelscope import jobs
from reelscope.streaming import queries as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and params[:2] == ["spark", "tables_dir"] and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelscope", description="Run a reelscope job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding the parquet tables")
    parser.add_argument("--out", help="parquet path for the result (must not exist)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error("name a listed job and give --tables")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"reelscope-{args.job}").getOrCreate()
    params = dict(item.split("=", 1) for item in args.set)
    result = registry[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
