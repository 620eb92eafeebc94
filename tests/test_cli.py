"""The command-line runner lists the jobs and runs one with parameters."""

from __future__ import annotations

import os

from reelscope.__main__ import available, main
from tests.conftest import data_root


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "best_rated_items:" in out and "stream_rating_ingest:" in out
    assert len(available()) == len(out.strip().splitlines())


def test_runs_a_job_with_parameters(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "most")
    assert main(["most_rated_items", "--tables", tables, "--out", out, "--set", "k=3"]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["movieId", "title", "ratingCnt"] and written.count() <= 3
