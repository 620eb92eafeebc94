"""Landing-area loads against a plain-Python reading of the same lines, and restart safety."""

from __future__ import annotations

import csv
import io
import os
import re

import pytest

from reelscope import jobs
from reelscope.plans import loading
from reelscope.sources.landing import load_movie_lines, load_rating_lines
from tests.conftest import assert_same_rows, data_root, duckdb_frame

INT = re.compile(r"^[+-]?[0-9]+$")


def _to_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t) if INT.match(t) else None


def _python_load(lines, prefix, width):
    out = []
    for file, line_no, line in lines:
        if not file.rsplit("/", 1)[-1].startswith(prefix) or line_no == 1:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        fields = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True))
        fields = [f if f != "" else None for f in fields] + [None] * width
        out.append((file, line_no, fields[:width]))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(spark, request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} tables not present")
    df = spark.read.parquet(os.path.join(folder, "export_lines.parquet"))
    return df, [tuple(r) for r in df.collect()], folder


def test_movie_load_matches_python_csv(landing):
    df, raw, _ = landing
    expected = []
    for file, line_no, (mid, title, genres) in _python_load(raw, "movies", 3):
        if _to_int(mid) is not None:
            expected.append((file, line_no, _to_int(mid), title, genres))
    got = [tuple(r) for r in load_movie_lines(df).rows.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_rating_load_matches_python_csv(landing):
    df, raw, _ = landing
    expected = []
    for file, line_no, (u, m, r, t) in _python_load(raw, "ratings", 4):
        if None not in (_to_int(u), _to_int(m), _to_int(t)):
            expected.append((file, line_no, _to_int(u), _to_int(m), r, _to_int(t)))
    got = [tuple(r) for r in load_rating_lines(df).rows.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_rating_load_matches_reference_sql(spark):
    tables = os.path.join(data_root(), "sf0.01")
    assert_same_rows(jobs.load_rating_export(spark, tables), duckdb_frame(tables, loading.LOAD_RATING_EXPORT_SQL))


def test_quarantine_holds_every_unloaded_line(landing):
    df, _, _ = landing
    loaded = load_rating_lines(df)
    lines = loaded.rows.count() + loaded.quarantine.select("file", "line_no", "line").distinct().count()
    assert loaded.quarantine.where("reason = 'bad_movie'").count() > 0
    assert lines > loaded.rows.count()


def test_incremental_load_is_the_same_however_run(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.01")
    once = jobs.incremental_export_load(spark, tables, out_dir=f"{scratch_dir}/once")
    drops = sorted(r[0] for r in once.selectExpr("regexp_extract(file, 'landing/([^/]+)/', 1)").distinct().collect())
    for d in drops:
        stepwise = jobs.incremental_export_load(spark, tables, out_dir=f"{scratch_dir}/step", drops=[d])
    rerun = jobs.incremental_export_load(spark, tables, out_dir=f"{scratch_dir}/once")
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in stepwise.collect())
    assert a == sorted(tuple(r) for r in rerun.collect())
    assert once.count() == once.select("file", "line_no").distinct().count()
    direct = jobs.load_rating_export(spark, tables).dropDuplicates(["file", "line_no"])
    assert a == sorted(tuple(r) for r in direct.collect())


@pytest.mark.parametrize("stopped_at", ["quarantine", "ratings", "half of the files"])
def test_incremental_load_survives_a_stop(spark, scratch_dir, monkeypatch, stopped_at):
    tables_dir = os.path.join(data_root(), "sf0.01")
    root = f"{scratch_dir}/stopped"
    first = spark.read.parquet(f"{tables_dir}/export_lines.parquet").selectExpr(
        "min(regexp_extract(file, 'landing/([^/]+)/', 1))").first()[0]
    before = jobs.incremental_export_load(spark, tables_dir, out_dir=root, drops=[first]).count()
    write = loading.write_by_file

    def stop(rows, path):
        if path.endswith("/ratings") and stopped_at == "half of the files":
            write(rows.where("file < 'landing/2026-11-15'"), path)
        if path.endswith("/ratings") or stopped_at == "quarantine":
            raise RuntimeError("stopped")
        write(rows, path)

    monkeypatch.setattr(loading, "write_by_file", stop)
    with pytest.raises(RuntimeError):
        jobs.incremental_export_load(spark, tables_dir, out_dir=root)
    monkeypatch.setattr(loading, "write_by_file", write)
    left = loading.loaded_ratings(spark, root).count()
    assert 0 < before < left if stopped_at == "half of the files" else 0 < before == left
    restarted = jobs.incremental_export_load(spark, tables_dir, out_dir=root)
    fresh = jobs.incremental_export_load(spark, tables_dir, out_dir=f"{scratch_dir}/fresh")
    assert sorted(tuple(r) for r in restarted.collect()) == sorted(tuple(r) for r in fresh.collect())
    quarantined = [sorted(map(repr, spark.read.parquet(f"{folder}/quarantine").collect())) for folder in (root, f"{scratch_dir}/fresh")]
    assert quarantined[0] == quarantined[1] and quarantined[0]


def test_latest_catalogue_last_version_wins(spark, landing):
    df, raw, folder = landing
    movies = spark.read.parquet(os.path.join(folder, "movies.parquet"))
    expected = {r["movieId"]: (r["title"], r["genres"], "catalogue") for r in movies.collect()}
    rows = []
    for file, line_no, (mid, title, genres) in _python_load(raw, "movies", 3):
        if _to_int(mid) is not None:
            date = re.search(r"landing/([^/]+)/", file).group(1)
            rows.append(((date, file, line_no), _to_int(mid), title, genres, file))
    for _, mid, title, genres, file in sorted(rows, key=lambda x: x[0]):
        expected[mid] = (title, genres, file)
    got = loading.latest_movie_catalogue(movies, load_movie_lines(df).rows).collect()
    assert {r["movieId"]: (r["title"], r["genres"], r["source"]) for r in got} == expected


def test_incremental_load_matches_reference_sql(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.01")
    got = jobs.incremental_export_load(spark, tables, out_dir=f"{scratch_dir}/inc")
    assert_same_rows(got, duckdb_frame(tables, loading.INCREMENTAL_EXPORT_LOAD_SQL))
