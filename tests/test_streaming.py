"""Streaming jobs: the results do not depend on how the log is cut into batches or restarted.

The log is split into several parquet files in arrival order, as a message
log lands; the streams read one file per batch, and the answers are compared
with a plain batch computation over the whole table.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelscope.functions.scores import score_number
from reelscope.functions.tags import explode_tags
from reelscope.plans import reports
from reelscope.streaming import queries
from reelscope.sinks.versioned import TableSet
from reelscope.streaming.feed import FEED_SCHEMA, RECORD_KEY, first_arrivals, parse_records
from reelscope.streaming.jobs import add_up, fold, ingest_batch
from tests.conftest import data_root

PARTS = 4


@pytest.fixture(scope="module")
def feed_dirs(spark, tmp_path_factory):
    tables = os.path.join(data_root(), "sf0.01")
    feed = spark.read.parquet(f"{tables}/rating_feed.parquet")
    ranked = feed.withColumn("_q", F.ntile(PARTS).over(Window.orderBy("arrived_at")))
    base = tmp_path_factory.mktemp("feed")
    folders = []
    for i in range(1, PARTS + 1):
        path = str(base / f"part{i}")
        ranked.where(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(path)
        folders.append(path)
    feed_log = str(base / "log")
    os.makedirs(feed_log)
    for i, folder in enumerate(folders):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(feed_log, f"{i:03d}-{name}"))
    return tables, feed_log, feed


def _brute_clean(feed):
    parsed = first_arrivals(parse_records(feed))
    return parsed.where("_ok")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_matches_batch_and_cut(spark, feed_dirs, tmp_path):
    tables, log, feed = feed_dirs
    cols = ["part_no", "record_offset", "userId", "movieId", "rating", "event_time", "arrived_at"]
    expected = _rows(_brute_clean(feed), cols)
    stepped = queries.stream_rating_ingest(spark, tables, out_dir=str(tmp_path / "a"), files_per_trigger=1,
                                           feed_path=log)
    whole = queries.stream_rating_ingest(spark, tables, out_dir=str(tmp_path / "b"))
    assert _rows(stepped, cols) == expected
    assert _rows(whole, cols) == expected
    assert stepped.count() == stepped.select(*RECORD_KEY[1:]).distinct().count()


def test_ingest_restart_does_not_double_load(spark, feed_dirs, tmp_path):
    tables, log, feed = feed_dirs
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    files = sorted(f for f in os.listdir(log) if f.endswith(".parquet"))
    for f in files[:2]:
        os.link(os.path.join(log, f), os.path.join(partial, f))
    out = str(tmp_path / "run")
    queries.stream_rating_ingest(spark, tables, out_dir=out, files_per_trigger=1, feed_path=partial)
    queries.stream_rating_ingest(spark, tables, out_dir=out, files_per_trigger=1, feed_path=partial)
    for f in files[2:]:
        os.link(os.path.join(log, f), os.path.join(partial, f))
    resumed = queries.stream_rating_ingest(spark, tables, out_dir=out, files_per_trigger=1, feed_path=partial)
    cols = ["part_no", "record_offset", "userId", "movieId", "rating", "arrived_at"]
    assert _rows(resumed, cols) == _rows(_brute_clean(feed), cols)


def test_movie_counts_and_tag_average(spark, feed_dirs, tmp_path):
    tables, log, feed = feed_dirs
    clean = _brute_clean(feed)
    counts = queries.stream_movie_counts(spark, tables, out_dir=str(tmp_path / "c"), files_per_trigger=1,
                                         feed_path=log)
    expected = clean.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratingCnt"))
    assert _rows(counts, ["movieId", "ratingCnt"]) == _rows(expected, ["movieId", "ratingCnt"])

    movies = spark.read.parquet(f"{tables}/movies.parquet")
    tags = explode_tags(movies.select("movieId", "genres"), "genres", "genres")
    exp_tags = (clean.join(tags, "movieId").groupBy("genres")
                .agg(F.count(F.lit(1)).alias("pairs"), F.avg(score_number("rating")).alias("avgRating")))
    got = queries.stream_tag_average(spark, tables, out_dir=str(tmp_path / "t"), files_per_trigger=1,
                                     feed_path=log)
    g = {r["genres"]: (r["pairs"], repr(round(r["avgRating"], 9)) if r["avgRating"] is not None else None)
         for r in got.collect()}
    e = {r["genres"]: (r["pairs"], repr(round(r["avgRating"], 9)) if r["avgRating"] is not None else None)
         for r in exp_tags.collect()}
    assert g == e


def test_best_rated_and_hourly_counts(spark, feed_dirs, tmp_path):
    tables, log, feed = feed_dirs
    clean = _brute_clean(feed)
    movies = spark.read.parquet(f"{tables}/movies.parquet")
    got = queries.stream_best_rated(spark, tables, min_count=20, out_dir=str(tmp_path / "b"),
                                    files_per_trigger=1, feed_path=log)
    expected = reports.best_rated_items(movies, clean.select("movieId", "rating"), min_count=20, k=10)
    assert [r["movieId"] for r in got.orderBy(F.desc("avgRating"), "movieId").collect()] == \
           [r["movieId"] for r in expected.orderBy(F.desc("avgRating"), "movieId").collect()]
    hourly = queries.stream_hourly_counts(spark, tables, out_dir=str(tmp_path / "h"), files_per_trigger=1,
                                          feed_path=log)
    exp = clean.groupBy("movieId", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"))
    assert _rows(hourly, ["movieId", "hour", "rows"]) == _rows(exp, ["movieId", "hour", "rows"])


def test_late_arrivals(spark, feed_dirs, tmp_path):
    tables, log, feed = feed_dirs
    clean = _brute_clean(feed)
    late = queries.stream_late_arrivals(spark, tables, limit=3600, out_dir=str(tmp_path / "l"),
                                        files_per_trigger=1, feed_path=log)
    lateness = F.floor(F.unix_micros("arrived_at") / 1_000_000 - F.unix_seconds("event_time"))
    expected = clean.where(lateness > 3600)
    assert _rows(late, ["part_no", "record_offset"]) == _rows(expected, ["part_no", "record_offset"])
    assert late.where("lateness <= 3600").count() == 0


def test_windowed_counts_never_exceed_hourly(spark, feed_dirs, tmp_path):
    tables, log, _ = feed_dirs
    windows = queries.stream_windowed_counts(spark, tables, out_dir=str(tmp_path / "w"), files_per_trigger=1,
                                             feed_path=log)
    hourly = queries.stream_hourly_counts(spark, tables, out_dir=str(tmp_path / "h"), feed_path=log)
    joined = windows.join(hourly.withColumnRenamed("hour", "window_start").withColumnRenamed("rows", "all"),
                          ["movieId", "window_start"], "left")
    assert joined.where("all IS NULL OR rows > all").count() == 0


def test_totals_go_on_after_a_restart_and_a_fold(spark, feed_dirs, tmp_path):
    tables, log, feed = feed_dirs
    landed, out = str(tmp_path / "landed"), str(tmp_path / "run")
    os.makedirs(landed)
    expected = _rows(_brute_clean(feed).groupBy("movieId").count(), ["movieId", "count"])
    for name in sorted(f for f in os.listdir(log) if f.endswith(".parquet")):
        os.link(os.path.join(log, name), os.path.join(landed, name))
        counts = queries.stream_movie_counts(spark, tables, out_dir=out, feed_path=landed)
        before = _rows(counts, ["movieId", "ratingCnt"])
        fold(TableSet(spark, f"{out}/tables"), "counts", ["movieId"])
        again = queries.stream_movie_counts(spark, tables, out_dir=out, feed_path=landed)
        assert _rows(again, ["movieId", "ratingCnt"]) == before
    assert before == expected
    assert len(TableSet(spark, f"{out}/tables").state()["counts"]) == 1


def test_a_replayed_batch_counts_once(spark, scratch_dir):
    tables = TableSet(spark, f"{scratch_dir}/tables")
    count = lambda records: ({"counts": records.where("_known IS NULL").groupBy("movieId").count()}, {})
    on_batch = ingest_batch(tables, count)
    batch = _records(spark, (1, "7,8,4.0,1793577600", 9), (2, "7,8,3.0,1793577600", 9))
    for batch_id in (0, 0, 1):
        on_batch(batch, batch_id)
    assert [tuple(r) for r in add_up(tables.read("counts"), ["movieId"]).collect()] == [(8, 2)]


def test_sessions_hold_each_record_once(spark, scratch_dir):
    # Two sessions of one user; the third record comes twice, and the last only moves the watermark.
    start = 1793577600
    rows = [(1, f"7,8,4.0,{start}", 1), (2, f"7,9,4.0,{start + 60}", 1), (3, f"7,8,4.0,{start + 7200}", 3),
            (3, f"7,8,4.0,{start + 7200}", 4), (4, f"5,8,4.0,{start + 86400}", 5)]
    for row in rows:
        _records(spark, row).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log")
    found = queries.stream_user_sessions(spark, scratch_dir, out_dir=f"{scratch_dir}/out", feed_path=f"{scratch_dir}/log")
    assert sorted((r.userId, r.rows, r.movies) for r in found.collect()) == [(7, 1, 1), (7, 2, 2)]


@pytest.mark.parametrize("name,sql", [
    ("stream_rating_ingest", queries.STREAM_RATING_INGEST_SQL),
    ("stream_movie_counts", queries.STREAM_MOVIE_COUNTS_SQL),
    ("stream_hourly_counts", queries.STREAM_HOURLY_COUNTS_SQL),
    ("stream_late_arrivals", queries.STREAM_LATE_ARRIVALS_SQL),
    ("stream_tag_average", queries.STREAM_TAG_AVERAGE_SQL),
    ("stream_best_rated", queries.STREAM_BEST_RATED_SQL),
])
def test_stream_results_match_reference_sql(spark, tmp_path, name, sql):
    from tests.conftest import assert_same_rows, duckdb_frame
    tables = os.path.join(data_root(), "sf0.01")
    got = getattr(queries, name)(spark, tables, out_dir=str(tmp_path / name))
    assert_same_rows(got, duckdb_frame(tables, sql))


def _records(spark, *rows):
    """Log records made up for the test: offset, value and hour of arrival on one day."""
    return spark.createDataFrame([("ratings", 0, o, None, v, datetime.datetime(2026, 11, 2, h)) for o, v, h in rows], FEED_SCHEMA)


def test_ingest_survives_batches_without_bad_or_new_records(spark, scratch_dir):
    tables = TableSet(spark, f"{scratch_dir}/tables")
    on_batch = ingest_batch(tables)
    good = (1, "7,8,4.0,1793577600", 9)
    on_batch(_records(spark, good), 0)
    on_batch(_records(spark, good), 1)
    on_batch(_records(spark, (2, "7,9,3.0,1793577600", 10), (3, f"7,9,3.0,{10**17}", 10)), 2)
    on_batch(_records(spark, (1, "7,8,4.0,1793577600", 3)), 3)
    clean = first_arrivals(tables.read("clean")).collect()
    assert {(r.record_offset, r.arrived_at.hour) for r in clean} == {(1, 3), (2, 10)}
    assert [(r.record_offset, r.reason) for r in tables.read("quarantine").collect()] == [(3, "bad_field")]


def test_late_records_leave_the_windows_however_the_log_is_cut(spark, scratch_dir):
    # 1793577600 is 2026-11-02 00:00 UTC; the window ends at 01:00 and records may arrive until 03:00.
    rows = [(1, "7,8,4.0,1793577600", 0), (2, "7,8,4.0,1793577601", 2), (3, "7,8,4.0,1793577602", 4)]
    _records(spark, *rows).coalesce(1).write.parquet(f"{scratch_dir}/one")
    for row in rows:
        _records(spark, row).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/many")
    for cut in ("one", "many"):
        found = queries.stream_windowed_counts(spark, scratch_dir, out_dir=f"{scratch_dir}/out-{cut}", files_per_trigger=1,
                                               feed_path=f"{scratch_dir}/{cut}").collect()
        assert [(r.movieId, r.rows) for r in found] == [(8, 2)]


def test_a_record_counts_once_its_timely_copy_is_read(spark, scratch_dir):
    # The copy that is read first arrived too late for the window; the earlier one didn't.
    rows = [(1, "7,8,4.0,1793577600", 9), (1, "7,8,4.0,1793577600", 1), (1, "7,8,4.0,1793577600", 0)]
    for i, row in enumerate(rows):
        _records(spark, row).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log")
        found = queries.stream_windowed_counts(spark, scratch_dir, out_dir=f"{scratch_dir}/out", feed_path=f"{scratch_dir}/log")
        assert [r.rows for r in found.collect()] == ([1] if i else [])
