"""The database sink: one batched keyed-replace statement set and one commit per partition."""

from __future__ import annotations

import json
import os

import pytest

from reelscope.sinks.database import replace_statement, upsert_database


class RecordingConnection:
    """A stand-in DB-API connection, made up for the test, that logs what it is asked to run."""

    def __init__(self, log_path):
        self.log_path = log_path
        self.pending = []

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        if any(r[1] == "refuse" for r in rows):
            raise ValueError("row refused")
        self.pending.append((statement, [list(r) for r in rows]))

    def commit(self):
        with open(self.log_path, "a") as out:
            for statement, rows in self.pending:
                out.write(json.dumps({"statement": statement, "rows": rows}) + "\n")
        self.pending = []

    def rollback(self):
        self.pending = []

    def close(self):
        pass


def test_replace_statement_dialects():
    assert replace_statement("t", ["a", "b"]) == "REPLACE INTO t (a, b) VALUES (%s, %s)"
    assert replace_statement("t", ["a"], "sqlite", "?") == "INSERT OR REPLACE INTO t (a) VALUES (?)"


def test_partitions_write_batches_and_commit(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log.jsonl")
    df = spark.createDataFrame([(i, f"m{i}") for i in range(25)], "movieId long, title string").repartition(3)
    upsert_database(df, lambda: RecordingConnection(log), "films", ["movieId", "title"], batch_size=4)
    records = [json.loads(line) for line in open(log)]
    assert {r["statement"] for r in records} == {"REPLACE INTO films (movieId, title) VALUES (%s, %s)"}
    written = sorted(row[0] for r in records for row in r["rows"])
    assert written == list(range(25))
    assert max(len(r["rows"]) for r in records) <= 4


def test_refused_row_fails_the_job(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log.jsonl")
    df = spark.createDataFrame([(1, "ok"), (2, "refuse")], "movieId long, title string").coalesce(1)
    with pytest.raises(Exception):
        upsert_database(df, lambda: RecordingConnection(log), "films", ["movieId", "title"])
    assert not os.path.exists(log)
