"""Structured Streaming jobs over the rating log.

* :func:`ingest` parses records, drops redeliveries (the earliest arrival
  wins), quarantines bad records and appends clean rows.
* :func:`maintain` keeps running totals (counts per movie, tag averages,
  per-movie score stats, hourly or windowed counts) of the ingested records: each
  micro-batch appends the totals of its new records, and readers add them up.

Exactly once: every micro-batch is written through ``foreachBatch`` into a
:class:`~reelscope.sinks.versioned.TableSet` whose commit records the batch
id, in the same atomic commit as the data. A batch replayed after a restart
(Spark re-runs the last uncommitted batch from its checkpoint) finds its id
already committed and writes nothing, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.sinks.versioned import TableSet
from reelscope.streaming.feed import (
    CLEAN_COLUMNS,
    RECORD_KEY,
    first_arrivals,
    parse_records,
    quarantine_reason,
)

def _already_done(tables: TableSet, batch_id: int) -> bool:
    return tables.meta().get("batch_id", -1) >= batch_id


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now through ``on_batch``, then stop (restartable)."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def lateness_seconds() -> Column:
    """Arrival minus event time in whole seconds, rounded down."""
    return F.floor((F.unix_micros("arrived_at") - F.unix_micros("event_time")) / 1_000_000).cast("long")


def offset_window(records: DataFrame) -> Column | None:
    """A filter on stored records that keeps only those a batch's records could repeat.

    A repeated record has the same log partition and offset as its first copy,
    so stored records below the batch's smallest offset in each log partition
    cannot match. The filter reaches the parquet scan: segments are sorted by log
    partition and offset and carry statistics of both, so a batch reads little of the history. One row per log partition is collected.
    """
    bounds = records.groupBy("topic", "part_no").agg(F.min("record_offset").alias("m")).collect()
    if not bounds:
        return None
    window = None
    for b in bounds:
        part = ((F.col("topic") == b["topic"]) if b["topic"] is not None else F.col("topic").isNull()) & \
            ((F.col("part_no") == b["part_no"]) if b["part_no"] is not None else F.col("part_no").isNull()) & \
            (F.col("record_offset") >= b["m"])
        window = part if window is None else window | part
    return window


Summary = Callable[[DataFrame], tuple[dict[str, DataFrame], dict[str, DataFrame]]]


def ingest_batch(tables: TableSet, summarise: Summary | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of :func:`ingest`.

    A copy is dropped if the stored one arrived at the same time or before. An earlier copy
    is appended as well, and readers take each record's earliest one.

    ``summarise`` derives further tables, to append and to replace, in the same commit. It gets the
    appended clean records with ``_known`` (an earlier batch held a copy) and ``_before`` (when that arrived).
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if _already_done(tables, batch_id):
            return
        candidates = first_arrivals(parse_records(batch)).persist()
        window = offset_window(candidates)
        stored = [seen.where(window).select(*RECORD_KEY, "arrived_at") for seen in map(tables.read, ("clean", "quarantine"))
                  if seen is not None and window is not None]
        if stored:
            known = reduce(DataFrame.unionByName, stored).groupBy(*(F.col(c).alias(f"_{c}") for c in RECORD_KEY)).agg(
                F.min("arrived_at").alias("_before"), F.lit(True).alias("_known"))
            same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RECORD_KEY))
            firsts = (candidates.join(known, same, "left").drop(*(f"_{c}" for c in RECORD_KEY))
                      .where(F.col("_known").isNull() | (F.col("arrived_at") < F.col("_before"))))
        else:
            firsts = candidates.withColumns({"_before": F.lit(None).cast("timestamp"), "_known": F.lit(None).cast("boolean")})
        firsts = firsts.persist()
        clean = firsts.where("_ok").select("topic", *CLEAN_COLUMNS)
        bad = firsts.where("NOT _ok").select("topic", "part_no", "record_offset", "value", "arrived_at",
                                             quarantine_reason().alias("reason"))
        append, replace = summarise(firsts.where("_ok")) if summarise else ({}, {})
        tables.commit(append={"clean": clean.sortWithinPartitions("part_no", "record_offset"),
                              "quarantine": bad.sortWithinPartitions("part_no", "record_offset"), **append},
                      replace=replace, meta={"batch_id": batch_id})
        firsts.unpersist()
        candidates.unpersist()

    return on_batch


def ingest(stream: DataFrame, tables: TableSet, checkpoint: str) -> DataFrame:
    """Run the ingest over everything available and return the clean table."""
    run_until_caught_up(stream, ingest_batch(tables), checkpoint)
    clean = tables.read("clean")
    if clean is None:
        return stream.sparkSession.createDataFrame(
            [], "part_no int, record_offset bigint, userId bigint, movieId bigint, rating string, "
                "event_time timestamp, arrived_at timestamp")
    return first_arrivals(clean).select(*CLEAN_COLUMNS)


def add_up(totals: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the sum of each other column over the batches' totals."""
    return totals.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in totals.columns if c not in keys))


def fold(tables: TableSet, table: str, keys: list[str]) -> None:
    """Maintenance, to be run between two runs of the stream: replace all batches' totals by their sums."""
    totals = tables.read(table)
    if totals is not None:
        tables.commit(replace={table: add_up(totals, keys)}, meta=tables.meta())


def maintain(stream: DataFrame, tables: TableSet, table: str, keys: list[str], checkpoint: str,
             totals: Callable[[DataFrame], DataFrame], counts: Callable[[Column], Column] | None = None,
             derive: Callable[[DataFrame], dict[str, DataFrame]] | None = None) -> DataFrame | None:
    """Ingest everything available and keep running totals of the records; returns the current ones.

    ``totals`` sums up a batch's new records by ``keys``; every other column must be a sum or a count.
    The ingested table tells which records are new, so no state grows in the executors' memory.
    ``counts`` says from a record's earliest arrival whether it counts at all (None: each does).
    ``derive`` gives tables to replace after each batch, from the totals so far, in the same commit.
    """
    counts = counts or (lambda arrival: F.lit(True))

    def summarise(records: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        counted_before = F.coalesce(F.col("_known") & counts(F.col("_before")), F.lit(False))
        change = totals(records.where(counts(F.col("arrived_at")) & ~counted_before))
        if derive is None:
            return {table: change}, {}
        stored = tables.read(table)
        return {table: change}, derive(add_up(change if stored is None else stored.unionByName(change), keys))

    run_until_caught_up(stream, ingest_batch(tables, summarise), checkpoint)
    current = tables.read(table)
    return None if current is None else add_up(current, keys)
