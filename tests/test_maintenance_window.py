"""Hand-worked plans of a maintenance window."""

from __future__ import annotations

import pytest

from fleetscope.operators import maintenance_window, work_events
from tests.rows import table, ts

WORKLIST = "server_id string, database_name string, work_id int, schema_name string, object_name string, stat_name string"


def _plan(spark, items, shares=(), events=(), **options):
    worklist = spark.createDataFrame([("srv", db, k, "dbo", "t", stat) for db, k, stat in items], WORKLIST)
    known = spark.createDataFrame([("srv", db, "dbo", "t", stat, share) for db, stat, share in shares],
                                  "server_id string, database_name string, schema_name string, object_name string, stat_name string, mod_ratio double")
    rows = [dict(event_id=k, database_name=db, object_name="t", stat_name=stat, phase=phase, event_time=ts(f"2024-01-01 {at}"))
            for k, (db, stat, phase, at) in enumerate(events)]
    status = work_events.maintenance_status(table(spark, "work_events", rows, server_id="srv", schema_name="dbo"))
    found = maintenance_window.maintenance_window_plan(worklist, known, status, **options)
    return {(r.database_name, r.stat_name): (r.expected_ms, r.reader, r.start_ms, r.end_ms, r.fits) for r in found.collect()}


def test_most_modified_first_to_the_reader_free_earliest(spark):
    events = [("a", "s1", "start", "00:00:00"), ("a", "s1", "finish", "00:01:30"),
              ("a", "s2", "start", "00:00:00"), ("a", "s2", "finish", "00:00:30.001"),
              ("a", "s3", "start", "00:00:00")]  # still running: expected to take the mean
    found = _plan(spark, [("a", 1, "s1"), ("a", 2, "s2"), ("a", 3, "s3"), ("a", 4, "s4"), ("b", 1, "s1")],
                  [("a", "s3", 0.5), ("a", "s2", 0.9), ("a", "s1", 0.5), ("a", "s4", None)], events, window_minutes=2, readers=2)
    assert found == {
        ("a", "s2"): (30_001, 1, 0, 30_001, True),
        ("a", "s1"): (90_000, 2, 0, 90_000, True),  # before s3 by its number
        ("a", "s3"): (60_001, 1, 30_001, 90_002, True),  # the mean, 60,000.5 ms, rounds up
        ("a", "s4"): (60_001, 2, 90_000, 150_001, False),  # unknown share: last, and too late
        ("b", "s1"): (60_000, 1, 0, 60_000, True),  # another database has its own readers
    }


def test_long_queues_pass_in_batches(spark):
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = _plan(spark, [("a", k, f"s{k}") for k in range(1, 51)], readers=3, window_minutes=16)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == {("a", f"s{k + 1}"): (60_000, k % 3 + 1, k // 3 * 60_000, (k // 3 + 1) * 60_000, k // 3 < 16) for k in range(50)}


def test_finish_before_start_takes_no_time_and_no_items_give_no_plan(spark):
    events = [("a", "s1", "start", "00:01:00"), ("a", "s1", "finish", "00:00:00")]
    assert _plan(spark, [("a", 1, "s1"), ("a", 2, "s2")], events=events, window_minutes=0) == {
        ("a", "s1"): (0, 1, 0, 0, True), ("a", "s2"): (0, 1, 0, 0, True)}
    assert _plan(spark, []) == {}
    with pytest.raises(ValueError):
        _plan(spark, [], readers=0)
