"""Optional behaviours: counting distinct waiters, matching deltas by name,
resolving schema-less references, stamping a run."""

from __future__ import annotations

import datetime as dt
from fleetscope.operators.snapshots import stamp_snapshot
from fleetscope.plans import memory_jobs
from tests.rows import table, ts


def test_health_changes_matched_by_name(spark, sf0001):
    """Matching by name finds all that matching by position does, and rows that moved."""
    key = lambda r: (r.server_id, r.counter_name, r.start_value, r.end_value, r.delta)
    by_name = memory_jobs.memory_health_delta(spark, sf0001, match="name")
    assert {key(r) for r in memory_jobs.memory_health_delta(spark, sf0001).collect()} <= {key(r) for r in by_name.collect()}
    assert by_name.columns == memory_jobs.memory_health_delta(spark, sf0001).columns


def test_stamp_snapshot(spark):
    df = table(spark, "sessions", [dict(session_id=1, collected_at=ts("2024-01-01 10:00:41"))], server_id="s")
    assert stamp_snapshot(df, grain="minute").collect()[0].collected_at == dt.datetime(2024, 1, 1, 10, 0)
    assert stamp_snapshot(df, at="2024-02-02 02:02:02").collect()[0].collected_at == dt.datetime(2024, 2, 2, 2, 2, 2)
