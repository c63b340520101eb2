"""The memory collector's distribution history round-trips: what it returns is the
distribution of every collection after the retention cutoff (rows at or before
``now`` minus the retention days go), and running it again over the same exports
adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fleetscope.plans import memory_jobs

NOW, DAYS = "2026-10-15 00:00:00", 7
COLS = ["server_id", "collected_at", "row_no", "counter_name", "memory_mb"]


def test_history_round_trip_and_replay(spark, sf001):
    cutoff = dt.datetime(2026, 10, 8, 0, 0)
    want = sorted(
        tuple(r) for r in memory_jobs.memory_distribution(spark, sf001)
        .where(F.col("collected_at") > F.lit(cutoff)).select(*COLS).collect()
    )
    base = os.path.join(tempfile.mkdtemp(prefix="run-"), "memory_history")
    first = sorted(tuple(r) for r in memory_jobs.memory_snapshot_history(
        spark, sf001, now=NOW, retention_days=DAYS, history_dir=base).select(*COLS).collect())
    again = sorted(tuple(r) for r in memory_jobs.memory_snapshot_history(
        spark, sf001, now=NOW, retention_days=DAYS, history_dir=base).select(*COLS).collect())
    assert want and first == want
    assert again == want
