"""File I/O jobs agree with their reference SQL on the sf0.01 exports."""

from __future__ import annotations

import pytest

from fleetscope.plans import io_jobs
from tests.compare import assert_same_rows

JOBS = {
    "io_stamp_snapshot": io_jobs.io_stamp_snapshot,
    "io_file_metrics": io_jobs.io_file_metrics,
    "resolve_interval": io_jobs.resolve_interval_job,
    "snapshot_at": io_jobs.snapshot_at_job,
    "io_new_files": io_jobs.io_new_files,
    "io_counter_deltas": io_jobs.io_counter_deltas,
    "io_interval_activity": io_jobs.io_interval_activity,
    "io_latency_report": io_jobs.io_latency_report,
    "io_latency_by_database": io_jobs.io_latency_by_database,
    "io_drive_summary": io_jobs.io_drive_summary,
    "io_latency_hourly": io_jobs.io_latency_hourly,
    "io_restart_detection": io_jobs.io_restart_detection,
    "database_growth_rate": io_jobs.database_growth_rate,
    "io_latency_weekly_baseline": io_jobs.io_latency_weekly_baseline,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    assert_same_rows(df, io_jobs.ORACLE_SQL[name], sf001, rel=1e-6)
