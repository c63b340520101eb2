"""Every job with reference SQL agrees with it (including table-writing and
streaming jobs, whose returned tables are compared)."""

from __future__ import annotations

import pytest

from fleetscope.plans import catalog_jobs, io_history_jobs, io_jobs, memory_jobs, session_jobs, stream_jobs
from tests.compare import assert_same_rows

JOBS = {
    "io_period_compare": io_history_jobs.io_period_compare,
    "io_collect_history": io_history_jobs.io_collect_history,
    "io_retention": io_history_jobs.io_retention,
    "io_stream_collect": stream_jobs.io_stream_collect,
    "io_interval_summary": io_jobs.io_interval_summary,
    "io_reset_aware_deltas": io_jobs.io_reset_aware_deltas,
    "io_latency_analyze": io_history_jobs.io_latency_analyze,
    "telemetry_ingest_validate": io_history_jobs.telemetry_ingest_validate,
    "distinct_hosts_approx": session_jobs.distinct_hosts_approx,
    "blocking_cycles": session_jobs.blocking_cycles,
    "work_status_stream": stream_jobs.work_status_stream,
    "statistics_update_plan": catalog_jobs.statistics_update_plan,
    "memory_config_stream": stream_jobs.memory_config_stream,
}

SQL = {**io_jobs.ORACLE_SQL, **session_jobs.ORACLE_SQL, **catalog_jobs.ORACLE_SQL, **memory_jobs.ORACLE_SQL,
       }


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), SQL[name], sf001, rel=1e-6)
