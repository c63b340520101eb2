"""Blocking, workload and temporary-space jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from fleetscope.plans import session_jobs
from tests.compare import assert_same_rows

JOBS = {
    "blocking_culprit_statements": session_jobs.blocking_culprit_statements,
    "login_workload_hourly": session_jobs.login_workload_hourly,
    "active_requests": session_jobs.active_requests,
    "idle_blockers": session_jobs.idle_blockers,
    "blocking_participants": session_jobs.blocking_participants,
    "blocking_closure": session_jobs.blocking_closure,
    "blocking_report": session_jobs.blocking_report,
    "blocking_leaders": session_jobs.blocking_report,
    "blocking_head_runs": session_jobs.blocking_head_runs,
    "blocking_daily": session_jobs.blocking_daily,
    "wait_summary_daily": session_jobs.wait_summary_daily,
    "wait_resource_hotspots": session_jobs.wait_resource_hotspots,
    "statement_top_reads": session_jobs.statement_top_reads,
    "login_activity_daily": session_jobs.login_activity_daily,
    "temp_space_by_session": session_jobs.temp_space_by_session,
    "temp_space_hourly": session_jobs.temp_space_hourly,
    "temp_space_peak_by_login": session_jobs.temp_space_peak_by_login,
    "temp_space_growth": session_jobs.temp_space_growth,
}


# Reports that come sorted, largest first.
LARGEST_FIRST = {
    "blocking_culprit_statements": "wait_ms",
    "blocking_leaders": "blocked_count",
    "blocking_report": "blocked_count",
    "temp_space_by_session": "internal_pages",
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    assert_same_rows(df, session_jobs.ORACLE_SQL[name], sf001, ordered_by=LARGEST_FIRST.get(name))
