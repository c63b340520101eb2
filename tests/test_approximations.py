"""Approximate aggregates stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.operators import file_io
from fleetscope.plans import io_jobs, session_jobs
from fleetscope.sources.tables import read_table


def test_distinct_hosts_within_tolerance(spark, sf001):
    approx = {(r.server_id, r.day): r for r in session_jobs.distinct_hosts_approx(spark, sf001).collect()}
    sessions = read_table(spark, sf001, "sessions")
    exact = sessions.groupBy("server_id", F.to_date("collected_at").alias("day")).agg(
        F.countDistinct("host_name").alias("hosts"), F.countDistinct("login_name").alias("logins")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r.server_id, r.day)]
        for got, want in ((a.hosts, r.hosts), (a.logins, r.logins)):
            assert got == want if want < 100 else abs(got - want) <= 0.05 * want


def test_percentiles_within_rank_tolerance(spark, sf001):
    hist = file_io.stamped_history(read_table(spark, sf001, "file_stats"), read_table(spark, sf001, "master_files"))
    activity = file_io.interval_activity(hist, io_jobs.DEFAULT_START, io_jobs.DEFAULT_END).collect()
    result = io_jobs.io_latency_percentiles(spark, sf001).collect()
    assert result
    for r in result:
        n_col, s_col = ("num_of_reads", "io_stall_read_ms") if r.measure == "read" else ("num_of_writes", "io_stall_write_ms")
        values = sorted(getattr(a, s_col) / getattr(a, n_col) for a in activity
                        if a.type_desc == r.type_desc and getattr(a, n_col) > 0)
        assert r.files == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(v <= got for v in values)
            assert abs(rank - q * len(values)) <= max(1, 0.01 * len(values)) + 1
