"""Streams equal their batch versions, survive a restart without repeats, and
history writes are idempotent."""

from __future__ import annotations

import os
import shutil
import tempfile

from fleetscope.operators import file_io, work_events
from fleetscope.plans import io_history_jobs, memory_jobs, stream_jobs
from fleetscope.sources.tables import read_table

STREAM_COLS = ["server_id", "collected_at", "database_id", "file_id", "file_handle",
               "avg_read_latency_ms", "avg_write_latency_ms", "num_of_reads", "num_of_writes"]


def _same(a, b):
    rows_a = sorted(tuple(r) for r in a.collect())
    rows_b = sorted(tuple(r) for r in b.select(*a.columns).collect())
    assert rows_a == rows_b


def test_io_stream_equals_batch_and_restarts(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Deliver the export twice (a redelivery) and the catalog once.
    for name in ("file_stats.parquet", "master_files.parquet"):
        shutil.copy(os.path.join(sf001, name), os.path.join(landing, name))
    streamed = stream_jobs.io_stream_collect(spark, landing, work_dir=os.path.join(work, "state"))
    batch = file_io.stamped_history(read_table(spark, sf001, "file_stats"), read_table(spark, sf001, "master_files"))
    _same(streamed.select(*STREAM_COLS), batch.select(*STREAM_COLS))
    shutil.copy(os.path.join(sf001, "file_stats.parquet"), os.path.join(landing, "file_stats_redelivered.parquet"))
    again = stream_jobs.io_stream_collect(spark, landing, work_dir=os.path.join(work, "state"))
    _same(again.select(*STREAM_COLS), batch.select(*STREAM_COLS))


def test_work_status_stream_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-")
    streamed = stream_jobs.work_status_stream(spark, sf001, work_dir=work)
    batch = work_events.work_log(read_table(spark, sf001, "work_events"))
    _same(streamed, batch.select(*streamed.columns))
    rerun = stream_jobs.work_status_stream(spark, sf001, work_dir=work)
    _same(rerun, batch.select(*streamed.columns))


def test_memory_config_stream_equals_batch(spark, sf001):
    streamed = stream_jobs.memory_config_stream(spark, sf001, work_dir=tempfile.mkdtemp(prefix="run-"))
    batch = memory_jobs.memory_config(spark, sf001).drop("row_no")
    _same(streamed.select(*batch.columns), batch)


def test_collect_history_is_idempotent(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "io_history")
    first = io_history_jobs.io_collect_history(spark, sf001, history_path=path).count()
    second = io_history_jobs.io_collect_history(spark, sf001, history_path=path)
    assert second.count() == first
    assert second.groupBy("server_id", "collected_at", "database_id", "file_id").count().where("count > 1").count() == 0
