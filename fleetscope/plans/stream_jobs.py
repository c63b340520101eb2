"""Streaming jobs over an export folder: each reads its export files as a stream,
drains what has arrived, and returns the history table it keeps current."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import memory_history
from fleetscope.plans.memory_jobs import DEFAULT_END, DEFAULT_START
from fleetscope.session import job_table_path, prepare
from fleetscope.sources.tables import arrival_pattern
from fleetscope.streaming import collectors


def io_stream_collect(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """File I/O rows as a stream into stamped latency history."""
    prepare(spark)
    base = work_dir or job_table_path(spark, "io_stream")
    collectors.io_stream_collect(
        spark, arrival_pattern(data_dir, "file_stats"), arrival_pattern(data_dir, "master_files"),
        os.path.join(base, "history"), os.path.join(base, "checkpoint"),
    )
    return collectors.stamped_stream_history(spark, os.path.join(base, "history"))


def work_status_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Maintenance events as a stream into the current work log."""
    prepare(spark)
    base = work_dir or job_table_path(spark, "work_stream")
    collectors.work_status_stream(
        spark, arrival_pattern(data_dir, "work_events"), os.path.join(base, "log"), os.path.join(base, "checkpoint")
    )
    return collectors.read_work_log(spark, os.path.join(base, "log"))


def memory_config_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Counters and server info as streams into per-collection memory configuration."""
    prepare(spark)
    base = work_dir or job_table_path(spark, "memory_stream")
    collectors.memory_config_stream(
        spark, arrival_pattern(data_dir, "perf_counters"), arrival_pattern(data_dir, "server_info"),
        os.path.join(base, "staging"), os.path.join(base, "config"), os.path.join(base, "checkpoint"),
    )
    return collectors.read_config_history(spark, os.path.join(base, "config"))


def _collected_memory(spark: SparkSession, data_dir: str, work_dir: str | None) -> DataFrame:
    prepare(spark)
    base = work_dir or job_table_path(spark, "memory_values")
    collectors.memory_collect_stream(
        spark, *(arrival_pattern(data_dir, kind) for kind in ("perf_counters", "server_info", "memory_clerks")),
        os.path.join(base, "staging"), os.path.join(base, "history"), os.path.join(base, "checkpoint"),
    )
    return collectors.stored_memory_history(spark, os.path.join(base, "history"))


def memory_collect_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Counters, server info and clerks as streams into memory history: health,
    configuration and the memory tree, one row per value."""
    return memory_history.latest_computation(_collected_memory(spark, data_dir, work_dir))


def memory_history_analyze(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                           work_dir: str | None = None) -> DataFrame:
    """What changed in memory between two times, from stored history.  What has arrived
    in the export folder since the last run on ``work_dir`` is collected first."""
    return memory_history.change_between(_collected_memory(spark, data_dir, work_dir), start, end)
