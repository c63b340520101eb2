"""File I/O history jobs: collect stamped history, expire it, validate raw exports,
and the end-to-end interval analysis.  Tables are written under the shared
checkpoint folder unless a path is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.scalars import to_minute
from fleetscope.operators import file_io
from fleetscope.operators.snapshots import interval_summary
from fleetscope.plans.io_jobs import DEFAULT_END, DEFAULT_NOW, DEFAULT_START
from fleetscope.session import job_table_path, prepare
from fleetscope.sources import history
from fleetscope.sources.schemas import FILE_STATS, MASTER_FILES
from fleetscope.sources.tables import read_table, table_path

HISTORY_KEY = ["server_id", "collected_at", "database_id", "file_id"]
# A stored history row is one raw collection of one file.
RAW_KEY = ["server_id", "source_collected_at", "database_id", "file_id"]


def catalog_path(path: str) -> str:
    """Where the file catalog of the I/O history at ``path`` is stored: beside it."""
    return path.rstrip("/") + "-catalog"


def keep_first_collection(rows: DataFrame) -> DataFrame:
    """Merge rule of the I/O history: per server and minute stamp only the earliest
    source collection, one row per file.  It counts even if its files have no catalog
    rows."""
    w = Window.partitionBy("server_id", "collected_at")
    first = rows.withColumn("_first", F.min("source_collected_at").over(w)).where(
        F.col("source_collected_at") == F.col("_first")
    ).drop("_first")
    return first.dropDuplicates(HISTORY_KEY)


def _stamped(rows: DataFrame) -> DataFrame:
    return rows.withColumn("source_collected_at", F.col("collected_at")).withColumn("collected_at", to_minute("collected_at"))


def append_rows(spark: SparkSession, rows: DataFrame, path: str, keep_after=None) -> None:
    """Append exported file counters, or catalog rows, that ``path`` doesn't hold yet.
    Rows stamped at or before ``keep_after`` (a retention cutoff) are not written."""
    rows = _stamped(rows)
    if keep_after is not None:
        rows = rows.where(F.col("collected_at") > keep_after)
    history.append_new(spark, rows, path, RAW_KEY)


def collect_io_history(spark: SparkSession, file_stats: DataFrame, master_files: DataFrame, path: str,
                       keep_after=None) -> None:
    """Append what the exports hold to the history: counters and catalog, each to its own
    table.  They meet when the history is read, so it is the same in whatever order they
    arrive."""
    append_rows(spark, file_stats, path, keep_after)
    append_rows(spark, master_files, catalog_path(path), keep_after)


def read_io_history(spark: SparkSession, path: str, now=None, days: int | None = None) -> DataFrame:
    """The I/O history as its merge rule defines it (first collection per server and
    minute) with the catalog rows known by now, without rows expired at ``now`` when given."""
    none = lambda schema: lambda: _stamped(spark.createDataFrame([], schema))
    counters = history.read_merged(spark, path, keep_first_collection, now, days, empty=none(FILE_STATS))
    catalog = history.read_merged(spark, catalog_path(path), None, now, days, empty=none(MASTER_FILES))
    listed = catalog.select(*RAW_KEY, "collected_at", "database_name", "physical_name", "type_desc", "size_pages")
    joined = counters.join(listed, ["server_id", "collected_at", "source_collected_at", "database_id", "file_id"])
    return file_io.with_file_metrics(joined).select(*file_io.HISTORY_COLUMNS)


def expire_io_history(spark: SparkSession, path: str, now, days: int) -> None:
    """Remove expired counters and catalog rows."""
    for stored in (path, catalog_path(path)):
        history.apply_retention(spark, stored, now, days)


def io_collect_history(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, retention_days: int = 7,
                       history_path: str | None = None) -> DataFrame:
    """Raw I/O exports to stamped per-file latency history: append, then expire."""
    prepare(spark)
    path = history_path or job_table_path(spark, "io_history")
    fs, mf = read_table(spark, data_dir, "file_stats"), read_table(spark, data_dir, "master_files")
    # Rows already past retention are never written; stored rows past it are expired.
    collect_io_history(spark, fs, mf, path, keep_after=history.retention_cutoff(now, retention_days))
    expire_io_history(spark, path, now, retention_days)
    return read_io_history(spark, path, now, retention_days)


def io_retention(spark: SparkSession, data_dir: str, now=DEFAULT_NOW, days: int = 7,
                 history_path: str | None = None) -> DataFrame:
    """Expire I/O history rows at or before the cutoff, rewriting only expired partitions."""
    prepare(spark)
    path = history_path or job_table_path(spark, "io_history")
    fs, mf = read_table(spark, data_dir, "file_stats"), read_table(spark, data_dir, "master_files")
    collect_io_history(spark, fs, mf, path)
    expire_io_history(spark, path, now, days)
    return read_io_history(spark, path, now, days).select(*HISTORY_KEY)


def merge_late_rows(spark: SparkSession, late_file_stats: DataFrame, master_files: DataFrame, path: str) -> DataFrame:
    """Merge late-arriving raw rows into existing history without duplicates; an
    earlier collection of a minute arriving late replaces a later one."""
    collect_io_history(spark, late_file_stats, master_files, path)
    return read_io_history(spark, path)


def io_latency_analyze(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                       history_path: str | None = None, summary_path: str | None = None) -> DataFrame:
    """End to end: raw exports to stamped history, the interval summary per server
    (written beside it) and the per-file latency report, worst writes first."""
    prepare(spark)
    path = history_path or job_table_path(spark, "io_history")
    fs, mf = read_table(spark, data_dir, "file_stats"), read_table(spark, data_dir, "master_files")
    collect_io_history(spark, fs, mf, path)
    stored = read_io_history(spark, path)
    bounds = file_io.history_bounds(stored, start, end)
    summary = interval_summary(bounds, start, end)
    summary.write.parquet(summary_path or job_table_path(spark, "io_interval_summary"))
    return file_io.io_latency_report(file_io.interval_activity(stored, start, end))


def io_period_compare(spark: SparkSession, data_dir: str, before_start=DEFAULT_START, before_end=DEFAULT_END,
                      after_start="2026-10-08 06:00:00", after_end="2026-10-11 18:00:00",
                      history_path: str | None = None) -> DataFrame:
    """Did files get slower? Latencies of two periods, before and after a change, from
    stored history, to which what the exports hold is added first."""
    prepare(spark)
    path = history_path or job_table_path(spark, "io_history")
    collect_io_history(spark, read_table(spark, data_dir, "file_stats"), read_table(spark, data_dir, "master_files"), path)
    return file_io.period_compare(read_io_history(spark, path), (before_start, before_end), (after_start, after_end))


def telemetry_ingest_validate(spark: SparkSession, data_dir: str, output_path: str | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Load the file I/O export with its declared schema, set aside rows without
    snapshot keys or with negative counters, drop redelivered rows and write the
    valid ones partitioned by collection date."""
    prepare(spark)
    raw = spark.read.schema(FILE_STATS).parquet(table_path(data_dir, "file_stats"))
    counters = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms"]
    valid = F.col("server_id").isNotNull() & F.col("collected_at").isNotNull()
    for c in counters:
        valid = valid & F.coalesce(F.col(c) >= 0, F.lit(True))
    flagged = raw.withColumn("_valid", valid)
    quarantine = flagged.where(~F.col("_valid")).drop("_valid")
    good = flagged.where(F.col("_valid")).drop("_valid").dropDuplicates().withColumn(
        history.PARTITION, F.to_date("collected_at")
    )
    out = output_path or job_table_path(spark, "file_stats_valid")
    history.by_day(good).write.partitionBy(history.PARTITION).parquet(out)
    quarantine.write.parquet(quarantine_path or job_table_path(spark, "file_stats_quarantine"))
    return spark.read.parquet(out).select(
        "server_id", "collected_at", history.PARTITION, "database_id", "file_id", "file_handle", *counters
    )
