"""File I/O jobs over an export folder: each takes (spark, data_dir) plus parameters.

The default interval lies inside the two-week export window the fleet delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import file_io
from fleetscope.operators.snapshots import interval_summary, resolve_interval, snapshot_at
from fleetscope.session import prepare
from fleetscope.sources.tables import read_table

DEFAULT_START = "2026-10-02 06:00:00"
DEFAULT_END = "2026-10-05 18:00:00"
DEFAULT_NOW = "2026-10-15 00:00:00"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, data_dir, "file_stats"), read_table(spark, data_dir, "master_files")


def _snapshots(spark: SparkSession, data_dir: str, start, end) -> tuple[DataFrame, DataFrame]:
    fs, mf = _inputs(spark, data_dir)
    return file_io.interval_snapshots_from_exports(fs, mf, start, end)


def _activity(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    return file_io.activity_between(*_snapshots(spark, data_dir, start, end))


def io_stamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collection stamped to the minute; first collection per server and minute."""
    fs, _ = _inputs(spark, data_dir)
    cols = ["server_id", "collected_at", "stamp", "database_id", "file_id", "file_handle",
            *file_io.ALL_COUNTERS]
    return file_io.stamp_collections(fs).select(*cols)


def io_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and collection: counters, catalog columns and lifetime latencies."""
    fs, mf = _inputs(spark, data_dir)
    return file_io.io_file_metrics(fs, mf)


def resolve_interval_job(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per server, first stamp at or after ``start`` and last at or before ``end``."""
    fs, _ = _inputs(spark, data_dir)
    stamps = fs.select("server_id", F.date_trunc("minute", "collected_at").alias("stamp"))
    return resolve_interval(stamps, start, end)


def snapshot_at_job(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                    side: str = "last") -> DataFrame:
    """All file rows of each server's resolved first or last collection."""
    fs, _ = _inputs(spark, data_dir)
    stamps = fs.select("server_id", F.date_trunc("minute", "collected_at").alias("stamp"))
    bounds = resolve_interval(stamps, start, end)
    minute = fs.withColumn("stamp", F.date_trunc("minute", "collected_at"))
    rows = file_io.stamp_collections(snapshot_at(minute, bounds, side).drop("stamp"))
    return rows.select(
        "server_id", "stamp", "database_id", "file_id", "file_handle", "num_of_reads",
        "num_of_writes", "io_stall_read_ms", "io_stall_write_ms", "num_of_bytes_read",
        "num_of_bytes_written",
    )


def io_interval_summary(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Requested and found interval per server with their length as 'H / M / S'."""
    fs, _ = _inputs(spark, data_dir)
    stamps = fs.select("server_id", F.date_trunc("minute", "collected_at").alias("stamp"))
    return interval_summary(resolve_interval(stamps, start, end), start, end)


def io_new_files(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Files whose handle appears only in the last snapshot of the interval."""
    first, last = _snapshots(spark, data_dir, start, end)
    return file_io.io_new_files(first, last).select(
        "server_id", "database_id", "file_id", "physical_name", "type_desc", *file_io.DELTA_COUNTERS
    )


def io_counter_deltas(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Last minus first of seven counters for files present at both ends."""
    first, last = _snapshots(spark, data_dir, start, end)
    return file_io.io_counter_deltas(first, last).select(
        "server_id", "database_id", "file_id", "physical_name", "type_desc", *file_io.DELTA_COUNTERS
    )


def io_interval_activity(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per file of the interval's last snapshot, the I/O done between the two
    resolved snapshots: last minus first of seven counters when the handle is in
    both, else the file's full counters (it is new).  Files only in the first
    snapshot vanish.  The report, the database and drive summaries and the
    percentiles all aggregate this."""
    return _activity(spark, data_dir, start, end).select(
        "server_id", "database_id", "file_id", "database_name", "physical_name", "type_desc",
        *file_io.DELTA_COUNTERS,
    )


def io_latency_report(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per file activity and average read and write latency between two times."""
    activity = _activity(spark, data_dir, start, end)
    return file_io.io_latency_report(activity)


def io_reset_aware_deltas(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Interval activity treating a handle change or fallen counter as a restart."""
    first, last = _snapshots(spark, data_dir, start, end)
    return file_io.io_reset_aware_deltas(first, last)


def io_latency_by_database(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per server, database and file type: activity and average latency."""
    return file_io.io_latency_by_database(_activity(spark, data_dir, start, end))


def io_drive_summary(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per server and drive: activity and average latency over the interval."""
    return file_io.io_drive_summary(_activity(spark, data_dir, start, end))


def io_latency_percentiles(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fleet-wide approximate latency percentiles by file type and direction."""
    return file_io.io_latency_percentiles(_activity(spark, data_dir, start, end))


def io_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and hour: I/O between consecutive collections and its latency."""
    fs, _ = _inputs(spark, data_dir)
    return file_io.io_latency_hourly(fs)


def io_restart_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections where file handles change or cumulative counters fall."""
    fs, _ = _inputs(spark, data_dir)
    return file_io.io_restart_detection(fs)


def database_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database and file type: how fast data and log files grow."""
    _, mf = _inputs(spark, data_dir)
    return file_io.database_growth_rate(mf)


# Reference SQL (DuckDB dialect, export tables registered as views) stating what
# the jobs above return for their default parameters.  Tests compare against it.

_STAMPED = """
fs AS (SELECT DISTINCT * FROM file_stats),
st AS (SELECT *, date_trunc('minute', collected_at) AS stamp,
         min(collected_at) OVER (PARTITION BY server_id, date_trunc('minute', collected_at)) AS first_at
       FROM fs),
kept AS (SELECT * EXCLUDE (first_at) FROM st WHERE collected_at = first_at)"""

_HISTORY = _STAMPED + """,
hist AS (SELECT k.*, m.database_name, m.physical_name, m.type_desc, m.size_pages
         FROM kept k JOIN master_files m USING (server_id, collected_at, database_id, file_id)),
bounds AS (SELECT server_id,
             min(stamp) FILTER (WHERE stamp >= date_trunc('minute', TIMESTAMPTZ '{start}')) AS first_stamp,
             max(stamp) FILTER (WHERE stamp <= date_trunc('minute', TIMESTAMPTZ '{end}')) AS last_stamp
           FROM kept GROUP BY server_id),
fst AS (SELECT h.* FROM hist h JOIN bounds b ON h.server_id = b.server_id AND h.stamp = b.first_stamp
        WHERE b.last_stamp IS NOT NULL),
lst AS (SELECT h.* FROM hist h JOIN bounds b ON h.server_id = b.server_id AND h.stamp = b.last_stamp
        WHERE b.first_stamp IS NOT NULL),
activity AS (
  SELECT l.server_id, l.database_id, l.file_id, l.database_name, l.physical_name, l.type_desc,
    CASE WHEN f.file_handle IS NULL THEN l.num_of_reads ELSE l.num_of_reads - f.num_of_reads END AS r,
    CASE WHEN f.file_handle IS NULL THEN l.num_of_writes ELSE l.num_of_writes - f.num_of_writes END AS w,
    CASE WHEN f.file_handle IS NULL THEN l.io_stall_read_ms ELSE l.io_stall_read_ms - f.io_stall_read_ms END AS rs,
    CASE WHEN f.file_handle IS NULL THEN l.io_stall_write_ms ELSE l.io_stall_write_ms - f.io_stall_write_ms END AS ws,
    CASE WHEN f.file_handle IS NULL THEN l.num_of_bytes_read ELSE l.num_of_bytes_read - f.num_of_bytes_read END AS br,
    CASE WHEN f.file_handle IS NULL THEN l.num_of_bytes_written ELSE l.num_of_bytes_written - f.num_of_bytes_written END AS bw
  FROM lst l LEFT JOIN fst f ON l.server_id = f.server_id AND l.file_handle = f.file_handle)"""

IO_STAMPED_COLLECTIONS_SQL = "WITH" + _STAMPED + """
SELECT server_id, collected_at, stamp, database_id, file_id, file_handle, num_of_reads, num_of_writes,
  io_stall_read_ms, io_stall_write_ms, io_stall_queued_read_ms, io_stall_queued_write_ms,
  num_of_bytes_read, num_of_bytes_written
FROM kept"""

IO_FILE_METRICS_SQL = """
WITH fs AS (SELECT DISTINCT * FROM file_stats)
SELECT s.server_id, s.collected_at, s.database_id, s.file_id, s.file_handle, m.database_name, m.physical_name,
  m.type_desc,
  CAST(((2 * s.io_stall_read_ms * 10 + (s.num_of_reads + 1)) // (2 * (s.num_of_reads + 1))) / 10 AS DECIMAL(10,1)) AS avg_read_latency_ms,
  CAST(((2 * s.io_stall_write_ms * 10 + (s.num_of_writes + 1)) // (2 * (s.num_of_writes + 1))) / 10 AS DECIMAL(10,1)) AS avg_write_latency_ms,
  CAST(((2 * (s.io_stall_read_ms + s.io_stall_write_ms) * 10 + (s.num_of_reads + s.num_of_writes + 1))
        // (2 * (s.num_of_reads + s.num_of_writes + 1))) / 10 AS DECIMAL(10,1)) AS avg_io_latency_ms,
  CAST(((2 * m.size_pages * 100 + 128) // 256) / 100 AS DECIMAL(10,2)) AS file_size_mb,
  s.io_stall_read_ms, s.num_of_reads, s.io_stall_write_ms, s.num_of_writes,
  s.io_stall_read_ms + s.io_stall_write_ms AS io_stalls_ms, s.num_of_reads + s.num_of_writes AS total_io,
  s.io_stall_queued_read_ms, s.io_stall_queued_write_ms, s.num_of_bytes_read, s.num_of_bytes_written
FROM fs s JOIN master_files m USING (server_id, collected_at, database_id, file_id)"""

RESOLVED_INTERVAL_SQL = """
SELECT server_id,
  min(date_trunc('minute', collected_at)) FILTER (WHERE date_trunc('minute', collected_at) >= TIMESTAMPTZ '{start}') AS first_stamp,
  max(date_trunc('minute', collected_at)) FILTER (WHERE date_trunc('minute', collected_at) <= TIMESTAMPTZ '{end}') AS last_stamp,
  min(date_trunc('minute', collected_at)) FILTER (WHERE date_trunc('minute', collected_at) >= TIMESTAMPTZ '{start}')
    > max(date_trunc('minute', collected_at)) FILTER (WHERE date_trunc('minute', collected_at) <= TIMESTAMPTZ '{end}') AS is_reversed
FROM file_stats GROUP BY server_id"""

LAST_SNAPSHOT_ROWS_SQL = "WITH" + _STAMPED + """,
b AS (SELECT server_id, max(date_trunc('minute', collected_at)) FILTER (
        WHERE date_trunc('minute', collected_at) <= TIMESTAMPTZ '{end}') AS last_stamp
      FROM file_stats GROUP BY server_id)
SELECT k.server_id, k.stamp, k.database_id, k.file_id, k.file_handle, k.num_of_reads, k.num_of_writes,
  k.io_stall_read_ms, k.io_stall_write_ms, k.num_of_bytes_read, k.num_of_bytes_written
FROM kept k JOIN b ON k.server_id = b.server_id AND k.stamp = b.last_stamp"""

IO_NEW_FILES_SQL = "WITH" + _HISTORY + """
SELECT l.server_id, l.database_id, l.file_id, l.physical_name, l.type_desc, l.num_of_reads, l.num_of_writes,
  l.io_stall_read_ms, l.io_stall_write_ms, l.io_stall_queued_read_ms, l.num_of_bytes_read, l.num_of_bytes_written
FROM lst l WHERE NOT EXISTS (SELECT 1 FROM fst f WHERE f.server_id = l.server_id AND f.file_handle = l.file_handle)"""

IO_COUNTER_DELTAS_SQL = "WITH" + _HISTORY + """
SELECT l.server_id, l.database_id, l.file_id, l.physical_name, l.type_desc,
  l.num_of_reads - f.num_of_reads AS num_of_reads, l.num_of_writes - f.num_of_writes AS num_of_writes,
  l.io_stall_read_ms - f.io_stall_read_ms AS io_stall_read_ms, l.io_stall_write_ms - f.io_stall_write_ms AS io_stall_write_ms,
  l.io_stall_queued_read_ms - f.io_stall_queued_read_ms AS io_stall_queued_read_ms,
  l.num_of_bytes_read - f.num_of_bytes_read AS num_of_bytes_read,
  l.num_of_bytes_written - f.num_of_bytes_written AS num_of_bytes_written
FROM lst l JOIN fst f ON l.server_id = f.server_id AND l.file_handle = f.file_handle"""

IO_INTERVAL_ACTIVITY_SQL = "WITH" + _HISTORY + """
SELECT DISTINCT * FROM (
  SELECT l.server_id, l.database_id, l.file_id, l.database_name, l.physical_name, l.type_desc,
    l.num_of_reads, l.num_of_writes, l.io_stall_read_ms, l.io_stall_write_ms, l.io_stall_queued_read_ms,
    l.num_of_bytes_read, l.num_of_bytes_written
  FROM lst l WHERE NOT EXISTS (SELECT 1 FROM fst f WHERE f.server_id = l.server_id AND f.file_handle = l.file_handle)
  UNION ALL
  SELECT l.server_id, l.database_id, l.file_id, l.database_name, l.physical_name, l.type_desc,
    l.num_of_reads - f.num_of_reads, l.num_of_writes - f.num_of_writes,
    l.io_stall_read_ms - f.io_stall_read_ms, l.io_stall_write_ms - f.io_stall_write_ms,
    l.io_stall_queued_read_ms - f.io_stall_queued_read_ms,
    l.num_of_bytes_read - f.num_of_bytes_read, l.num_of_bytes_written - f.num_of_bytes_written
  FROM lst l JOIN fst f ON l.server_id = f.server_id AND l.file_handle = f.file_handle)"""

IO_LATENCY_REPORT_SQL = "WITH" + _HISTORY + """
SELECT server_id, database_id, file_id, database_name, substr(physical_name, 1, 2) AS drive, type_desc,
  r AS num_of_reads, w AS num_of_writes,
  CASE WHEN r = 0 THEN 0 ELSE rs // r END AS read_latency_ms,
  CASE WHEN w = 0 THEN 0 ELSE ws // w END AS write_latency_ms,
  CASE WHEN r = 0 THEN 0 ELSE br // r END AS bytes_per_read,
  CASE WHEN w = 0 THEN 0 ELSE bw // w END AS bytes_per_write,
  physical_name
FROM activity ORDER BY write_latency_ms DESC"""

IO_LATENCY_BY_DATABASE_SQL = "WITH" + _HISTORY + """
SELECT server_id, database_name, type_desc, count(*) AS files, CAST(sum(r) AS BIGINT) AS reads,
  CAST(sum(w) AS BIGINT) AS writes, CAST(sum(rs) AS BIGINT) AS read_stall_ms, CAST(sum(ws) AS BIGINT) AS write_stall_ms,
  CASE WHEN sum(r) = 0 THEN NULL ELSE sum(rs) / sum(r) END AS avg_read_ms,
  CASE WHEN sum(w) = 0 THEN NULL ELSE sum(ws) / sum(w) END AS avg_write_ms
FROM activity GROUP BY server_id, database_name, type_desc"""

IO_DRIVE_SUMMARY_SQL = "WITH" + _HISTORY + """
SELECT server_id, upper(substr(physical_name, 1, 2)) AS drive, count(*) AS files, CAST(sum(r) AS BIGINT) AS reads,
  CAST(sum(w) AS BIGINT) AS writes, CAST(sum(rs) AS BIGINT) AS read_stall_ms, CAST(sum(ws) AS BIGINT) AS write_stall_ms,
  CASE WHEN sum(r) = 0 THEN NULL ELSE sum(rs) / sum(r) END AS avg_read_ms,
  CASE WHEN sum(w) = 0 THEN NULL ELSE sum(ws) / sum(w) END AS avg_write_ms
FROM activity GROUP BY server_id, upper(substr(physical_name, 1, 2))"""

_PAIRS = "WITH" + _STAMPED + """,
pairs AS (
  SELECT *, lag(file_handle) OVER w AS p_handle, lag(num_of_reads) OVER w AS p_r, lag(num_of_writes) OVER w AS p_w,
    lag(io_stall_read_ms) OVER w AS p_rs, lag(io_stall_write_ms) OVER w AS p_ws,
    lag(num_of_bytes_read) OVER w AS p_br, lag(num_of_bytes_written) OVER w AS p_bw,
    row_number() OVER w AS n
  FROM kept WINDOW w AS (PARTITION BY server_id, database_id, file_id ORDER BY collected_at))"""

IO_LATENCY_HOURLY_SQL = _PAIRS + """
SELECT server_id, date_trunc('hour', collected_at) AS hour,
  CAST(sum(num_of_reads - p_r) AS BIGINT) AS reads, CAST(sum(num_of_writes - p_w) AS BIGINT) AS writes,
  CAST(sum(io_stall_read_ms - p_rs) AS BIGINT) AS read_stall_ms, CAST(sum(io_stall_write_ms - p_ws) AS BIGINT) AS write_stall_ms,
  CASE WHEN sum(num_of_reads - p_r) = 0 THEN NULL ELSE sum(io_stall_read_ms - p_rs) / sum(num_of_reads - p_r) END AS avg_read_ms,
  CASE WHEN sum(num_of_writes - p_w) = 0 THEN NULL ELSE sum(io_stall_write_ms - p_ws) / sum(num_of_writes - p_w) END AS avg_write_ms
FROM pairs
WHERE n > 1 AND file_handle = p_handle AND num_of_reads >= p_r AND num_of_writes >= p_w
  AND io_stall_read_ms >= p_rs AND io_stall_write_ms >= p_ws AND num_of_bytes_read >= p_br AND num_of_bytes_written >= p_bw
GROUP BY server_id, date_trunc('hour', collected_at)"""

IO_RESTART_DETECTION_SQL = _PAIRS + """
SELECT server_id, collected_at,
  count(*) FILTER (WHERE n > 1 AND (file_handle <> p_handle OR num_of_reads < p_r OR num_of_writes < p_w)) AS files_reset,
  count(*) AS files_seen
FROM pairs GROUP BY server_id, collected_at
HAVING count(*) FILTER (WHERE n > 1 AND (file_handle <> p_handle OR num_of_reads < p_r OR num_of_writes < p_w)) > 0"""

DATABASE_GROWTH_RATE_SQL = """
WITH m AS (SELECT DISTINCT * FROM master_files),
p AS (SELECT server_id, database_id, type_desc, collected_at, sum(size_pages) / 128.0 AS mb,
        min(database_name) AS database_name
      FROM m GROUP BY server_id, database_id, type_desc, collected_at)
SELECT server_id, database_id, type_desc, arg_max(database_name, collected_at) AS database_name,
  count(*) AS points,
  regr_slope(mb, epoch_us(collected_at) / 86400000000.0) AS mb_per_day,
  CAST(arg_min(mb, collected_at) AS DOUBLE) AS first_mb, CAST(arg_max(mb, collected_at) AS DOUBLE) AS last_mb
FROM p GROUP BY server_id, database_id, type_desc HAVING count(*) >= 2"""


def _params(sql: str) -> str:
    return sql.replace("{start}", DEFAULT_START).replace("{end}", DEFAULT_END)


ORACLE_SQL = {
    "io_stamp_snapshot": IO_STAMPED_COLLECTIONS_SQL,
    "io_file_metrics": IO_FILE_METRICS_SQL,
    "resolve_interval": _params(RESOLVED_INTERVAL_SQL),
    "snapshot_at": _params(LAST_SNAPSHOT_ROWS_SQL),
    "io_new_files": _params(IO_NEW_FILES_SQL),
    "io_counter_deltas": _params(IO_COUNTER_DELTAS_SQL),
    "io_interval_activity": _params(IO_INTERVAL_ACTIVITY_SQL),
    "io_latency_report": _params(IO_LATENCY_REPORT_SQL),
    "io_latency_by_database": _params(IO_LATENCY_BY_DATABASE_SQL),
    "io_drive_summary": _params(IO_DRIVE_SUMMARY_SQL),
    "io_latency_hourly": IO_LATENCY_HOURLY_SQL,
    "io_restart_detection": IO_RESTART_DETECTION_SQL,
    "database_growth_rate": DATABASE_GROWTH_RATE_SQL,
}


def io_latency_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file-hour scored against the file's own rolling latency baseline, with
    ``is_anomaly`` marking those that depart from it."""
    fs, _ = _inputs(spark, data_dir)
    return file_io.io_latency_anomalies(fs)


def io_latency_weekly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, read or write, and hour of the week: the file's usual latency at
    that hour (mean, median, 90th percentile), a seasonal baseline for judging
    whether an hour is slow for that file at that time of the week."""
    fs, _ = _inputs(spark, data_dir)
    return file_io.io_latency_weekly_baseline(fs)


IO_LATENCY_WEEKLY_BASELINE_SQL = _PAIRS + """,
hourly AS (
  SELECT server_id, database_id, file_id, date_trunc('hour', collected_at) AS hour,
    sum(num_of_reads - p_r) AS reads, sum(num_of_writes - p_w) AS writes,
    sum(io_stall_read_ms - p_rs) AS rs, sum(io_stall_write_ms - p_ws) AS ws
  FROM pairs
  WHERE n > 1 AND file_handle = p_handle AND num_of_reads >= p_r AND num_of_writes >= p_w
    AND io_stall_read_ms >= p_rs AND io_stall_write_ms >= p_ws
  GROUP BY ALL),
points AS (
  SELECT server_id, database_id, file_id, 'read' AS measure, hour, reads AS n, rs AS stall FROM hourly WHERE reads > 0
  UNION ALL
  SELECT server_id, database_id, file_id, 'write', hour, writes, ws FROM hourly WHERE writes > 0)
SELECT server_id, database_id, file_id, measure, (isodow(hour) - 1) * 24 + hour(hour) AS hour_of_week,
  count(*) AS hours, CAST(sum(n) AS BIGINT) AS transfers, CAST(sum(stall) AS BIGINT) AS stall_ms,
  sum(stall) / sum(n) AS avg_latency_ms,
  quantile_cont(stall / n, 0.5) AS median_latency_ms, quantile_cont(stall / n, 0.9) AS p90_latency_ms
FROM points GROUP BY ALL"""

ORACLE_SQL["io_latency_weekly_baseline"] = IO_LATENCY_WEEKLY_BASELINE_SQL

_HISTORY_ROWS = """
SELECT h.server_id, h.stamp AS collected_at, h.database_id, h.file_id, h.file_handle, h.database_name,
  h.physical_name, h.type_desc,
  CAST(((2 * h.io_stall_read_ms * 10 + (h.num_of_reads + 1)) // (2 * (h.num_of_reads + 1))) / 10 AS DECIMAL(10,1)) AS avg_read_latency_ms,
  CAST(((2 * h.io_stall_write_ms * 10 + (h.num_of_writes + 1)) // (2 * (h.num_of_writes + 1))) / 10 AS DECIMAL(10,1)) AS avg_write_latency_ms,
  CAST(((2 * (h.io_stall_read_ms + h.io_stall_write_ms) * 10 + (h.num_of_reads + h.num_of_writes + 1))
        // (2 * (h.num_of_reads + h.num_of_writes + 1))) / 10 AS DECIMAL(10,1)) AS avg_io_latency_ms,
  CAST(((2 * h.size_pages * 100 + 128) // 256) / 100 AS DECIMAL(10,2)) AS file_size_mb,
  h.io_stall_read_ms, h.num_of_reads, h.io_stall_write_ms, h.num_of_writes,
  h.io_stall_read_ms + h.io_stall_write_ms AS io_stalls_ms, h.num_of_reads + h.num_of_writes AS total_io,
  h.io_stall_queued_read_ms, h.io_stall_queued_write_ms, h.num_of_bytes_read, h.num_of_bytes_written
FROM hist h"""

IO_HISTORY_AFTER_RETENTION_SQL = "WITH" + _HISTORY + _HISTORY_ROWS + """
WHERE h.stamp > date_trunc('minute', TIMESTAMPTZ '{now}') - INTERVAL 7 DAY"""

IO_RETAINED_KEYS_SQL = "WITH" + _HISTORY + """
SELECT server_id, stamp AS collected_at, database_id, file_id FROM hist
WHERE stamp > date_trunc('minute', TIMESTAMPTZ '{now}') - INTERVAL 7 DAY"""

IO_STREAM_HISTORY_SQL = "WITH" + _HISTORY + ", rows_ AS (" + _HISTORY_ROWS + """)
SELECT server_id, collected_at, database_id, file_id, file_handle, avg_read_latency_ms, avg_write_latency_ms,
  num_of_reads, num_of_writes FROM rows_"""

IO_LATE_MERGE_SQL = "WITH" + _HISTORY + """
SELECT server_id, stamp AS collected_at, database_id, file_id, file_handle, num_of_reads, num_of_writes FROM hist"""

IO_INTERVAL_SUMMARY_SQL = """
WITH b AS (
  SELECT server_id,
    min(date_trunc('minute', collected_at)) FILTER (WHERE date_trunc('minute', collected_at) >= TIMESTAMPTZ '{start}') AS f,
    max(date_trunc('minute', collected_at)) FILTER (WHERE date_trunc('minute', collected_at) <= TIMESTAMPTZ '{end}') AS l
  FROM file_stats GROUP BY server_id),
r AS (SELECT server_id, 'Requested interval' AS kind, TIMESTAMPTZ '{start}' AS begin_time, TIMESTAMPTZ '{end}' AS end_time FROM b
      UNION ALL SELECT server_id, 'Found time interval', f, l FROM b)
SELECT server_id, kind, begin_time, end_time,
  CAST(date_diff('hour', begin_time, end_time) AS VARCHAR) || ' / ' || CAST(date_diff('minute', begin_time, end_time) AS VARCHAR)
    || ' / ' || CAST(date_diff('second', begin_time, end_time) AS VARCHAR) AS span_text
FROM r"""

IO_RESET_AWARE_DELTAS_SQL = "WITH" + _HISTORY + """,
j AS (SELECT l.*, f.file_handle AS f_handle, f.num_of_reads AS f_r, f.num_of_writes AS f_w, f.io_stall_read_ms AS f_rs,
        f.io_stall_write_ms AS f_ws, f.io_stall_queued_read_ms AS f_q, f.num_of_bytes_read AS f_br, f.num_of_bytes_written AS f_bw
      FROM lst l LEFT JOIN fst f USING (server_id, database_id, file_id)),
c AS (SELECT *, coalesce(f_handle = file_handle, false)
        AND NOT coalesce(num_of_reads < f_r, false) AND NOT coalesce(num_of_writes < f_w, false)
        AND NOT coalesce(io_stall_read_ms < f_rs, false) AND NOT coalesce(io_stall_write_ms < f_ws, false)
        AND NOT coalesce(io_stall_queued_read_ms < f_q, false) AND NOT coalesce(num_of_bytes_read < f_br, false)
        AND NOT coalesce(num_of_bytes_written < f_bw, false) AS cont FROM j)
SELECT server_id, database_id, file_id,
  CASE WHEN cont THEN num_of_reads - f_r ELSE num_of_reads END AS num_of_reads,
  CASE WHEN cont THEN num_of_writes - f_w ELSE num_of_writes END AS num_of_writes,
  CASE WHEN cont THEN io_stall_read_ms - f_rs ELSE io_stall_read_ms END AS io_stall_read_ms,
  CASE WHEN cont THEN io_stall_write_ms - f_ws ELSE io_stall_write_ms END AS io_stall_write_ms,
  CASE WHEN cont THEN io_stall_queued_read_ms - f_q ELSE io_stall_queued_read_ms END AS io_stall_queued_read_ms,
  CASE WHEN cont THEN num_of_bytes_read - f_br ELSE num_of_bytes_read END AS num_of_bytes_read,
  CASE WHEN cont THEN num_of_bytes_written - f_bw ELSE num_of_bytes_written END AS num_of_bytes_written,
  NOT cont AS restarted
FROM c"""

TELEMETRY_VALID_ROWS_SQL = """
SELECT DISTINCT server_id, collected_at, CAST(collected_at AS DATE) AS collected_date, database_id, file_id, file_handle,
  num_of_reads, num_of_writes, io_stall_read_ms, io_stall_write_ms
FROM (SELECT DISTINCT * FROM file_stats
      WHERE server_id IS NOT NULL AND collected_at IS NOT NULL AND coalesce(num_of_reads >= 0, true)
        AND coalesce(num_of_writes >= 0, true) AND coalesce(io_stall_read_ms >= 0, true)
        AND coalesce(io_stall_write_ms >= 0, true))"""

IO_PERIOD_COMPARE_SQL = "WITH" + _HISTORY + """,
l AS (SELECT *, lag(stamp) OVER w AS since, lag(file_handle) OVER w AS p_handle, lag(num_of_reads) OVER w AS p_r,
        lag(num_of_writes) OVER w AS p_w, lag(io_stall_read_ms) OVER w AS p_rs, lag(io_stall_write_ms) OVER w AS p_ws
      FROM hist WINDOW w AS (PARTITION BY server_id, database_id, file_id ORDER BY stamp)),
p AS (SELECT server_id, database_id, file_id, num_of_reads - p_r AS r, num_of_writes - p_w AS w, io_stall_read_ms - p_rs AS rs,
        io_stall_write_ms - p_ws AS ws, since >= TIMESTAMPTZ '{start}' AND stamp <= TIMESTAMPTZ '{end}' AS b,
        since >= TIMESTAMPTZ '2026-10-08 06:00:00' AND stamp <= TIMESTAMPTZ '2026-10-11 18:00:00' AS a
      FROM l WHERE file_handle = p_handle AND num_of_reads >= p_r AND num_of_writes >= p_w AND io_stall_read_ms >= p_rs
        AND io_stall_write_ms >= p_ws),
s AS (SELECT server_id, database_id, file_id, CAST(coalesce(sum(r) FILTER (WHERE b), 0) AS BIGINT) AS before_reads,
        CAST(coalesce(sum(r) FILTER (WHERE a), 0) AS BIGINT) AS after_reads,
        CAST(coalesce(sum(w) FILTER (WHERE b), 0) AS BIGINT) AS before_writes,
        CAST(coalesce(sum(w) FILTER (WHERE a), 0) AS BIGINT) AS after_writes,
        sum(rs) FILTER (WHERE b) / nullif(sum(r) FILTER (WHERE b), 0) AS before_read_ms,
        sum(rs) FILTER (WHERE a) / nullif(sum(r) FILTER (WHERE a), 0) AS after_read_ms,
        sum(ws) FILTER (WHERE b) / nullif(sum(w) FILTER (WHERE b), 0) AS before_write_ms,
        sum(ws) FILTER (WHERE a) / nullif(sum(w) FILTER (WHERE a), 0) AS after_write_ms
      FROM p WHERE a OR b GROUP BY ALL),
n AS (SELECT server_id, database_id, file_id, arg_max(database_name, stamp) AS database_name,
        arg_max(physical_name, stamp) AS physical_name FROM hist GROUP BY ALL)
SELECT *, after_read_ms - before_read_ms AS read_change_ms, after_write_ms - before_write_ms AS write_change_ms
FROM s JOIN n USING (server_id, database_id, file_id)"""

ORACLE_SQL.update({
    "io_period_compare": _params(IO_PERIOD_COMPARE_SQL),
    "io_collect_history": IO_HISTORY_AFTER_RETENTION_SQL.replace("{now}", DEFAULT_NOW),
    "io_retention": IO_RETAINED_KEYS_SQL.replace("{now}", DEFAULT_NOW),
    "io_stream_collect": IO_STREAM_HISTORY_SQL,
    "io_history_late_merge": IO_LATE_MERGE_SQL,
    "io_interval_summary": _params(IO_INTERVAL_SUMMARY_SQL),
    "io_reset_aware_deltas": _params(IO_RESET_AWARE_DELTAS_SQL),
    "io_latency_analyze": _params(IO_LATENCY_REPORT_SQL),
    "telemetry_ingest_validate": TELEMETRY_VALID_ROWS_SQL,
})
