"""File I/O latency: stamped history of cumulative file counters and interval reports.

Counters in ``file_stats`` are cumulative since server start.  A collection is
stamped to the minute and only the first collection of a server in a minute counts.
Interval activity is the last snapshot minus the first one, per file handle.

Partitioning: stamping shuffles ``file_stats`` once on (server_id, stamp); the
catalog join adds ``stamp`` to its keys, so it reuses that partitioning and only
``master_files`` is shuffled to meet it.  Per-server bounds are tiny and joined
back without collecting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.scalars import (
    half_away_ratio,
    int_div_or_zero,
    safe_double_ratio,
    to_hour,
    to_minute,
    ts_lit,
)
from fleetscope.operators.series import previous_points_stats, series_growth, with_previous
from fleetscope.operators.snapshots import complete_bounds, resolve_interval, snapshot_at
from fleetscope.session import checkpoint_root

FILE_KEY = ["server_id", "collected_at", "database_id", "file_id"]

# The seven cumulative counters compared between two snapshots.
DELTA_COUNTERS = [
    "num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms",
    "io_stall_queued_read_ms", "num_of_bytes_read", "num_of_bytes_written",
]

ALL_COUNTERS = [
    "num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms",
    "io_stall_queued_read_ms", "io_stall_queued_write_ms",
    "num_of_bytes_read", "num_of_bytes_written",
]

HISTORY_COLUMNS = [
    "server_id", "collected_at", "database_id", "file_id", "file_handle",
    "database_name", "physical_name", "type_desc",
    "avg_read_latency_ms", "avg_write_latency_ms", "avg_io_latency_ms", "file_size_mb",
    "io_stall_read_ms", "num_of_reads", "io_stall_write_ms", "num_of_writes",
    "io_stalls_ms", "total_io", "io_stall_queued_read_ms", "io_stall_queued_write_ms",
    "num_of_bytes_read", "num_of_bytes_written",
]


def stamp_collections(file_stats: DataFrame) -> DataFrame:
    """Give every collection a minute stamp and keep the first collection per
    server and minute; redelivered copies count once.

    Adds ``stamp``; ``collected_at`` keeps its full precision.
    """
    stamped = file_stats.withColumn("stamp", to_minute("collected_at"))
    by_minute = Window.partitionBy("server_id", "stamp")
    first = stamped.withColumn("_first_at", F.min("collected_at").over(by_minute)).where(
        F.col("collected_at") == F.col("_first_at")
    ).drop("_first_at")
    # Inside one kept collection, equal (server, stamp, database, file) rows are copies.
    # The aggregation reuses the (server_id, stamp) partitioning: no extra shuffle.
    return first.dropDuplicates(["server_id", "stamp", "database_id", "file_id"])


def with_file_metrics(joined: DataFrame) -> DataFrame:
    """Lifetime latencies (stall / (1 + count), one decimal), size in MB and totals."""
    reads, writes = F.col("num_of_reads"), F.col("num_of_writes")
    rstall, wstall = F.col("io_stall_read_ms"), F.col("io_stall_write_ms")
    return (
        joined.withColumn("avg_read_latency_ms", half_away_ratio(rstall, reads + 1, 1, 10))
        .withColumn("avg_write_latency_ms", half_away_ratio(wstall, writes + 1, 1, 10))
        .withColumn("avg_io_latency_ms", half_away_ratio(rstall + wstall, reads + writes + 1, 1, 10))
        .withColumn("file_size_mb", half_away_ratio("size_pages", F.lit(128), 2, 10))
        .withColumn("io_stalls_ms", rstall + wstall)
        .withColumn("total_io", reads + writes)
    )


def io_file_metrics(file_stats: DataFrame, master_files: DataFrame) -> DataFrame:
    """Per file and collection (full-precision time): counters joined to the file
    catalog with lifetime latencies and size.  Rows without a catalog row drop."""
    fs = file_stats.dropDuplicates(FILE_KEY)
    catalog = master_files.select(*FILE_KEY, "database_name", "physical_name", "type_desc", "size_pages")
    return with_file_metrics(fs.join(catalog, FILE_KEY, "inner")).select(*HISTORY_COLUMNS)


def stamped_history(file_stats: DataFrame, master_files: DataFrame) -> DataFrame:
    """History rows straight from the exports: first collection per server and minute,
    joined to the catalog, with metrics.  Rows without a catalog row drop.
    ``collected_at`` is the stamp."""
    first = stamp_collections(file_stats)
    catalog = master_files.select(
        *FILE_KEY, "database_name", "physical_name", "type_desc", "size_pages"
    ).withColumn("stamp", to_minute("collected_at"))
    joined = with_file_metrics(first.join(catalog, ["server_id", "stamp", *FILE_KEY[1:]]))
    return joined.select(*[F.col("stamp").alias("collected_at") if c == "collected_at" else F.col(c) for c in HISTORY_COLUMNS])


def cataloged_bounds(file_stats: DataFrame, master_files: DataFrame, start, end) -> DataFrame:
    """Per server, the first and last stamps of an interval that stored history would show:
    the first collections of their minutes, if at least one of their files has a catalog row.

    Both tables are reduced to one row per collection to find the bounds.  Only there are
    single files looked up; a collection that turns out to have no cataloged file is left out
    and the search goes on without it."""
    checkpoint_root(file_stats.sparkSession)
    first = file_stats.groupBy("server_id", to_minute("collected_at").alias("stamp")).agg(F.min("collected_at").alias("collected_at"))
    listed = master_files.select("server_id", "collected_at").distinct()
    collections = first.join(listed, ["server_id", "collected_at"], "left_semi").checkpoint(eager=True)
    while True:
        # one row per server: materialized once, read by every branch
        bounds = complete_bounds(resolve_interval(collections, start, end)).checkpoint(eager=True)
        at_bounds = bounds.select("server_id", F.explode(F.array("first_stamp", "last_stamp")).alias("stamp")).distinct()
        near = collections.join(at_bounds, ["server_id", "stamp"], "left_semi")
        files = file_stats.select(*FILE_KEY).join(near, ["server_id", "collected_at"], "left_semi")
        cataloged = files.join(master_files.select(*FILE_KEY).join(near, ["server_id", "collected_at"], "left_semi"), FILE_KEY, "left_semi")
        wrong = near.join(cataloged, ["server_id", "collected_at"], "left_anti").checkpoint(eager=True)
        if wrong.isEmpty():
            return bounds
        collections = collections.join(wrong, ["server_id", "collected_at"], "left_anti").checkpoint(eager=True)


def history_bounds(history: DataFrame, start, end) -> DataFrame:
    """Per-server first and last history stamps of an interval."""
    return resolve_interval(history.select("server_id", F.col("collected_at").alias("stamp")), start, end)


def interval_snapshots(history: DataFrame, start, end) -> tuple[DataFrame, DataFrame]:
    """First and last snapshots of the interval, only for servers with both bounds."""
    bounds = complete_bounds(history_bounds(history, start, end))
    rows = history.withColumnRenamed("collected_at", "stamp")
    return snapshot_at(rows, bounds, "first"), snapshot_at(rows, bounds, "last")


def interval_snapshots_from_exports(file_stats: DataFrame, master_files: DataFrame, start, end
                                    ) -> tuple[DataFrame, DataFrame]:
    """First and last snapshots of the interval straight from the exports.

    Bounds come from the collections alone (see ``cataloged_bounds``); both exports are
    then semi-joined down to the two chosen collections of each server before stamping and
    the catalog join, so the heavy work touches two collections per server, not the whole
    history."""
    bounds = cataloged_bounds(file_stats, master_files, start, end)
    chosen = bounds.select(
        "server_id", F.explode(F.array("first_stamp", "last_stamp")).alias("stamp")
    ).distinct()
    fs = file_stats.withColumn("stamp", to_minute("collected_at")).join(
        chosen, ["server_id", "stamp"], "left_semi").drop("stamp")
    mf = master_files.withColumn("stamp", to_minute("collected_at")).join(
        chosen, ["server_id", "stamp"], "left_semi").drop("stamp")
    # Two collections per server: small, and read by both snapshot sides.
    rows = stamped_history(fs, mf).withColumnRenamed("collected_at", "stamp").checkpoint(eager=True)
    return snapshot_at(rows, bounds, "first"), snapshot_at(rows, bounds, "last")


def activity_between(first: DataFrame, last: DataFrame) -> DataFrame:
    """Per file of the last snapshot: counters minus the first snapshot's when its
    handle is in both, else the full counters.  Files only in the first vanish."""
    f = first.select(
        "server_id", "file_handle", F.lit(True).alias("_matched"),
        *[F.col(c).alias(f"_f_{c}") for c in DELTA_COUNTERS],
    )
    joined = last.join(f, ["server_id", "file_handle"], "left")
    matched = F.col("_matched").isNotNull()
    return joined.select(
        "server_id", "database_id", "file_id", "database_name", "physical_name", "type_desc",
        *[F.when(matched, F.col(c) - F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c) for c in DELTA_COUNTERS],
    )


def io_new_files(first: DataFrame, last: DataFrame) -> DataFrame:
    """Files of the last snapshot whose handle is absent from the first snapshot."""
    return last.join(first.select("server_id", "file_handle"), ["server_id", "file_handle"], "left_anti")


def io_counter_deltas(first: DataFrame, last: DataFrame) -> DataFrame:
    """For handles in both snapshots: last minus first of the seven counters.
    Identity columns come from the last snapshot.  No reset handling."""
    f = first.select("server_id", "file_handle", *[F.col(c).alias(f"_f_{c}") for c in DELTA_COUNTERS])
    joined = last.join(f, ["server_id", "file_handle"], "inner")
    return joined.select(
        "server_id", "database_id", "file_id", "database_name", "physical_name", "type_desc",
        *[(F.col(c) - F.col(f"_f_{c}")).alias(c) for c in DELTA_COUNTERS],
    )


def interval_activity(history: DataFrame, start, end) -> DataFrame:
    """Interval activity per file of the last snapshot, from stored history."""
    first, last = interval_snapshots(history, start, end)
    return activity_between(first, last)


def io_latency_report(activity: DataFrame) -> DataFrame:
    """The main report: per file activity, stall per read and write and bytes per
    transfer (integer division, 0 for no transfers), worst write latency first."""
    r, w = F.col("num_of_reads"), F.col("num_of_writes")
    return activity.select(
        "server_id", "database_id", "file_id", "database_name",
        F.substring("physical_name", 1, 2).alias("drive"),
        "type_desc", "num_of_reads", "num_of_writes",
        int_div_or_zero("io_stall_read_ms", r).alias("read_latency_ms"),
        int_div_or_zero("io_stall_write_ms", w).alias("write_latency_ms"),
        int_div_or_zero("num_of_bytes_read", r).alias("bytes_per_read"),
        int_div_or_zero("num_of_bytes_written", w).alias("bytes_per_write"),
        "physical_name",
    ).orderBy(F.col("write_latency_ms").desc(), "server_id", "database_id", "file_id")


def io_reset_aware_deltas(first: DataFrame, last: DataFrame) -> DataFrame:
    """Per file of the last snapshot: last minus first when the same file has the
    same handle and no counter fell, else the last values (``restarted``)."""
    ids = ["server_id", "database_id", "file_id"]
    f = first.select(*ids, F.col("file_handle").alias("_f_handle"),
                     *[F.col(c).alias(f"_f_{c}") for c in DELTA_COUNTERS])
    joined = last.join(f, ids, "left")
    no_drop = F.lit(True)
    for c in DELTA_COUNTERS:
        no_drop = no_drop & ~F.coalesce(F.col(c) < F.col(f"_f_{c}"), F.lit(False))
    continuous = F.coalesce(F.col("_f_handle") == F.col("file_handle"), F.lit(False)) & no_drop
    return joined.select(
        *ids,
        *[F.when(continuous, F.col(c) - F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c) for c in DELTA_COUNTERS],
        (~continuous).alias("restarted"),
    )


def _summed_activity(activity: DataFrame, group_cols: list) -> DataFrame:
    agg = activity.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("num_of_reads").alias("reads"),
        F.sum("num_of_writes").alias("writes"),
        F.sum("io_stall_read_ms").alias("read_stall_ms"),
        F.sum("io_stall_write_ms").alias("write_stall_ms"),
    )
    return agg.withColumn("avg_read_ms", safe_double_ratio("read_stall_ms", "reads")).withColumn(
        "avg_write_ms", safe_double_ratio("write_stall_ms", "writes")
    )


def io_latency_by_database(activity: DataFrame) -> DataFrame:
    """Per server, database and file type: interval activity and average latency."""
    return _summed_activity(activity, ["server_id", "database_name", "type_desc"])


def io_drive_summary(activity: DataFrame) -> DataFrame:
    """Per server and drive (upper-cased first two path characters)."""
    with_drive = activity.withColumn("drive", F.upper(F.substring("physical_name", 1, 2)))
    return _summed_activity(with_drive, ["server_id", "drive"])


def io_latency_percentiles(activity: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Fleet-wide approximate p50/p90/p99 of per-file read and write latency by file type.

    One pass: each file row is exploded into its read and write measure, and the
    percentile sketches are merged partially before the shuffle.
    """
    measures = F.array(
        F.struct(F.lit("read").alias("measure"), F.col("num_of_reads").alias("n"),
                 F.col("io_stall_read_ms").alias("stall")),
        F.struct(F.lit("write").alias("measure"), F.col("num_of_writes").alias("n"),
                 F.col("io_stall_write_ms").alias("stall")),
    )
    exploded = activity.select("type_desc", F.explode(measures).alias("m")).select(
        "type_desc", "m.measure", "m.n", "m.stall"
    ).where(F.col("n") > 0)
    latency = F.col("stall").cast("double") / F.col("n").cast("double")
    q = F.percentile_approx(latency, [0.5, 0.9, 0.99], accuracy)
    return exploded.groupBy("type_desc", "measure").agg(
        F.count(F.lit(1)).alias("files"), q.alias("q")
    ).select(
        "type_desc", "measure", "files",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def consecutive_pairs(first_collections: DataFrame, cols: list[str]) -> DataFrame:
    """Each file row, cut to its key, time and ``cols``, with the same file's
    previous collection (per server, database, file), found one day of one file at
    a time.  Both sides of the day carry read the same columns, so the scan and
    its shuffle are shared."""
    keys = ["server_id", "database_id", "file_id"]
    return with_previous(first_collections.select(*keys, "collected_at", *cols), keys, cols)


def io_latency_hourly(file_stats: DataFrame) -> DataFrame:
    """Per server and hour: I/O done between consecutive collections of each file
    (same handle, no counter fallen) and its average read and write latency."""
    monotone = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms",
                "num_of_bytes_read", "num_of_bytes_written"]
    pairs = consecutive_pairs(stamp_collections(file_stats), ["file_handle", *monotone])
    ok = F.col("_has_prev") & (F.col("file_handle") == F.col("_prev_file_handle"))
    for c in monotone:
        ok = ok & (F.col(c) >= F.col(f"_prev_{c}"))
    d = {c: F.col(c) - F.col(f"_prev_{c}") for c in monotone[:4]}
    agg = pairs.where(ok).groupBy("server_id", to_hour("collected_at").alias("hour")).agg(
        F.sum(d["num_of_reads"]).alias("reads"),
        F.sum(d["num_of_writes"]).alias("writes"),
        F.sum(d["io_stall_read_ms"]).alias("read_stall_ms"),
        F.sum(d["io_stall_write_ms"]).alias("write_stall_ms"),
    )
    return agg.withColumn("avg_read_ms", safe_double_ratio("read_stall_ms", "reads")).withColumn(
        "avg_write_ms", safe_double_ratio("write_stall_ms", "writes")
    )


def io_restart_detection(file_stats: DataFrame) -> DataFrame:
    """Collections where some file's handle changed or its reads or writes fell."""
    pairs = consecutive_pairs(stamp_collections(file_stats), ["file_handle", "num_of_reads", "num_of_writes"])
    reset = F.col("_has_prev") & (
        (F.col("file_handle") != F.col("_prev_file_handle"))
        | (F.col("num_of_reads") < F.col("_prev_num_of_reads"))
        | (F.col("num_of_writes") < F.col("_prev_num_of_writes"))
    )
    per_collection = pairs.groupBy("server_id", "collected_at").agg(
        F.count(F.when(reset, 1)).alias("files_reset"),
        F.count(F.lit(1)).alias("files_seen"),
    )
    return per_collection.where(F.col("files_reset") > 0)


def database_growth_rate(master_files: DataFrame) -> DataFrame:
    """Per database and file type: least-squares growth of size in MB per day, with
    the first and last size and the database's latest name."""
    catalog = master_files.dropDuplicates(FILE_KEY)
    per_point = catalog.groupBy("server_id", "database_id", "type_desc", "collected_at").agg(
        (F.sum("size_pages").cast("double") / F.lit(128.0)).alias("mb"),
        F.min("database_name").alias("database_name"),
    )
    keys = ["server_id", "database_id", "type_desc"]
    grown = series_growth(per_point, keys, "mb", "mb_per_day")
    names = per_point.groupBy(*keys).agg(F.max_by("database_name", "collected_at").alias("database_name"))
    return grown.join(names, keys, "inner").select(
        *keys[:2], "type_desc", "database_name", "points", "mb_per_day",
        F.col("first_value").alias("first_mb"), F.col("last_value").alias("last_mb"),
    )


def file_hourly_latency(file_stats: DataFrame) -> DataFrame:
    """Per file and hour: reads, writes and their average latency between
    consecutive collections (same handle, no counter fallen)."""
    counters = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms"]
    pairs = consecutive_pairs(stamp_collections(file_stats), ["file_handle", *counters])
    ok = F.col("_has_prev") & (F.col("file_handle") == F.col("_prev_file_handle"))
    for c in counters:
        ok = ok & (F.col(c) >= F.col(f"_prev_{c}"))
    d = {c: F.col(c) - F.col(f"_prev_{c}") for c in counters}
    return pairs.where(ok).groupBy(
        "server_id", "database_id", "file_id", to_hour("collected_at").alias("hour")
    ).agg(
        F.sum(d["num_of_reads"]).alias("reads"), F.sum(d["num_of_writes"]).alias("writes"),
        F.sum(d["io_stall_read_ms"]).alias("read_stall_ms"), F.sum(d["io_stall_write_ms"]).alias("write_stall_ms"),
    )


def io_latency_weekly_baseline(file_stats: DataFrame) -> DataFrame:
    """Per file, measure (read or write) and hour of the week (0 is Monday 00:00
    UTC, 167 is Sunday 23:00): how the file's latency usually looks at that hour.

    Every hour in which the file did transfers of that kind is one point (I/O
    between consecutive collections, as in the hourly report).  Per group: the
    points, the transfers and stall they add up to, the transfer-weighted mean
    latency, and the exact median and 90th percentile of the hourly latencies.
    A group holds one point per week of history, so its percentile buffer is
    bounded by the history's length; the counts merge partially before the shuffle.
    """
    hourly = file_hourly_latency(file_stats)
    measures = F.array(
        F.struct(F.lit("read").alias("measure"), F.col("reads").alias("n"), F.col("read_stall_ms").alias("stall")),
        F.struct(F.lit("write").alias("measure"), F.col("writes").alias("n"), F.col("write_stall_ms").alias("stall")),
    )
    points = hourly.select("server_id", "database_id", "file_id", "hour", F.explode(measures).alias("m")).where(
        F.col("m.n") > 0
    ).select(
        "server_id", "database_id", "file_id", "m.measure",
        (F.weekday("hour") * 24 + F.hour("hour")).alias("hour_of_week"),
        F.col("m.n").alias("n"), F.col("m.stall").alias("stall"),
        (F.col("m.stall").cast("double") / F.col("m.n")).alias("latency_ms"),
    )
    return points.groupBy("server_id", "database_id", "file_id", "measure", "hour_of_week").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("n").alias("transfers"),
        F.sum("stall").alias("stall_ms"),
        F.percentile("latency_ms", [0.5, 0.9]).alias("_q"),
    ).select(
        "server_id", "database_id", "file_id", "measure", "hour_of_week", "hours", "transfers", "stall_ms",
        (F.col("stall_ms").cast("double") / F.col("transfers")).alias("avg_latency_ms"),
        F.col("_q")[0].alias("median_latency_ms"), F.col("_q")[1].alias("p90_latency_ms"),
    )


def io_latency_anomalies(file_stats: DataFrame, baseline_hours: int = 168, min_points: int = 12,
                         threshold: float = 3.0, min_transfers: int = 10,
                         min_increase_ratio: float = 1.5) -> DataFrame:
    """Flag file-hours whose read or write latency departs from the file's own
    baseline: the mean and standard deviation of its previous ``baseline_hours``
    hourly latencies (no look-ahead).  A point is an anomaly when it lies more than
    ``threshold`` deviations above the baseline and at least ``min_increase_ratio``
    times its mean, with at least ``min_points`` baseline hours and
    ``min_transfers`` transfers in the hour.

    The baseline is computed per chunk of ``baseline_hours`` points of one file
    and measure with the chunk before it, so a task holds at most twice the
    baseline length, however long the file's history is."""
    hourly = file_hourly_latency(file_stats)
    measures = F.array(
        F.struct(F.lit("read").alias("measure"), F.col("reads").alias("n"), F.col("read_stall_ms").alias("stall")),
        F.struct(F.lit("write").alias("measure"), F.col("writes").alias("n"), F.col("write_stall_ms").alias("stall")),
    )
    points = hourly.select("server_id", "database_id", "file_id", "hour", F.explode(measures).alias("m")).select(
        "server_id", "database_id", "file_id", "hour", "m.measure", "m.n",
        safe_double_ratio("m.stall", "m.n").alias("latency_ms"),
    )
    scored = previous_points_stats(
        points, ["server_id", "database_id", "file_id", "measure"], "latency_ms", baseline_hours, "hour"
    ).withColumnsRenamed(
        {"_prev_mean": "baseline_mean", "_prev_std": "baseline_std", "_prev_count": "baseline_points"}
    )
    z = F.when(F.col("baseline_std") > 0, (F.col("latency_ms") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce(
            (F.col("n") >= min_transfers) & (F.col("baseline_points") >= min_points) & (F.col("z_score") > threshold)
            & (F.col("latency_ms") >= F.col("baseline_mean") * min_increase_ratio),
            F.lit(False),
        )
    ).select(
        "server_id", "database_id", "file_id", "hour", "measure", F.col("n").alias("transfers"), "latency_ms",
        "baseline_mean", "baseline_std", "baseline_points", "z_score", "is_anomaly",
    )


# A file's activity between two collections counts only if none of these fell.
STEADY_COUNTERS = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms"]


def steady_pairs(first_collections: DataFrame, cols: list[str] | None = None, together: bool = False) -> DataFrame:
    """Each file row with what its counters grew by (``d_<counter>``) since the file's
    previous collection (``since``), both NULL if it has none or was restarted between.
    ``together`` is for callers that group by file next (see ``with_previous``)."""
    keys = ["server_id", "database_id", "file_id"]
    known = ["collected_at", "file_handle", *STEADY_COUNTERS]
    pairs = with_previous(first_collections.select(*keys, *known, *(cols or [])), keys, known, together=together)
    steady = F.col("_has_prev") & (F.col("file_handle") == F.col("_prev_file_handle"))
    for c in STEADY_COUNTERS:
        steady = steady & (F.col(c) >= F.col(f"_prev_{c}"))
    return pairs.select(
        *keys, "collected_at", *(cols or []), F.when(steady, F.col("_prev_collected_at")).alias("since"),
        *[F.when(steady, F.col(c) - F.col(f"_prev_{c}")).alias(f"d_{c}") for c in STEADY_COUNTERS])


def period_compare(history: DataFrame, before: tuple, after: tuple) -> DataFrame:
    """Each file's reads, writes and mean latencies in two periods (first and last time,
    both included) and how the latencies changed; the most slowed writes come first.

    Both ends of a pair of collections must lie in the period.  The periods are summed
    in one aggregation, so history is read and shuffled once."""
    pairs = steady_pairs(history, ["database_name", "physical_name"])
    sums = []
    for name, (first, last) in (("before", before), ("after", after)):
        inside = (F.col("since") >= ts_lit(first)) & (F.col("collected_at") <= ts_lit(last))
        sums += [F.sum(F.when(inside, F.col(f"d_{c}"))).alias(f"{name}_{c}") for c in STEADY_COUNTERS]
    latest = F.max_by(F.struct("database_name", "physical_name"), "collected_at").alias("latest")
    files = pairs.groupBy("server_id", "database_id", "file_id").agg(latest, *sums).where(
        "before_num_of_reads is not null or after_num_of_reads is not null")
    count = lambda period, kind: F.coalesce(F.col(f"{period}_num_of_{kind}s"), F.lit(0)).alias(f"{period}_{kind}s")
    mean = lambda period, kind: safe_double_ratio(f"{period}_io_stall_{kind}_ms", f"{period}_num_of_{kind}s")
    columns = []
    for kind in ("read", "write"):
        was, now = mean("before", kind), mean("after", kind)
        columns += [was.alias(f"before_{kind}_ms"), now.alias(f"after_{kind}_ms"), (now - was).alias(f"{kind}_change_ms")]
    return files.select(
        "server_id", "database_id", "file_id", "latest.*",
        count("before", "read"), count("after", "read"), count("before", "write"), count("after", "write"), *columns,
    ).orderBy(F.col("write_change_ms").desc_nulls_last(), "server_id", "database_id", "file_id")
