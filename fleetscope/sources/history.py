"""History tables: date-partitioned Parquet that jobs append to and read merged.

A write appends only the rows whose row key is not stored yet (compared NULL-safe,
within the date partitions the batch touches), so a replayed micro-batch or a
restarted job adds nothing.  Stored files are never rewritten by a write: the
table's merge rule (for example "first collection per server and minute") and the
retention cutoff are applied when the history is read, so a late row that wins
over a stored one takes its place in every read.

Retention is also physical for tables this session created: only partitions that
hold expired rows are rewritten (the boundary day keeps its rows after the
cutoff; days wholly before it are overwritten empty).  Tables handed in by a
caller are never rewritten or emptied; reads filter their expired rows, and whole
expired days (one folder each) can go by the storage's own lifecycle rules.
One writer per table is assumed, as Parquet has no transactions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.scalars import to_minute, ts_lit
from fleetscope.session import SNAPSHOT_KEY, checkpoint_root, created_in_this_run, mark_created

PARTITION = "collected_date"


def _write_partitions(df: DataFrame, path: str) -> None:
    """Dynamic partition overwrite of the days present in ``df``."""
    (by_day(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored history, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def with_partition(df: DataFrame, time_col: str | Column = "collected_at") -> DataFrame:
    return df.withColumn(PARTITION, F.to_date(time_col))


def by_day(rows: DataFrame) -> DataFrame:
    """Rows dealt out by ranges of day, server and time: a task writes one day or a few,
    and a large day (or a busy server's share of it) is written by many tasks."""
    return rows.repartitionByRange(PARTITION, *[c for c in SNAPSHOT_KEY if c in rows.columns])


def _touched_dates(rows: DataFrame) -> list:
    # One value per calendar day present in the batch: a small, bounded list.
    return [r[0] for r in rows.select(PARTITION).distinct().collect()]


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
               time_col: str | Column = "collected_at") -> None:
    """Append to the table at ``path`` the rows whose ``key`` is not stored yet.

    ``rows`` gets the date partition of ``time_col``, which must follow from ``key``.
    Copies within ``rows`` are written once.  Rows go straight to the table; only the
    days they touch (a short list, however many rows or servers there are) are looked up
    first, and only if the table exists.
    """
    if PARTITION not in rows.columns:
        rows = with_partition(rows, time_col)
    new = rows.dropDuplicates(key)
    stored = read_history(spark, path)
    if stored is None:
        mark_created(path)
    else:
        have = stored.where(F.col(PARTITION).isin(_touched_dates(rows)) | F.col(PARTITION).isNull()).select(*key).alias("_h")
        cond = [F.col(f"_r.{k}").eqNullSafe(F.col(f"_h.{k}")) for k in key]
        new = new.alias("_r").join(have, cond, "left_anti").select(*[F.col(f"_r.{c}") for c in rows.columns])
    by_day(new).write.mode("append").partitionBy(PARTITION).parquet(path)


def read_merged(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame] | None = None,
                now=None, days: int | None = None, time_col: str = "collected_at",
                empty: Callable[[], DataFrame] | None = None) -> DataFrame | None:
    """The stored history with expired rows left out (when ``now`` is given) and
    the table's merge rule applied.  When nothing was written yet, the rows that
    ``empty`` gives (none, with the table's columns) take its place."""
    stored = read_history(spark, path)
    if stored is None:
        if empty is None:
            return None
        stored = with_partition(empty(), time_col) if time_col in empty().columns else empty()
    if now is not None:
        stored = retained(stored, now, days, time_col)
    return merge(stored) if merge is not None else stored


def retained(rows: DataFrame, now, days: int, time_col: str = "collected_at") -> DataFrame:
    """Rows after the retention cutoff; rows with a NULL time stay.  The test on
    the date partition lets the scan skip expired days."""
    cutoff = retention_cutoff(now, days)
    keep = F.col(time_col).isNull() | (F.col(time_col) > cutoff)
    if PARTITION in rows.columns:
        keep = (F.col(PARTITION).isNull() | (F.col(PARTITION) >= F.to_date(cutoff))) & keep
    return rows.where(keep)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` to ``path``, replacing only the partitions it holds.

    A new path is created; a table this session created has the touched partitions
    replaced; a table written elsewhere is refused, as its files are not ours to
    remove."""
    if read_history(spark, path) is not None and not created_in_this_run(path):
        raise ValueError(f"{path} holds a table this session did not create; give a new path")
    mark_created(path)
    (df.repartition(*partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))


def retention_cutoff(now, days: int):
    """The retention cutoff as a column: ``now`` cut to the minute, minus ``days``."""
    return to_minute(ts_lit(now)) - F.make_interval(days=F.lit(days))


def _empty_partitions(spark: SparkSession, path: str, dates: list, stored: DataFrame) -> None:
    """Overwrite whole date partitions with no rows (a static partition overwrite)."""
    if not dates:
        return
    name = uuid.uuid4().hex[:12]
    table, empty = f"fleetscope_retention_{name}", f"fleetscope_empty_{name}"
    spark.createDataFrame([], stored.drop(PARTITION).schema).createOrReplaceTempView(empty)
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    try:
        for d in dates:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({PARTITION} = DATE'{d}') SELECT * FROM {empty}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(empty)


def apply_retention(spark: SparkSession, path: str, now, days: int = 7,
                    time_col: str = "collected_at") -> None:
    """Remove rows at or before ``now`` (cut to the minute) minus ``days`` from a
    table this session created (others are left as they are; reads filter them).

    The row exactly at the cutoff goes; rows with a NULL time stay.  Only
    partitions on or before the cutoff day are rewritten."""
    stored = read_history(spark, path)
    if stored is None or not created_in_this_run(path):
        return
    checkpoint_root(spark)
    cutoff_row = spark.range(1).select(retention_cutoff(now, days).alias("c")).first()
    cutoff = cutoff_row["c"]
    cutoff_day = cutoff.date()
    old = stored.where(F.col(PARTITION) <= F.lit(cutoff_day))
    old_dates = _touched_dates(old)
    if not old_dates:
        return
    survivors = old.where(F.col(time_col).isNull() | (F.col(time_col) > F.lit(cutoff))).checkpoint(eager=True)
    kept_dates = set(_touched_dates(survivors))
    if kept_dates:
        _write_partitions(survivors, path)
    _empty_partitions(spark, path, [d for d in old_dates if d not in kept_dates], stored)
