"""Time-series helpers: least-squares trends per series, positions in time order
and runs of consecutive flagged points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_growth(per_point: DataFrame, keys: list[str], value: str, slope_name: str) -> DataFrame:
    """Ordinary least-squares slope of ``value`` against time in days, per ``keys``,
    for series of two or more points, with the first and last values."""
    t = F.unix_micros("collected_at").cast("double") / F.lit(86_400_000_000.0)
    agg = per_point.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(F.col(value).cast("double"), t).alias(slope_name),
        F.min_by(value, "collected_at").alias("first_value"),
        F.max_by(value, "collected_at").alias("last_value"),
    )
    return agg.where(F.col("points") >= 2)


def position_in_time(rows: DataFrame, keys: list[str], time_col: str = "collected_at",
                     out: str = "_idx") -> DataFrame:
    """Add ``out``, the 1-based position of each row among the rows of its ``keys``
    in ``time_col`` order (rows are unique per keys and time).

    Rows are numbered per (keys, UTC day) and shifted by the number of rows on the
    key's earlier days, so a task sorts at most one day of one key however long the
    key's history is; the per-day counts are one row per key and day.  NULL keys
    and times are matched as values, so no row is lost (NULL times come first, as
    in a window ordered by time).
    """
    dated = rows.withColumn("_day", F.to_date(time_col))
    local = dated.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_day").orderBy(time_col))
    )
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dated.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_day").alias("_o_day"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys] + [F.col("_day").eqNullSafe(F.col("_o_day"))]
    return local.join(offsets, cond).select(
        *rows.columns, (F.col("_local") + F.col("_offset")).cast("int").alias(out)
    )


def with_previous(rows: DataFrame, keys: list[str], cols: list[str],
                  time_col: str = "collected_at", together: bool = False) -> DataFrame:
    """Add ``_prev_<c>`` for each of ``cols`` and ``_has_prev``: the values of the
    row of the same ``keys`` just before it in ``time_col`` order (rows are unique
    per keys and time), as a lag over the key's whole history would give.

    The lag runs per (keys, UTC day); the first row of a day takes the last row of
    the key's latest earlier day, from a table of one row per key and day that is
    aggregated from the already partitioned rows.  A task so sorts at most one day
    of one key, however long the key's history is.  Rows with a NULL time are
    compared only among themselves: no timed row takes its previous values from
    them.

    With ``together``, a key's whole history is sorted in one task.  This is for callers
    that next group by ``keys`` and gather it there anyway: rows are shuffled once, and
    that grouping finds them in place.
    """
    if together:
        history = Window.partitionBy(*keys).orderBy(time_col)
        before = {f"_prev_{c}": F.lag(c).over(history) for c in cols}
        paired = rows.withColumns(before | {"_before": F.lag(F.lit(True)).over(history), "_before_at": F.lag(time_col).over(history)})
        has_prev = F.col("_before").isNotNull() & (F.col("_before_at").isNotNull() | F.col(time_col).isNull())
        return paired.select(*rows.columns, *[F.when(has_prev, F.col(c)).alias(c) for c in before], has_prev.alias("_has_prev"))
    dated = rows.withColumn("_day", F.to_date(time_col))
    day = Window.partitionBy(*keys, "_day").orderBy(time_col)
    local = dated
    for c in cols:
        local = local.withColumn(f"_prev_{c}", F.lag(c).over(day))
    local = local.withColumn("_first_of_day", F.lag(F.lit(True)).over(day).isNull())
    earlier = Window.partitionBy(*keys).orderBy("_day")
    carry = local.groupBy(*keys, "_day").agg(
        F.max_by(F.struct(*cols), time_col).alias("_last")
    ).select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_day").alias("_c_day"),
             F.lag("_last").over(earlier).alias("_carry"))
    cond = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys] + [F.col("_day").eqNullSafe(F.col("_c_day"))]
    first = F.col("_first_of_day")
    joined = local.join(carry, cond, "left")
    return joined.select(
        *rows.columns,
        *[F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_prev_{c}")).alias(f"_prev_{c}") for c in cols],
        (~first | F.col("_carry").isNotNull()).alias("_has_prev"),
    )


def previous_points_stats(rows: DataFrame, keys: list[str], value: str, n: int,
                          time_col: str = "collected_at") -> DataFrame:
    """Add ``_prev_mean``, ``_prev_std`` (sample deviation) and ``_prev_count`` of
    ``value`` over the ``n`` rows of the same ``keys`` just before each row in
    ``time_col`` order (rows are unique per keys and time).

    Rows are numbered per key (see ``position_in_time``) and cut into chunks of
    ``n``; every chunk is scored in one window partition together with a copy of
    the chunk before it, which holds all earlier rows any of its frames can reach.
    A task so holds at most ``2 * n`` rows of one key, however long its history.
    """
    numbered = position_in_time(rows, keys, time_col, "_idx")
    chunk = F.floor((F.col("_idx") - 1) / F.lit(n))
    own = numbered.withColumn("_chunk", chunk).withColumn("_own", F.lit(True))
    context = numbered.withColumn("_chunk", chunk + 1).withColumn("_own", F.lit(False))
    frame = Window.partitionBy(*keys, "_chunk").orderBy("_idx").rowsBetween(-n, -1)
    scored = own.unionByName(context).select(
        "*",
        F.avg(value).over(frame).alias("_prev_mean"),
        F.stddev_samp(value).over(frame).alias("_prev_std"),
        F.count(value).over(frame).alias("_prev_count"),
    )
    return scored.where(F.col("_own")).drop("_idx", "_chunk", "_own")


def flagged_runs(rows: DataFrame, keys: list[str], flag: str, time_col: str = "collected_at") -> DataFrame:
    """Rows where ``flag`` holds, with ``_run``: equal for flagged rows that follow
    each other without an unflagged row of the same keys between them (the
    position among all rows minus the position among flagged rows)."""
    numbered = position_in_time(rows, keys, time_col, "_all")
    flagged = position_in_time(numbered.where(F.col(flag)), keys, time_col, "_flagged")
    return flagged.withColumn("_run", F.col("_all") - F.col("_flagged")).drop("_all", "_flagged")
