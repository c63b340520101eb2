"""Snapshot comparison: resolve an interval to two collections per server and
slice the rows of those collections.

The bounds are one row per server.  They are never collected to the driver; they
stay a DataFrame, and adaptive execution turns the joins against them into
broadcast joins once their (measured) size is known to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.scalars import span_text, to_minute, ts_lit
from fleetscope.session import checkpoint_root


def stamp_snapshot(df: DataFrame, at=None, grain: str | None = None, time_col: str = "collected_at") -> DataFrame:
    """Give all rows of a collection one time: ``at`` when given (the time the
    collector stamps a whole run with), else the row's own time, cut to ``grain``
    ('minute' for I/O history) or kept at full precision (``grain=None``)."""
    t = ts_lit(at) if at is not None else F.col(time_col)
    if grain is not None:
        t = F.date_trunc(grain, t)
    return df.withColumn(time_col, t)


def resolve_interval(stamps: DataFrame, start, end, time_col: str = "stamp",
                     cut_to_minute: bool = True) -> DataFrame:
    """Per server: the first time at or after ``start`` and the last at or before ``end``.

    ``stamps`` needs ``server_id`` and ``time_col``.  Either bound may be NULL; a
    request inside a gap gives a first bound after the last one (``is_reversed``).
    """
    s, e = ts_lit(start), ts_lit(end)
    if cut_to_minute:
        s, e = to_minute(s), to_minute(e)
    t = F.col(time_col)
    return (
        stamps.groupBy("server_id")
        .agg(
            F.min(F.when(t >= s, t)).alias("first_stamp"),
            F.max(F.when(t <= e, t)).alias("last_stamp"),
        )
        .withColumn("is_reversed", F.col("first_stamp") > F.col("last_stamp"))
    )


def snapshot_at(rows: DataFrame, bounds: DataFrame, side: str, time_col: str = "stamp") -> DataFrame:
    """All rows of each server's resolved first (``side='first'``) or last collection."""
    if side not in ("first", "last"):
        raise ValueError("side must be 'first' or 'last'")
    chosen = bounds.select(
        "server_id", F.col(f"{side}_stamp").alias(time_col)
    ).where(F.col(time_col).isNotNull())
    return rows.join(chosen, ["server_id", time_col], "left_semi")


def complete_bounds(bounds: DataFrame) -> DataFrame:
    """Only servers with both bounds resolved."""
    return bounds.where(F.col("first_stamp").isNotNull() & F.col("last_stamp").isNotNull())


def interval_summary(bounds: DataFrame, start, end) -> DataFrame:
    """Two rows per server: the requested interval as given and the found one."""
    requested = bounds.select(
        "server_id",
        F.lit("Requested interval").alias("kind"),
        ts_lit(start).alias("begin_time"),
        ts_lit(end).alias("end_time"),
    )
    found = bounds.select(
        "server_id",
        F.lit("Found time interval").alias("kind"),
        to_minute("first_stamp").alias("begin_time"),
        to_minute("last_stamp").alias("end_time"),
    )
    return requested.unionByName(found).withColumn(
        "span_text", span_text("begin_time", "end_time")
    )


def cut_to_interval(stamps: DataFrame, start, end, *tables: DataFrame) -> list[DataFrame]:
    """Each of ``tables`` cut to two collections per server: the first at or after
    ``start`` and the last at or before ``end`` among the collections in ``stamps``
    (server_id, collected_at).  The cut rows are checkpointed, so what is computed from
    them costs two collections per server, however long the history is and however often
    they are read."""
    checkpoint_root(stamps.sparkSession)
    times = stamps.select("server_id", F.col("collected_at").alias("stamp"))
    chosen = complete_bounds(resolve_interval(times, start, end)).select(
        "server_id", F.explode(F.array("first_stamp", "last_stamp")).alias("collected_at")).distinct().checkpoint(eager=True)
    return [t.join(chosen, ["server_id", "collected_at"], "left_semi").checkpoint(eager=True) for t in tables]
