"""How regularly each kind of telemetry was collected from each server."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.series import with_previous

SECOND = 1_000_000


def telemetry_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per server found in any of ``tables`` and per table: its collections, the
    usual (median) and the longest time between two of them, how many intervals were
    longer than twice the usual one, and how long before the table's latest collection
    the server fell silent."""
    series = ["server_id", "source"]
    each = [rows.select("server_id", "collected_at").distinct().withColumn("source", F.lit(name)) for name, rows in tables.items()]
    times = with_previous(reduce(DataFrame.unionByName, each), series, ["collected_at"])
    times = times.withColumn("interval", F.unix_micros("collected_at") - F.unix_micros("_prev_collected_at"))
    seen = times.groupBy(*series).agg(
        F.count("*").alias("collections"), F.min("collected_at").alias("first_at"), F.max("collected_at").alias("last_at"),
        F.percentile("interval", 0.5).alias("usual"), F.max("interval").alias("longest"))
    gaps = times.join(seen.select(*series, "usual"), series).where(F.col("interval") > 2 * F.col("usual")).groupBy(*series).agg(F.count("*").alias("gaps"))
    latest = seen.groupBy("source").agg(F.max("last_at").alias("latest"))
    expected = seen.select("server_id").distinct().withColumn("source", F.explode(F.array(*map(F.lit, tables))))
    found = expected.join(seen, series, "left").join(gaps, series, "left").join(latest, "source", "left")
    none = F.lit(0).cast("long")
    return found.select(
        *series, F.coalesce("collections", none).alias("collections"), "first_at", "last_at",
        (F.col("usual") / SECOND).alias("usual_interval_s"), (F.col("longest") / SECOND).alias("longest_interval_s"),
        F.coalesce("gaps", none).alias("gaps"),
        ((F.unix_micros("latest") - F.unix_micros("last_at")) / SECOND).alias("silent_s"))
