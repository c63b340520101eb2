"""Summaries that are stored per hour or day and answer questions about any period.

A summary is a fraction of the telemetry it stands for, its size is bounded, and the
summaries of several periods merge into that of all of them within a stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.scalars import to_hour, utc_day
from fleetscope.operators.blocking import statement_pattern
from fleetscope.operators.file_io import steady_pairs

#: Size of a quantile sketch. A result's rank is off by less than 0.4 % of the values in 99
#: of 100 cases, and by 1 % practically never, however many sketches are merged.
SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

#: A day's summary leaves out statements below this share of the day's requests, so it has
#: at most 2000 of them, and a count over any period lacks less than this share of all.
SMALLEST_SHARE = 0.0005


def hourly_latencies(first_collections: DataFrame) -> DataFrame:
    """Per server, measure (read or write) and hour: a quantile sketch of the latencies
    between consecutive collections of each file, their number and the largest."""
    of = lambda kind: F.struct(F.lit(kind).alias("measure"), F.col(f"d_num_of_{kind}s").alias("n"), F.col(f"d_io_stall_{kind}_ms").alias("stall"))
    each = steady_pairs(first_collections).select("server_id", to_hour("collected_at").alias("hour"), F.explode(F.array(of("read"), of("write"))).alias("m"))
    values = each.where("m.n > 0").select("server_id", "m.measure", "hour", (F.col("m.stall") / F.col("m.n")).alias("ms"))
    return values.groupBy("server_id", "measure", "hour").agg(
        F.kll_sketch_agg_double("ms", F.lit(SKETCH_SIZE)).alias("sketch"), F.count("*").alias("points"), F.max("ms").alias("max_ms"))


def latencies_of_period(summaries: DataFrame) -> DataFrame:
    """Usual and worst latencies per server and measure from hourly summaries."""
    merged = summaries.groupBy("server_id", "measure").agg(
        F.sum("points").alias("points"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"), F.max("max_ms").alias("max_ms"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("server_id", "measure", "points", *found, "max_ms")


def daily_statements(requests: DataFrame) -> DataFrame:
    """Per server and day: the day's frequent statement patterns with their exact number of
    requests, and one row with a NULL pattern for the number of all requests."""
    seen = requests.where("input_buffer is not null").select(
        "server_id", utc_day("collected_at").alias("day"), statement_pattern(F.col("input_buffer")).alias("pattern"))
    counts = seen.groupBy("server_id", "day", "pattern").agg(F.count("*").alias("requests"))
    totals = counts.groupBy("server_id", "day").agg(F.sum("requests").alias("total"))
    frequent = counts.join(totals, ["server_id", "day"]).where(F.col("requests") >= SMALLEST_SHARE * F.col("total"))
    return frequent.select("server_id", "day", "pattern", "requests").unionByName(
        totals.select("server_id", "day", F.lit(None).cast("string").alias("pattern"), F.col("total").alias("requests")))


def frequent_statements(summaries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Statement patterns with at least ``min_share`` of a server's requests, from daily
    summaries. A pattern's number of requests may lack up to ``SMALLEST_SHARE`` of all,
    so patterns that much below ``min_share`` can be among the result."""
    sums = summaries.groupBy("server_id", "pattern").agg(F.sum("requests").alias("requests"))
    totals = sums.where("pattern is null").select("server_id", F.col("requests").alias("total_requests"))
    found = sums.where("pattern is not null").join(totals, "server_id")
    return found.where(F.col("requests") >= (min_share - SMALLEST_SHARE) * F.col("total_requests")).select(
        "server_id", "pattern", "requests", "total_requests")
