"""What took the memory: the memory tree before and during periods of memory pressure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = ["server_id", "run_start"]


def pressure_times(runs: DataFrame, health: DataFrame, server_info: DataFrame) -> DataFrame:
    """Per run of low page life expectancy: ``worst_at``, its earliest collection with the
    lowest value, and ``before_at``, the server's last collection before the run.

    A run's last earlier collection is looked for on the run's first day, and else among
    the last ones of the server's earlier days."""
    life = health.where("counter_name = 'Page life expectancy'").select("server_id", "collected_at", "value")
    inside = F.col("collected_at").between(F.col("run_start"), F.col("run_end")) & (F.col("value") == F.col("min_value"))
    worst = runs.join(life, "server_id").where(inside).groupBy(*RUN).agg(F.min("collected_at").alias("worst_at"))
    collections = server_info.select("server_id", "collected_at").distinct().withColumn("day", F.to_date("collected_at"))
    begun = runs.select(*RUN, F.to_date("run_start").alias("day"))
    same_day = begun.join(collections, ["server_id", "day"]).where("collected_at < run_start").groupBy(*RUN).agg(F.max("collected_at").alias("same_day"))
    last = collections.groupBy("server_id", F.col("day").alias("earlier")).agg(F.max("collected_at").alias("last"))
    earlier = begun.join(last, "server_id").where("earlier < day").groupBy(*RUN).agg(F.max("last").alias("earlier_day"))
    found = worst.join(same_day, RUN, "left").join(earlier, RUN, "left")
    return found.select(*RUN, F.coalesce("same_day", "earlier_day").alias("before_at"), "worst_at")


def memory_changes(times: DataFrame, tree: DataFrame) -> DataFrame:
    """Per run and node of the memory tree: its megabytes before and at the worst moment of
    the run. A node that is missing at one of them counts as 0 in the change."""
    nodes = tree.select("server_id", "collected_at", "node_id", "name", "mb")
    each = times.select("*", F.explode(F.array(F.lit("before"), F.lit("worst"))).alias("moment")).withColumn(
        "collected_at", F.when(F.col("moment") == "before", F.col("before_at")).otherwise(F.col("worst_at")))
    at = lambda moment: F.max(F.when(F.col("moment") == moment, F.col("mb"))).alias(f"{moment}_mb")
    found = each.join(nodes, ["server_id", "collected_at"]).groupBy(*RUN, "before_at", "worst_at", "node_id", "name").agg(at("before"), at("worst"))
    none = F.lit(0).cast("decimal(20,2)")
    change = F.when(F.col("before_at").isNotNull(), F.coalesce("worst_mb", none) - F.coalesce("before_mb", none))
    return found.withColumn("change_mb", change.cast("decimal(21,2)")).orderBy(*RUN, F.col("change_mb").desc_nulls_last(), "node_id", "name")
