"""Memory history as rows of values: health, configuration and the memory tree.

One row holds one value of one collection, named by section, tree node and name, so
two collections can be compared by name however their counters differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators import memory_counters as mc
from fleetscope.operators import memory_tree as mt
from fleetscope.operators.snapshots import complete_bounds, resolve_interval
from fleetscope.session import checkpoint_root

K = ["server_id", "collected_at"]
CONFIGURATION = ["min_server_mb", "max_server_mb", "target_mb", "total_mb", "physical_mb", "locked_pages_mb"]


def tree_inputs(perf_counters: DataFrame, server_info: DataFrame, memory_clerks: DataFrame
                ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Counter and clerk stages the tree reads many times, materialized once.

    The tree has a dozen branches over the same counters; checkpointing the shared
    stages (to the shared checkpoint folder) keeps each branch a scan of a small
    table instead of a re-run of the whole counter pipeline.  Each stage is
    hash-partitioned on the snapshot key first, so the per-collection aggregates
    and windows of the tree reuse that partitioning instead of shuffling again."""
    spark = perf_counters.sparkSession
    checkpoint_root(spark)

    def by_collection(df: DataFrame) -> DataFrame:
        return df.repartition(*K).checkpoint(eager=True)

    classified = by_collection(mc.classify_counters(mc.select_memory_counters(perf_counters, server_info)))
    harmonized = by_collection(mc.harmonize_counter_names(mc.drop_superseded_counters(mc.normalize_counter_units(classified))))
    described = by_collection(mt.describe_clerks(mt.clerk_usage(memory_clerks, server_info), mt.clerk_labels(spark)))
    return harmonized, classified, described, by_collection(server_info)


def memory_values(perf_counters: DataFrame, server_info: DataFrame, memory_clerks: DataFrame) -> DataFrame:
    """Every value kept in memory history: K, section (health, config or distribution),
    node_id (tree nodes only), name and value.  Tree nodes that are not above 0 are NULL."""
    harmonized, classified, described, info = tree_inputs(perf_counters, server_info, memory_clerks)

    def rows(df: DataFrame, section: str, node_id, name, value) -> DataFrame:
        return df.select(
            *K, F.lit(section).alias("section"), node_id.cast("int").alias("node_id"), name.alias("name"),
            value.cast("decimal(20,2)").alias("value"))

    settings = F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("decimal(20,2)").alias("value")) for c in CONFIGURATION]))
    config = mc.memory_config(classified, info).select(*K, settings.alias("s"))
    tree = mt.memory_tree(harmonized, classified, described, info)
    return (
        rows(mc.memory_health(classified), "health", F.lit(None), F.col("counter_name"), F.col("value"))
        .unionByName(rows(config, "config", F.lit(None), F.col("s.name"), F.col("s.value")))
        .unionByName(rows(tree, "distribution", F.col("node_id"), F.col("name"), F.when(F.col("mb") > 0, F.col("mb"))))
    )


def latest_computation(rows: DataFrame) -> DataFrame:
    """Of each collection, the rows of the batch that computed it last."""
    newest = F.max("batch_id").over(Window.partitionBy(*K))
    return rows.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop("_newest", "batch_id")


def change_between(stored: DataFrame, start, end) -> DataFrame:
    """Every value of stored memory history at two times and its change.

    Per server, the first collection at or after ``start`` and the last at or before
    ``end`` (both cut to the minute) are compared; all others are left out before
    anything is computed.  Values match by section, node and name; one that is missing
    in either collection drops.  A NULL tree node counts as 0 in its change."""
    stamps = stored.select("server_id", F.col("collected_at").alias("stamp")).distinct()
    bounds = complete_bounds(resolve_interval(stamps, start, end)).select(
        "server_id", F.col("first_stamp").alias("first_at"), F.col("last_stamp").alias("last_at"))
    chosen = bounds.select("*", F.explode(F.array_distinct(F.array("first_at", "last_at"))).alias("collected_at"))
    rows = latest_computation(stored.join(chosen, K))
    at_first, at_last = (F.col("collected_at") == F.col(c) for c in ("first_at", "last_at"))
    both = rows.groupBy("server_id", "first_at", "last_at", "section", "node_id", "name").agg(
        F.max(F.when(at_first, F.col("value"))).alias("start_value"),
        F.max(F.when(at_last, F.col("value"))).alias("end_value"),
        F.max(at_first).alias("_in_first"), F.max(at_last).alias("_in_last"),
    ).where("_in_first and _in_last")

    def operand(c: str):
        return F.when(F.col("section") == "distribution", F.coalesce(c, F.lit(0).cast("decimal(20,2)"))).otherwise(F.col(c))

    delta = (operand("end_value") - operand("start_value")).cast("decimal(21,2)").alias("delta")
    return both.drop("_in_first", "_in_last").withColumn("delta", delta)
