"""Structured Streaming collectors that keep history tables current.

Each stream lands its micro-batches with ``foreachBatch`` into partitioned history,
appending only rows whose key is not stored yet, so a batch replayed after a
failure, or a query restarted from its checkpoint, never stores a row twice.
Readers apply each table's merge rule.  Queries run with
``availableNow`` here (drain what has arrived, then stop); the same code runs
continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import memory_counters, memory_history, work_events
from fleetscope.plans.io_history_jobs import append_rows, catalog_path, read_io_history
from fleetscope.sources import history
from fleetscope.sources.schemas import ROW_KEYS, SCHEMAS, WORK_EVENTS

K = ["server_id", "collected_at"]


def run_query(writer, checkpoint_location: str, available_now: bool = True) -> None:
    """Start a streaming query: drain what has arrived and stop, or go on every minute."""
    writer = writer.option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def arriving_files(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """Files of ``path`` as a stream; all that have arrived at once unless limited."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def io_stream_collect(spark: SparkSession, file_stats_path: str, master_files_path: str,
                      history_path: str, checkpoint_location: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> None:
    """Turn arriving file I/O rows and catalog rows into stamped latency history.

    Each kind is a stream of its own, and they meet only when the history is read: a
    catalog that arrives late completes what is stored.  The history ignores rows
    it has, so redelivered rows need no state here, and rows of any age are merged:
    servers may deliver days apart."""
    for kind, path, target in (("master_files", master_files_path, catalog_path(history_path)), ("file_stats", file_stats_path, history_path)):
        stream = arriving_files(spark, SCHEMAS[kind], path, max_files_per_trigger)

        def land(batch: DataFrame, batch_id: int, target: str = target) -> None:
            append_rows(batch.sparkSession, batch, target)

        run_query(stream.writeStream.foreachBatch(land), f"{checkpoint_location}/{kind}", available_now)


def stamped_stream_history(spark: SparkSession, history_path: str) -> DataFrame:
    cols = ["server_id", "collected_at", "database_id", "file_id", "file_handle",
            "avg_read_latency_ms", "avg_write_latency_ms", "num_of_reads", "num_of_writes"]
    return read_io_history(spark, history_path).select(*cols)


def _merge_work_log(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*work_events.ITEM).agg(
        F.min("begin_time").alias("begin_time"), F.max("end_time").alias("end_time")
    )


def work_status_stream(spark: SparkSession, events_path: str, log_path: str, checkpoint_location: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> None:
    """Keep the maintenance work log current as events arrive, in any order.

    The fold (earliest start, latest finish) is a streaming aggregation in update
    mode; each micro-batch's changed items are appended to the log table, and reading
    the log folds an item's rows again."""
    events = arriving_files(spark, WORK_EVENTS, events_path, max_files_per_trigger)
    folded = events.groupBy(*work_events.ITEM).agg(*work_events.work_log_aggregates())

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        history.append_new(batch.sparkSession, batch, log_path, [*work_events.ITEM, "begin_time", "end_time"],
                           F.coalesce("begin_time", "end_time"))
        batch.unpersist()

    run_query(folded.writeStream.outputMode("update").foreachBatch(land), checkpoint_location, available_now)


def read_work_log(spark: SparkSession, log_path: str) -> DataFrame:
    none = lambda: work_events.work_log(spark.createDataFrame([], WORK_EVENTS))
    return history.read_merged(spark, log_path, _merge_work_log, empty=none).where(F.col("begin_time").isNotNull()).select(
        *work_events.ITEM, "begin_time", "end_time"
    )


def _collections_stream(spark: SparkSession, paths: dict[str, str], staging_path: str, out_path: str, key: list[str],
                        compute: Callable[..., DataFrame], checkpoint_location: str,
                        max_files_per_trigger: int | None, available_now: bool) -> None:
    """Keep a history current that needs several kinds of rows of a collection.

    These may arrive in different batches, so each batch is first landed in staging
    tables (redelivered rows are not added).  ``compute`` then gets all staged rows of
    the collections the batch touched, one frame per kind in the order of ``paths``, and
    its result is appended with the batch id; a read keeps each collection's latest
    computation.  Only the days the batch touched are read back."""
    kinds = {kind: SCHEMAS[kind].fieldNames() for kind in paths}
    arriving = [arriving_files(spark, SCHEMAS[kind], path, max_files_per_trigger).withColumn("_kind", F.lit(kind))
                for kind, path in paths.items()]
    stream = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), arriving)

    def land(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.persist()
        for kind, columns in kinds.items():
            rows = batch.where(F.col("_kind") == kind).select(*columns)
            history.append_new(s, rows, f"{staging_path}/{kind}", ROW_KEYS[kind])
        touched = batch.select(*K).distinct().checkpoint(eager=True)
        batch.unpersist()
        days = [r[0] for r in touched.select(F.to_date("collected_at")).distinct().collect()]
        staged = []
        for kind, columns in kinds.items():
            stored = history.read_history(s, f"{staging_path}/{kind}")
            stored = (s.createDataFrame([], SCHEMAS[kind]) if stored is None
                      else stored.where(F.col(history.PARTITION).isin(days)).select(*columns))
            staged.append(stored.join(touched, K, "left_semi"))
        computed = compute(*staged).withColumn("batch_id", F.lit(batch_id).cast("long"))
        history.append_new(s, computed, out_path, [*key, "batch_id"])

    run_query(stream.writeStream.foreachBatch(land), checkpoint_location, available_now)


def memory_config_stream(spark: SparkSession, perf_counters_path: str, server_info_path: str,
                         staging_path: str, config_path: str, checkpoint_location: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> None:
    """Per-collection memory configuration from arriving counters and server info."""

    def config(perf: DataFrame, info: DataFrame) -> DataFrame:
        classified = memory_counters.classify_counters(memory_counters.select_memory_counters(perf, info))
        return memory_counters.memory_config(classified, info).drop("row_no")

    paths = {"perf_counters": perf_counters_path, "server_info": server_info_path}
    _collections_stream(spark, paths, staging_path, config_path, K, config, checkpoint_location,
                        max_files_per_trigger, available_now)


def memory_collect_stream(spark: SparkSession, perf_counters_path: str, server_info_path: str, memory_clerks_path: str,
                          staging_path: str, history_path: str, checkpoint_location: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> None:
    """Health, configuration and the memory tree of every collection from arriving
    counters, server info and clerks."""
    paths = {"perf_counters": perf_counters_path, "server_info": server_info_path, "memory_clerks": memory_clerks_path}
    _collections_stream(spark, paths, staging_path, history_path, [*K, "section", "node_id", "name"],
                        memory_history.memory_values, checkpoint_location, max_files_per_trigger, available_now)


def stored_memory_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Memory history with the batch that computed each row; none if nothing is stored."""
    none = "server_id string, collected_at timestamp, section string, node_id int, name string, value decimal(20,2), batch_id long"
    return history.read_merged(spark, history_path, empty=lambda: spark.createDataFrame([], none)).drop(history.PARTITION)


def read_config_history(spark: SparkSession, config_path: str) -> DataFrame:
    return history.read_merged(spark, config_path, memory_history.latest_computation).drop(history.PARTITION)
