"""Plan of the next maintenance window: what is refreshed when, and what no longer fits."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.scalars import safe_double_ratio
from fleetscope.operators.catalog import C, objects
from fleetscope.operators.work_events import ITEM
from fleetscope.sources.tables import drop_redelivered

#: Expected time of a refresh in a database where none has finished yet.
FIRST_GUESS_MS = 60_000


def modified_shares(stats_catalog: DataFrame, db_objects: DataFrame) -> DataFrame:
    """Per named statistic, the largest share of rows modified since its last update."""
    names = objects(db_objects).select(*C, "object_id", "schema_name", "object_name")
    return drop_redelivered(stats_catalog, "stats_catalog").join(names, [*C, "object_id"]).groupBy(*ITEM).agg(
        F.max(safe_double_ratio("modification_counter", "rows")).alias("mod_ratio")
    )


def expected_times(worklist: DataFrame, status: DataFrame) -> DataFrame:
    """The worklist with ``expected_ms``: how long an item took when it was last done,
    else the mean of its database's done items, else ``FIRST_GUESS_MS``."""
    took = F.unix_micros("end_time") - F.unix_micros("begin_time")
    done = status.where(F.col("status") == "done").select(*ITEM, took.alias("_took"))
    means = done.groupBy(*C).agg(F.sum("_took").alias("_sum"), F.count(F.lit(1)).alias("_done"))
    # whole numbers throughout, so that halves round up on every machine
    own = F.expr("(_took + 500) div 1000")
    mean = F.expr("(2 * _sum + 1000 * _done) div (2000 * _done)")
    return worklist.join(done, ITEM, "left").join(means, C, "left").withColumn(
        "expected_ms", F.greatest(F.coalesce(own, mean, F.lit(FIRST_GUESS_MS)), F.lit(0)).cast("long")
    ).drop("_took", "_sum", "_done")


def _assign(readers: int):
    """Give rows, in their order, to the reader free earliest; each database starts anew."""

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        database, free = None, []
        for batch in batches:
            chosen, starts = [], []
            for server, name, ms in zip(batch["server_id"], batch["database_name"], batch["expected_ms"]):
                if (server, name) != database:
                    database, free = (server, name), [(0, reader) for reader in range(1, readers + 1)]
                start, reader = free[0]
                heapq.heapreplace(free, (start + ms, reader))
                chosen.append(reader)
                starts.append(start)
            yield batch.assign(reader=chosen, start_ms=starts)

    return plan


def maintenance_window_plan(worklist: DataFrame, shares: DataFrame, status: DataFrame,
                            window_minutes: int = 120, readers: int = 4) -> DataFrame:
    """When each worklist item is refreshed if ``readers`` items per database run at a
    time, most modified first, and whether it ends within the window.

    Items go to tasks by database, sorted, and pass through in batches: a task keeps only
    the time at which each reader is free, however long a database's worklist is.
    """
    if readers < 1:
        raise ValueError("at least one reader is needed")
    queue = (
        expected_times(worklist, status).join(shares, ITEM, "left")
        .select(*C, "work_id", "schema_name", "object_name", "stat_name", "mod_ratio", "expected_ms")
        .repartition(*C)
        .sortWithinPartitions(*C, F.col("mod_ratio").desc_nulls_last(), "work_id")
    )
    schema = ("server_id string, database_name string, work_id int, schema_name string, object_name string, "
              "stat_name string, mod_ratio double, expected_ms long, reader int, start_ms long")
    end = F.col("start_ms") + F.col("expected_ms")
    return queue.mapInPandas(_assign(readers), schema).withColumn("end_ms", end).withColumn(
        "fits", F.col("end_ms") <= window_minutes * 60_000
    )
