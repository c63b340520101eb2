"""Alerts on maintenance that doesn't finish in time, while its events arrive.

The stream keeps each item's start and finish times as state, so events may arrive in any
order and any number of times. Each batch appends what it changes to a table of runs:
all runs of the items that it touches, and the waiting runs whose time ran out between the
latest event before the batch and the latest one now. The last row of a run says whether
it is overdue. A late event that puts a run right so takes its alert back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.work_events import ITEM
from fleetscope.sources import history
from fleetscope.sources.schemas import WORK_EVENTS
from fleetscope.streaming.collectors import arriving_files, run_query

RUN = [*ITEM, "start_time"]
ROWS = [*RUN, "due_at", "finished_at", "overdue"]


def item_runs(items: DataFrame, limit_minutes: int) -> DataFrame:
    """One row per run from each item's distinct ``starts`` and ``finishes``.

    A finish belongs to the latest start at or before it; a run's first one counts."""
    starts = items.withColumn("starts", F.array_sort("starts")).select(*ITEM, "starts", "finishes", F.posexplode("starts").alias("at", "start_time"))
    following = F.get("starts", F.col("at") + 1)
    own = F.filter("finishes", lambda f: (f >= F.col("start_time")) & (following.isNull() | (f < following)))
    return starts.select(*RUN, (F.col("start_time") + F.make_interval(mins=F.lit(limit_minutes))).alias("due_at"), F.array_min(own).alias("finished_at"))


def latest_rows(runs: DataFrame) -> DataFrame:
    """The last row of each run."""
    rest = [c for c in ROWS if c not in RUN]
    return runs.groupBy(*RUN).agg(F.max_by(F.struct(*rest), "batch_id").alias("last")).select(*RUN, "last.*")


def watch_maintenance(spark: SparkSession, events_path: str, runs_path: str, clock_path: str, checkpoint_location: str,
                      limit_minutes: int = 10, max_files_per_trigger: int | None = None, available_now: bool = True) -> None:
    """Keep the table of runs at ``runs_path`` current from arriving work events."""
    events = arriving_files(spark, WORK_EVENTS, events_path, max_files_per_trigger)
    times = lambda phase: F.collect_set(F.when(F.col("phase") == phase, F.col("event_time")))
    items = events.groupBy(*ITEM).agg(times("start").alias("starts"), times("finish").alias("finishes"), F.max("event_time").alias("latest"))

    def land(batch: DataFrame, batch_id: int) -> None:
        s, batch = batch.sparkSession, batch.persist()
        clocks = history.read_history(s, clock_path)
        before = None if clocks is None else clocks.where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        latest = batch.agg(F.max("latest")).first()[0]
        now = max(t for t in (before, latest) if t is not None) if before or latest else None
        if now is None:
            return
        touched = item_runs(batch, limit_minutes)
        rows = touched.withColumn("overdue", F.coalesce("finished_at", F.lit(now)) > F.col("due_at"))
        stored = history.read_history(s, runs_path)
        if stored is not None and before is not None:
            # only runs that began one limit before these times can have run out meanwhile
            began = lambda t: F.to_date(F.lit(t) - F.make_interval(mins=F.lit(limit_minutes)))
            days = stored.where(F.col(history.PARTITION).between(began(before), began(now)) & (F.col("batch_id") < batch_id))
            out_of_time = latest_rows(days).where(F.col("finished_at").isNull() & ~F.col("overdue") & (F.col("due_at") < F.lit(now)))
            rows = rows.unionByName(out_of_time.join(batch, ITEM, "left_anti").withColumn("overdue", F.lit(True)))
        history.append_new(s, rows.withColumn("batch_id", F.lit(batch_id).cast("long")), runs_path, [*RUN, "batch_id"], "start_time")
        # last, so that a batch that failed before finds the clock as it was
        clock = s.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(now).alias("latest"))
        history.append_new(s, clock, clock_path, ["batch_id"], "latest")
        batch.unpersist()

    run_query(items.writeStream.outputMode("update").foreachBatch(land), checkpoint_location, available_now)


def overdue_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    """Runs that are overdue by all that has arrived."""
    stored = history.read_history(spark, runs_path)
    if stored is None:
        text, time = (f"{{}} {kind}" for kind in ("string", "timestamp"))
        columns = [*(text.format(c) for c in ITEM), *(time.format(c) for c in ("start_time", "due_at", "finished_at"))]
        return spark.createDataFrame([], ", ".join(columns))
    return latest_rows(stored).where("overdue").drop("overdue")
