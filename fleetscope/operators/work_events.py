"""Statistics maintenance progress: fold start and finish events into a work log.

Events may arrive late, twice (with new ids) or not at all.  The log is a
min/max fold per item, so it is order-insensitive and idempotent: replaying or
re-ordering events cannot change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

ITEM = ["server_id", "database_name", "schema_name", "object_name", "stat_name"]

# One Stat element of a work message.
STAT_ELEMENT = StructType([
    StructField("id", LongType()),
    StructField("name_schema", StringType()),
    StructField("name_object", StringType()),
    StructField("name_stat", StringType()),
    StructField("maxdop_work", IntegerType()),
    StructField("fullscan_work", IntegerType()),
])

MESSAGE = StructType([StructField("Stat", ArrayType(STAT_ELEMENT))])


def work_log_aggregates():
    """The fold of events into an item's begin and end time (and distinct starts)."""
    return [
        F.min(F.when(F.col("phase") == "start", F.col("event_time"))).alias("begin_time"),
        F.max(F.when(F.col("phase") == "finish", F.col("event_time"))).alias("end_time"),
    ]


def work_log(work_events: DataFrame) -> DataFrame:
    """One row per started item with its earliest start and latest finish (NULL
    while running).  Items never started drop."""
    return work_events.groupBy(*ITEM).agg(*work_log_aggregates()).where(F.col("begin_time").isNotNull())


def running_work(log: DataFrame) -> DataFrame:
    """Items that started but have not finished."""
    return log.where(F.col("end_time").isNull()).select(*ITEM, "begin_time")


def pending_work(worklist: DataFrame, work_events: DataFrame) -> DataFrame:
    """Worklist items no maintenance run has started yet."""
    started = work_events.where(F.col("phase") == "start").select(*ITEM).distinct()
    return worklist.join(started, ITEM, "left_anti").select(
        "server_id", "database_name", "work_id", "schema_name", "object_name", "stat_name"
    )


def maintenance_status(work_events: DataFrame) -> DataFrame:
    """Per started item: running or done, duration in seconds, and distinct starts."""
    agg = work_events.groupBy(*ITEM).agg(
        *work_log_aggregates(),
        F.countDistinct(F.when(F.col("phase") == "start", F.col("event_id"))).alias("starts"),
    ).where(F.col("begin_time").isNotNull())
    duration = (F.unix_micros("end_time") - F.unix_micros("begin_time")).cast("double") / F.lit(1_000_000.0)
    return agg.select(
        *ITEM, "begin_time", "end_time",
        F.when(F.col("end_time").isNull(), "running").otherwise("done").alias("status"),
        F.when(F.col("end_time").isNotNull(), duration).alias("duration_s"),
        "starts",
    )


def decode_work_messages(work_events: DataFrame) -> DataFrame:
    """Decode each message's first Stat element (the body has no root element, so
    it is wrapped in one; XML entities decode)."""
    msgs = work_events.where(F.col("message_body").isNotNull())
    wrapped = F.concat(F.lit("<message>"), F.col("message_body"), F.lit("</message>"))
    parsed = msgs.select(
        "event_id",
        F.from_xml(wrapped, MESSAGE, {"rowTag": "message", "mode": "PERMISSIVE"}).alias("m"),
    )
    first = F.try_element_at(F.col("m.Stat"), F.lit(1))
    return parsed.select(
        "event_id",
        first["id"].alias("work_id"),
        first["name_schema"].alias("schema_name"),
        first["name_object"].alias("object_name"),
        first["name_stat"].alias("stat_name"),
        first["maxdop_work"].alias("maxdop"),
        (first["fullscan_work"] != 0).cast(BooleanType()).alias("fullscan"),
    )


def maintenance_progress(status: DataFrame, pending: DataFrame, readers: int = 4) -> DataFrame:
    """Per database with a started item: items pending, running and done, and the
    seconds the rest will take if ``readers`` items are refreshed at a time, each in
    the mean time of the done ones."""
    database = ["server_id", "database_name"]
    started = status.groupBy(*database).agg(
        F.count(F.when(F.col("status") == "running", 1)).alias("running"),
        F.count(F.when(F.col("status") == "done", 1)).alias("done"),
        F.min("begin_time").alias("begin_time"),
        F.max("end_time").alias("last_time"),
        F.avg("duration_s").alias("avg_duration_s"),
    )
    waiting = pending.groupBy(*database).agg(F.count(F.lit(1)).alias("_pending"))
    left = F.col("pending") + F.col("running")
    return started.join(waiting, database, "left").withColumn("pending", F.coalesce("_pending", F.lit(0))).select(
        *database, "pending", "running", "done", "begin_time", "last_time", "avg_duration_s",
        F.when(left == 0, F.lit(0.0)).otherwise(F.col("avg_duration_s") * left / readers).alias("remaining_s"),
    )
