"""Column statistics: recompute what a statistics refresh measures, on Spark tables.

For each column: rows, NULLs, distinct values, minimum, maximum and quartiles.  A full
refresh reads every row; a sampled one reads a Bernoulli sample and scales row and NULL
counts by the fraction (the distinct count is the sample's, a lower bound).

Rows are first counted per column and distinct value, all columns in one pass.  Exact
quartiles come from these counts, ranked across ranges of values, so no task ever holds
every distinct value of a column, and a value that fills most of a column is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetscope.session import checkpoint_root
from fleetscope.sources.tables import drop_redelivered

# The quantiles a statistics profile reports.
QUARTILES = [0.25, 0.5, 0.75]

TABLE = ["server_id", "database_name", "object_id"]


def profile_columns(table: DataFrame, columns: list[str], fraction: float | None = None,
                    seed: int = 17) -> DataFrame:
    """One row per column of a Spark table with its statistics (min and max as text;
    quartiles for numeric columns only)."""
    data = table.sample(fraction=fraction, seed=seed) if fraction else table
    scale = 1.0 / fraction if fraction else 1.0
    types = {f.name: f.dataType for f in table.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        aggs += [
            F.count(F.when(col.isNull(), 1)).alias(f"_n{i}"),
            (F.approx_count_distinct(col, 0.01) if fraction else F.countDistinct(col)).alias(f"_d{i}"),
            F.min(col).cast("string").alias(f"_lo{i}"),
            F.max(col).cast("string").alias(f"_hi{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") * scale).cast("long").alias("rows"),
            (F.col(f"_n{i}") * scale).cast("long").alias("nulls"),
            F.col(f"_d{i}").cast("long").alias("distinct_values"),
            F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"),
        )
        for i, c in enumerate(columns)
    ]
    profiled = data.agg(*aggs).select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    numeric = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v"))
        for c in columns if isinstance(types[c], NumericType)
    ]).cast("array<struct<column_name:string,v:double>>")
    counts = data.select(F.explode(numeric).alias("s")).select("s.*").groupBy("column_name", "v").agg(
        F.count(F.lit(1)).alias("n"))
    return profiled.join(exact_quantiles(counts, ["column_name"]), "column_name", "left").withColumn(
        "sampled_fraction", F.lit(fraction if fraction else 1.0))


def exact_quantiles(counts: DataFrame, keys: list[str], probs: list[float] = QUARTILES) -> DataFrame:
    """Per group of ``keys``, the exact quantiles of its non-NULL values, named
    ``p<100 * prob>`` and interpolated between the two nearest ranks.

    ``counts`` has the keys, a distinct value ``v`` (double) and its number of rows
    ``n``.  Values are partitioned by range and summed in order within each partition;
    a table of one row per partition and group gives the rank at which each partition
    starts.  The ranges are checkpointed with their partition id, so the running sums
    and the starts read one partitioning (two range shuffles would sample different
    bounds).  The values at the wanted ranks are picked by a partially merged aggregation.
    """
    spark = counts.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.where(F.col("v").isNotNull()).repartitionByRange(parts, *keys, "v").withColumn(
        "_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part", *keys).agg(F.sum("n").alias("_pn")).select(
        "_part", *keys,
        F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_start"),
        F.sum("_pn").over(Window.partitionBy(*keys)).alias("_total"),
    )
    upto = F.sum("n").over(Window.partitionBy("_part", *keys).orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    placed = ranged.withColumn("_upto", upto).join(starts, ["_part", *keys]).select(
        *keys, "v", "_total",
        (F.col("_start") + F.col("_upto") - F.col("n")).alias("_first"),
        (F.col("_start") + F.col("_upto") - 1).alias("_last"),
    )
    picks, quantiles = [], []
    for i, p in enumerate(probs):
        position = F.lit(p) * (F.col("_total") - 1)
        for side, rank in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            picks.append(F.max(F.when(rank.between(F.col("_first"), F.col("_last")), F.col("v"))).alias(f"_{side}{i}"))
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        quantiles.append((low + (position - F.floor(position)) * (high - low)).alias(f"p{round(p * 100)}"))
    return placed.groupBy(*keys).agg(F.max("_total").alias("_total"), *picks).select(*keys, *quantiles)


def worklist_columns(worklist: DataFrame, db_objects: DataFrame, stats_catalog: DataFrame) -> DataFrame:
    """The columns of each statistic in a worklist, in order, with its table's id."""
    names = drop_redelivered(db_objects, "db_objects").select(*TABLE, "schema_name", "object_name")
    stats = drop_redelivered(stats_catalog, "stats_catalog").select(*TABLE, "stat_name", "stat_columns")
    item = ["server_id", "database_name", "schema_name", "object_name", "stat_name"]
    found = worklist.select(*item).join(names, item[:4]).join(stats, [*TABLE, "stat_name"])
    return found.select(*TABLE, *item[2:], F.posexplode("stat_columns").alias("at", "column_name")).select(
        *TABLE, *item[2:], (F.col("at") + 1).alias("column_position"), "column_name")


def refresh_statistics(listed: DataFrame, table_rows: DataFrame, fraction: float | None = None,
                       seed: int = 17) -> DataFrame:
    """Recompute every listed statistic column (see ``worklist_columns``) from the rows
    of its own server's and database's table.

    ``status`` is 'refreshed', or 'no rows' for a column of whose table no row is at hand;
    its figures are then NULL.  A row that lacks the column's cell counts as NULL.  Numbers and texts are exact values: texts that differ in case
    differ.  Quartiles are given for columns of numbers."""
    column = [*TABLE, "column_name"]
    rows = drop_redelivered(table_rows, "table_rows")
    rows = rows.sample(fraction=fraction, seed=seed) if fraction else rows
    cells = rows.select(*TABLE, F.explode("cells").alias("c")).select(*TABLE, "c.*")
    checkpoint_root(table_rows.sparkSession)
    counts = cells.groupBy(*column, "number", "text").agg(F.count(F.lit(1)).alias("n")).join(
        listed.select(*column).distinct(), column, "left_semi").checkpoint(eager=True)
    missing = F.col("number").isNull() & F.col("text").isNull()
    scale = 1.0 / fraction if fraction else 1.0
    measured = counts.groupBy(*column).agg(
        F.sum(F.when(~missing, F.col("n"))).alias("_filled"),
        F.count(F.when(~missing, 1)).alias("distinct_values"),
        F.coalesce(F.min("number").cast("string"), F.min("text")).alias("min_value"),
        F.coalesce(F.max("number").cast("string"), F.max("text")).alias("max_value"),
    )
    numbers = counts.select(*column, F.col("number").cast("double").alias("v"), "n")
    at_hand = rows.groupBy(*TABLE).agg(F.count("*").alias("_rows"))
    measured = listed.join(at_hand, TABLE, "left").join(measured, column, "left").withColumns({
        "rows": (F.col("_rows") * scale).cast("long"),
        "nulls": ((F.col("_rows") - F.coalesce("_filled", F.lit(0))) * scale).cast("long"),
        "distinct_values": F.when(F.col("_rows").isNotNull(), F.coalesce("distinct_values", F.lit(0)))})
    return measured.join(exact_quantiles(numbers, column), column, "left").select(
        *listed.columns, F.when(F.col("rows").isNull(), "no rows").otherwise("refreshed").alias("status"),
        "rows", "nulls", "distinct_values", "min_value", "max_value", "p25", "p50", "p75",
        F.lit(fraction if fraction else 1.0).alias("sampled_fraction"),
    )


def statistics_density(stats_catalog: DataFrame, table_rows: DataFrame) -> DataFrame:
    """How selective each leading part of a statistic's columns is: distinct
    combinations of values and their inverse, over all rows of the statistic's table.

    NULL counts as a value; a column's value is its number and text together, so a
    number never equals a text.  Rows are first counted per full combination, and only
    those are cut to their prefixes; each shuffle so carries one row per combination and
    task, however many rows share it."""
    stats = drop_redelivered(stats_catalog, "stats_catalog").select(*TABLE, "stats_id", "stat_name", "stat_columns")

    def value(column):
        cell = F.try_element_at(F.filter("cells", lambda c: c["column_name"] == column), F.lit(1))
        return F.struct(cell["number"].alias("number"), cell["text"].alias("text"))

    statistic = [*TABLE, "stats_id", "stat_name", "stat_columns"]
    rows = drop_redelivered(table_rows, "table_rows").join(stats, TABLE)
    whole = rows.groupBy(*statistic, F.transform("stat_columns", value).alias("combination")).agg(
        F.count(F.lit(1)).alias("n"))
    length = F.explode(F.sequence(F.lit(1), F.size("stat_columns"))).alias("prefix_length")
    cut = whole.where(F.size("stat_columns") > 0).select("*", length).withColumn(
        "combination", F.slice("combination", F.lit(1), F.col("prefix_length")))
    distinct = cut.groupBy(*statistic, "prefix_length", "combination").agg(F.sum("n").alias("n"))
    counted = distinct.groupBy(*statistic, "prefix_length").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_count"))
    return counted.select(
        *TABLE, "stats_id", "stat_name", "prefix_length",
        F.slice("stat_columns", F.lit(1), F.col("prefix_length")).alias("prefix_columns"),
        "row_count", "distinct_count", (F.lit(1.0) / F.col("distinct_count")).alias("density"),
    )


def statistics_without_rows(stats_catalog: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Statistics whose table has no rows at hand, so that nothing can be computed."""
    return drop_redelivered(stats_catalog, "stats_catalog").join(table_rows.select(*TABLE).distinct(), TABLE, "left_anti").select(
        *TABLE, "stats_id", "stat_name")
