"""Memory performance counters: selection, classification, units and naming, and
the per-collection health and configuration rows built from them.

Names in counter exports are right-padded to 128 characters and compare without
case, so every match uses ``lower(rtrim(name))``.  Servers with a major version
below 11 ("old" servers) report several Buffer Manager page counters in place of
Memory Manager ones.  Work is keyed by the snapshot key K; the only join partner,
``server_info``, has one row per K.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.scalars import kb_to_mb, major_version, pages_to_mb, trimmed_lower
from fleetscope.operators.series import flagged_runs, with_previous
from fleetscope.operators.snapshots import complete_bounds, cut_to_interval, resolve_interval, snapshot_at
from fleetscope.sources.tables import drop_redelivered

K = ["server_id", "collected_at"]

# Memory Manager counters kept by the selection (compared in lower case).
MEMORY_MANAGER_COUNTERS = [
    "memory grants outstanding", "memory grants pending",
    "granted workspace memory (kb)", "maximum workspace memory (kb)",
    "target server memory (kb)", "total server memory (kb)", "connection memory (kb)",
    "lock memory (kb)", "optimizer memory (kb)", "sql cache memory (kb)", "free memory (kb)",
    "reserved server memory (kb)", "database cache memory (kb)", "stolen server memory (kb)",
    "log pool memory (kb)",
]

# Objects whose page, node-memory and life-expectancy counters are kept.
PAGE_OBJECTS = ["buffer node", "buffer manager", "memory node", "plan cache"]

# Families in the order they are searched for in the object name.
FAMILIES = ["Memory Manager", "Buffer Manager", "Plan Cache", "Buffer Node", "Memory Node",
            "Cursor", "Databases"]

# Short names of old buffer counters and the memory-tree names they take.
TREE_NAMES = {
    "free": "Free Memory",
    "database": "Database Cache Memory",
    "stolen": "Stolen Server Memory",
    "reserved": "Reserved Server Memory",
    "foreign": "Foreign Node Memory",
}


def server_versions(server_info: DataFrame) -> DataFrame:
    """K, service name and whether the server is an old version (major below 11)."""
    return server_info.select(
        *K, "service_name", (major_version("product_version") < 11).alias("is_old")
    )


def select_memory_counters(perf_counters: DataFrame, server_info: DataFrame) -> DataFrame:
    """Memory-related counters of each server's own instance (columns untrimmed).

    Keeps ``is_old`` for the steps that differ by version.  Redelivered rows are dropped
    last, when few rows are left."""
    return drop_redelivered(delivered_memory_counters(perf_counters, server_info), "perf_counters")


def delivered_memory_counters(perf_counters: DataFrame, server_info: DataFrame) -> DataFrame:
    """The selected counters with their redelivered copies, enough to see which exist."""
    joined = perf_counters.join(server_versions(server_info), K, "inner")
    prefix = F.when(F.upper("service_name") == "MSSQLSERVER", F.lit("sqlserver:")).otherwise(
        F.concat(F.lit("mssql$"), F.lower("service_name"), F.lit(":"))
    )
    obj, ctr, inst = trimmed_lower("object_name"), trimmed_lower("counter_name"), trimmed_lower("instance_name")
    own = obj.startswith(prefix)
    local = obj.substr(F.length(prefix) + 1, F.length(obj))
    page_counter = (
        F.concat(ctr, F.lit(" ")).contains("pages ")
        | ctr.contains("node memory (kb)")
        | (ctr == "page life expectancy")
    )
    keep = own & (
        (local.isin(PAGE_OBJECTS) & page_counter)
        | ((local == "memory manager") & ctr.isin(MEMORY_MANAGER_COUNTERS))
        | ((local == "cursor manager by type") & (ctr == "cursor memory usage") & (inst == "_total"))
    )
    return joined.where(keep).select(*K, "object_name", "counter_name", "instance_name", "cntr_value", "is_old")


def classify_counters(selected: DataFrame) -> DataFrame:
    """Family (first listed family found in the object name), trimmed names and the
    short name (counter name up to its first space)."""
    obj = F.lower("object_name")
    family = F.lit(None).cast("string")
    for name in reversed(FAMILIES):
        family = F.when(obj.contains(name.lower()), F.lit(name)).otherwise(family)
    counter = F.rtrim("counter_name")
    return selected.select(
        *K, family.alias("family"), counter.alias("counter_name"),
        F.rtrim("instance_name").alias("instance_name"),
        F.substring_index(counter, " ", 1).alias("short_name"),
        "cntr_value", "is_old",
    )


def normalize_counter_units(classified: DataFrame) -> DataFrame:
    """Megabytes with two decimals (pages / 128, KB and cursor memory / 1024) and the
    unit stripped from the name; the raw value is kept."""
    low = F.lower("counter_name")
    value_mb = (
        F.when(low.endswith("pages"), pages_to_mb("cntr_value"))
        .when(low.endswith("(kb)") | (low == "cursor memory usage"), kb_to_mb("cntr_value"))
        .otherwise(F.col("cntr_value").cast("decimal(20,2)"))
    )
    name = F.trim(F.regexp_replace(F.regexp_replace("counter_name", r"(?i) \(KB\)", ""), r" [Pp]ages$", ""))
    return classified.select(
        *K, "family", name.alias("name"), "instance_name", "short_name",
        value_mb.alias("value_mb"), "cntr_value", "is_old",
    )


def drop_superseded_counters(normalized: DataFrame) -> DataFrame:
    """Drop a Buffer Manager (Buffer Node) row when a Memory Manager (Memory Node) row
    of the same collection has the same short name, in any instance."""
    superseding = normalized.where(F.col("family").isin("Memory Manager", "Memory Node")).select(
        *K,
        F.when(F.col("family") == "Memory Manager", "Buffer Manager").otherwise("Buffer Node").alias("family"),
        F.lower("short_name").alias("_short"),
    ).distinct()
    keyed = normalized.withColumn("_short", F.lower("short_name"))
    return keyed.join(superseding, [*K, "family", "_short"], "left_anti").drop("_short")


def harmonize_counter_names(remaining: DataFrame) -> DataFrame:
    """Move remaining buffer rows to the memory families and give the old short
    names (Free, Database, Stolen, Reserved, Foreign) the memory tree's full names,
    unless the collection's Memory Manager already has that name."""
    rename = F.create_map(*[x for k, v in TREE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    is_buffer = F.col("family").isin("Buffer Manager", "Buffer Node")
    candidate = F.when(is_buffer, F.try_element_at(rename, F.lower("name")))
    taken = remaining.where(F.col("family") == "Memory Manager").select(
        *K, F.lower("name").alias("_new"), F.lit(True).alias("_taken")
    ).distinct()
    with_candidate = remaining.withColumn("_new", F.lower(candidate)).withColumn("_candidate", candidate)
    joined = with_candidate.join(taken, [*K, "_new"], "left")
    moved_family = (
        F.when(F.col("family") == "Buffer Manager", "Memory Manager")
        .when(F.col("family") == "Buffer Node", "Memory Node")
        .otherwise(F.col("family"))
    )
    new_name = F.when(F.col("_candidate").isNotNull() & F.col("_taken").isNull(), F.col("_candidate")).otherwise(
        F.col("name")
    )
    return joined.select(
        *K, moved_family.alias("family"), new_name.alias("name"), "instance_name", "short_name",
        "value_mb", "cntr_value", "is_old",
    )


def memory_counter_pipeline(perf_counters: DataFrame, server_info: DataFrame) -> dict[str, DataFrame]:
    """All counter stages, named by step."""
    selected = select_memory_counters(perf_counters, server_info)
    classified = classify_counters(selected)
    normalized = normalize_counter_units(classified)
    remaining = drop_superseded_counters(normalized)
    return {
        "selected": selected,
        "classified": classified,
        "normalized": normalized,
        "remaining": remaining,
        "harmonized": harmonize_counter_names(remaining),
    }


def memory_health(classified: DataFrame) -> DataFrame:
    """Per collection: memory grants outstanding and pending, page life expectancy
    (and per node when two or more Buffer Node instances report) with its
    recommended minimum max(300, ceil(cache_mb / 4096 * 5) * 60)."""
    low = F.lower("counter_name")
    fam = F.col("family")
    grants = classified.where((fam == "Memory Manager") & low.isin("memory grants outstanding", "memory grants pending"))
    ple = classified.where(fam.isin("Buffer Manager", "Buffer Node") & (low == "page life expectancy"))
    nodes = classified.where(fam == "Buffer Node").groupBy(*K).agg(
        F.countDistinct("instance_name").alias("_nodes")
    )
    ple = ple.join(nodes, K, "left").where(
        (fam == "Buffer Manager") | (F.coalesce("_nodes", F.lit(0)) >= 2)
    )
    # Buffer cache size per family and instance: Database Cache Memory (KB) on modern
    # servers (it pairs with the server-wide row), Database pages on old ones.
    cache_modern = classified.where(
        ~F.col("is_old") & (fam == "Memory Manager") & (low == "database cache memory (kb)")
    ).select(*K, F.lit("Buffer Manager").alias("family"), "instance_name", kb_to_mb("cntr_value").alias("cache_mb"))
    cache_old = classified.where(
        F.col("is_old") & fam.isin("Buffer Manager", "Buffer Node") & (low == "database pages")
    ).select(*K, "family", "instance_name", pages_to_mb("cntr_value").alias("cache_mb"))
    cache = cache_modern.unionByName(cache_old)
    ple = ple.join(cache, [*K, "family", "instance_name"], "left")
    recommended = F.when(
        F.col("cache_mb").isNotNull(),
        F.greatest(F.lit(300), (F.ceil(F.col("cache_mb") * 5 / 4096) * 60).cast("long")),
    ).cast("long")
    label = F.when(
        fam == "Buffer Node", F.concat(F.col("counter_name"), F.lit(" (Node: "), F.col("instance_name"), F.lit(")"))
    ).otherwise(F.col("counter_name"))
    rows = grants.select(
        *K, F.col("counter_name"), F.col("cntr_value").alias("value"),
        F.lit(None).cast("long").alias("recommended_minimum"),
    ).unionByName(
        ple.select(*K, label.alias("counter_name"), F.col("cntr_value").alias("value"),
                   recommended.alias("recommended_minimum"))
    )
    w = Window.partitionBy(*K).orderBy(F.col("counter_name").desc())
    return rows.withColumn("row_no", F.row_number().over(w)).select(
        *K, "row_no", "counter_name", "value", "recommended_minimum"
    )


def health_collections(classified: DataFrame) -> DataFrame:
    """The collections for which ``memory_health`` has rows, without computing these."""
    fam, low = F.col("family"), F.lower("counter_name")
    ple = low == "page life expectancy"
    always = ((fam == "Memory Manager") & low.isin("memory grants outstanding", "memory grants pending")) | (
        (fam == "Buffer Manager") & ple)
    node = F.when(fam == "Buffer Node", F.col("instance_name"))
    return classified.groupBy(*K).agg(
        F.max(always).alias("_always"), F.max((fam == "Buffer Node") & ple).alias("_per_node"),
        (F.min(node) < F.max(node)).alias("_nodes"),
    ).where("_always or (_per_node and _nodes)").select(*K)


def memory_config(classified: DataFrame, server_info: DataFrame) -> DataFrame:
    """Per collection: configured minimum and maximum, target, total, physical and
    locked-page memory in MB (two decimals).  Every server_info row gets a row."""
    low = F.lower("counter_name")
    fam = F.col("family")
    modern = ~F.col("is_old") & (fam == "Memory Manager")
    old = F.col("is_old") & (fam == "Buffer Manager")
    target = F.when(modern & (low == "target server memory (kb)"), kb_to_mb("cntr_value", 15)).when(
        old & (low == "target pages"), pages_to_mb("cntr_value", 15))
    total = F.when(modern & (low == "total server memory (kb)"), kb_to_mb("cntr_value", 15)).when(
        old & (low == "total pages"), pages_to_mb("cntr_value", 15))
    per_k = classified.groupBy(*K).agg(F.max(target).alias("target_mb"), F.max(total).alias("total_mb"))

    def setting(name: str):
        match = F.filter("configurations", lambda c: F.lower(F.rtrim(c["name"])) == name)
        return F.try_element_at(match, F.lit(1))["value_in_use"].cast("decimal(15,2)")

    si = server_info.select(
        *K,
        setting("min server memory (mb)").alias("min_server_mb"),
        setting("max server memory (mb)").alias("max_server_mb"),
        F.col("physical_mb").cast("decimal(15,2)").alias("physical_mb"),
        kb_to_mb("locked_page_allocations_kb", 15).alias("locked_pages_mb"),
    )
    return si.join(per_k, K, "left").select(
        *K, "min_server_mb", "max_server_mb", "target_mb", "total_mb", "physical_mb",
        "locked_pages_mb", F.lit(1).alias("row_no"),
    )


def memory_pressure_hourly(classified: DataFrame) -> DataFrame:
    """Per server and hour: collections, most pending grants, lowest and mean PLE."""
    low = F.lower("counter_name")
    pending = F.when((F.col("family") == "Memory Manager") & (low == "memory grants pending"), F.col("cntr_value"))
    ple = F.when((F.col("family") == "Buffer Manager") & (low == "page life expectancy"), F.col("cntr_value"))
    return classified.groupBy("server_id", F.date_trunc("hour", "collected_at").alias("hour")).agg(
        F.countDistinct("collected_at").alias("collections"),
        F.max(pending).alias("max_grants_pending"),
        F.min(ple).alias("min_ple"),
        F.avg(ple).alias("avg_ple"),
    )


def low_runs(rows: DataFrame, flag: str, value: str) -> DataFrame:
    """Maximal runs of consecutive rows (per server, by collected_at) with ``flag`` true."""
    grouped = flagged_runs(rows, ["server_id"], flag)
    return grouped.groupBy("server_id", "_run").agg(
        F.min("collected_at").alias("run_start"),
        F.max("collected_at").alias("run_end"),
        F.count(F.lit(1)).alias("collections"),
        F.min(value).alias("min_value"),
    ).drop("_run")


def ple_low_runs(health: DataFrame) -> DataFrame:
    """Periods in which the server-wide page life expectancy stays below its
    recommended minimum (a NULL minimum is not low)."""
    ple = health.where(F.col("counter_name") == "Page life expectancy").select(
        *K, "value", F.coalesce(F.col("value") < F.col("recommended_minimum"), F.lit(False)).alias("_low")
    )
    return low_runs(ple, "_low", "value")


def memory_setting_changes(server_info: DataFrame) -> DataFrame:
    """Changes of each configuration value between a server's consecutive
    collections that report it."""
    settings = server_info.select(*K, F.explode("configurations").alias("c")).select(
        *K, F.col("c.name").alias("name"), F.col("c.value_in_use").alias("value")
    )
    with_prev = with_previous(settings, ["server_id", "name"], ["value"]).withColumnRenamed(
        "_prev_value", "old_value"
    )
    return with_prev.where(F.col("_has_prev") & ~F.col("value").eqNullSafe(F.col("old_value"))).select(
        "server_id", "name", F.col("collected_at").alias("changed_at"), "old_value",
        F.col("value").alias("new_value"),
    )


def server_inventory(server_info: DataFrame) -> DataFrame:
    """One row per server describing it at its latest collection."""
    latest = F.max_by(
        F.struct("collected_at", "product_version", "service_name", "physical_mb", "configurations"),
        "collected_at",
    )
    per_server = server_info.groupBy("server_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("collections"))
    major = major_version("l.product_version")
    max_mem = F.try_element_at(
        F.filter("l.configurations", lambda c: c["name"] == "max server memory (MB)"), F.lit(1)
    )["value_in_use"]
    return per_server.select(
        "server_id", F.col("l.collected_at").alias("last_collected_at"),
        F.col("l.product_version").alias("product_version"), major.alias("major"),
        (major < 11).alias("is_old"), F.col("l.service_name").alias("service_name"),
        F.col("l.physical_mb").alias("physical_mb"), max_mem.alias("max_server_mb"), "collections",
    )


def interval_delta(rows: DataFrame, start, end, keys: list[str], measures: list[str]) -> DataFrame:
    """Per server, rows of the first collection at or after ``start`` and of the last
    at or before ``end`` (both cut to the minute), matched on ``keys``, with
    ``start_*``, ``end_*`` and ``delta_*`` per measure."""
    bounds = complete_bounds(
        resolve_interval(rows.select("server_id", F.col("collected_at").alias("stamp")), start, end)
    )
    r = rows.withColumnRenamed("collected_at", "stamp")
    first = snapshot_at(r, bounds, "first").select(
        "server_id", *keys, *[F.col(m).alias(f"start_{m}") for m in measures])
    last = snapshot_at(r, bounds, "last").select(
        "server_id", *keys, *[F.col(m).alias(f"end_{m}") for m in measures])
    out = first.join(last, ["server_id", *keys], "inner")
    types = dict(rows.dtypes)
    for m in measures:
        if types[m] != "string":
            out = out.withColumn(f"delta_{m}", F.col(f"end_{m}") - F.col(f"start_{m}"))
    return out


def perf_counter_diff(perf_counters: DataFrame, start, end) -> DataFrame:
    """Every counter at the two resolved collections side by side, end minus start."""
    (ends,) = cut_to_interval(perf_counters, start, end, perf_counters)
    p = drop_redelivered(ends, "perf_counters").select(
        *K, F.rtrim("object_name").alias("object_name"), F.rtrim("counter_name").alias("counter_name"),
        F.rtrim("instance_name").alias("instance_name"), F.col("cntr_value").alias("value"),
    )
    d = interval_delta(p, start, end, ["object_name", "counter_name", "instance_name"], ["value"])
    return d.select(
        "server_id", "object_name", "counter_name", "instance_name",
        F.col("start_value"), F.col("end_value"), F.col("delta_value").alias("delta"),
    )

