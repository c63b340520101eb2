"""Memory jobs over an export folder: counters, clerks, the distribution tree,
health and configuration, and their changes between two times."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import memory_counters as mc
from fleetscope.operators import memory_tree as mt
from fleetscope.operators.memory_counters import interval_delta
from fleetscope.operators.memory_history import tree_inputs
from fleetscope.operators.snapshots import cut_to_interval
from fleetscope.session import job_table_path, prepare
from fleetscope.sources import history
from fleetscope.sources.tables import read_table

DEFAULT_START = "2026-10-02 06:00:00"
DEFAULT_END = "2026-10-12 18:00:00"


def _read(spark: SparkSession, data_dir: str, *kinds: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, data_dir, k) for k in kinds]


def _counters(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    perf, info = _read(spark, data_dir, "perf_counters", "server_info")
    stages = mc.memory_counter_pipeline(perf, info)
    stages["server_info"] = info
    return stages


def _described(spark: SparkSession, data_dir: str, info: DataFrame) -> DataFrame:
    (clerks,) = _read(spark, data_dir, "memory_clerks")
    return mt.describe_clerks(mt.clerk_usage(clerks, info), mt.clerk_labels(spark))


def _tree_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tree_inputs(*_read(spark, data_dir, "perf_counters", "server_info", "memory_clerks"))


def _tree(spark: SparkSession, data_dir: str) -> DataFrame:
    harmonized, classified, described, info = _tree_inputs(spark, data_dir)
    return mt.memory_tree(harmonized, classified, described, info).checkpoint(eager=True)


def select_memory_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory-related counters of each server's own instance."""
    return _counters(spark, data_dir)["selected"].drop("is_old")


def classify_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected counters with family, trimmed names and short name."""
    return _counters(spark, data_dir)["classified"].drop("is_old")


def normalize_counter_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified counters in megabytes with the unit stripped from the name."""
    return _counters(spark, data_dir)["normalized"].drop("is_old")


def drop_superseded_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer counters superseded by a memory-family counter are dropped."""
    return _counters(spark, data_dir)["remaining"].drop("is_old", "cntr_value")


def harmonize_counter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining buffer counters moved to memory families with the tree's names."""
    return _counters(spark, data_dir)["harmonized"].drop("is_old")


def memory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection: grants and page life expectancy with its recommended minimum."""
    return mc.memory_health(_counters(spark, data_dir)["classified"])


def memory_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection: configured and actual server memory in megabytes."""
    s = _counters(spark, data_dir)
    return mc.memory_config(s["classified"], s["server_info"])


def memory_health_delta(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                        match: str = "position") -> DataFrame:
    """Change of each health value between two times, matched on row number and label, or
    with ``match="name"`` on the label alone, which survives rows moving position."""
    if match not in ("position", "name"):
        raise ValueError("match must be 'position' or 'name'")
    perf, info = _read(spark, data_dir, "perf_counters", "server_info")
    seen = mc.health_collections(mc.classify_counters(mc.delivered_memory_counters(perf, info)))
    perf, info = cut_to_interval(seen, start, end, perf, info)
    health = mc.memory_health(mc.classify_counters(mc.select_memory_counters(perf, info)))
    if match == "position":
        d = interval_delta(health, start, end, ["row_no", "counter_name"], ["value"])
    else:
        d = interval_delta(health, start, end, ["counter_name"], ["value", "row_no"]).withColumnRenamed("start_row_no", "row_no")
    return d.select(
        "server_id", "row_no", "counter_name", "start_value", "end_value",
        F.col("delta_value").alias("delta"),
    ).orderBy("server_id", "row_no")


def memory_config_delta(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Change of target, total and locked-page memory between two times per server."""
    perf, info = _read(spark, data_dir, "perf_counters", "server_info")
    perf, info = cut_to_interval(info, start, end, perf, info)
    config = mc.memory_config(mc.classify_counters(mc.select_memory_counters(perf, info)), info)
    measures = ["target_mb", "total_mb", "locked_pages_mb"]
    d = interval_delta(config, start, end, [], measures)
    cols = []
    for m in measures:
        cols += [F.col(f"start_{m}"), F.col(f"end_{m}"), F.col(f"delta_{m}").cast("decimal(16,2)")]
    return d.select("server_id", *cols)


def memory_pressure_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and hour: pending grants and lowest page life expectancy."""
    return mc.memory_pressure_hourly(_counters(spark, data_dir)["classified"])


def ple_low_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which page life expectancy stays below its recommended minimum."""
    return mc.ple_low_runs(memory_health(spark, data_dir))


def memory_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each server's configured memory limits changed."""
    (info,) = _read(spark, data_dir, "server_info")
    return mc.memory_setting_changes(info)


def server_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per server at its latest collection."""
    (info,) = _read(spark, data_dir, "server_info")
    return mc.server_inventory(info)


def perf_counter_diff(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every performance counter at two times side by side, end minus start."""
    (perf,) = _read(spark, data_dir, "perf_counters")
    return mc.perf_counter_diff(perf, start, end)


def clerk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clerk usage by kind, in MB per collection and type."""
    clerks, info = _read(spark, data_dir, "memory_clerks", "server_info")
    return mt.clerk_usage(clerks, info).drop("is_old")


def describe_clerks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clerk usage with labels and the already-counted flag."""
    (info,) = _read(spark, data_dir, "server_info")
    return _described(spark, data_dir, info).drop("is_old")


def top_clerks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest clerk entries per collection not covered by counters."""
    (info,) = _read(spark, data_dir, "server_info")
    return mt.top_clerks(_described(spark, data_dir, info), 5)


def clerk_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares growth of each clerk type's memory per server."""
    clerks, info = _read(spark, data_dir, "memory_clerks", "server_info")
    return mt.clerk_growth_rate(clerks, info)


def memory_counter_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single memory counters placed in the tree."""
    return mt.memory_counter_nodes(_counters(spark, data_dir)["harmonized"])


def foreign_memory_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory borrowed from other NUMA nodes, as a tree node when positive."""
    return mt.foreign_memory_node(_counters(spark, data_dir)["classified"])


def workspace_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used workspace memory under both of its tree parents."""
    (info,) = _read(spark, data_dir, "server_info")
    return mt.workspace_nodes(info)


def plan_cache_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan cache instances and their total, net of flagged clerk memory."""
    s = _counters(spark, data_dir)
    return mt.plan_cache_nodes(s["harmonized"], _described(spark, data_dir, s["server_info"]))


def stolen_component_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named consumers of stolen memory as tree nodes."""
    s = _counters(spark, data_dir)
    return mt.stolen_component_nodes(s["harmonized"], _described(spark, data_dir, s["server_info"]))


def residual_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory the listed children of stolen memory (and of the old servers' extra
    root) do not explain."""
    tree = _tree(spark, data_dir)
    return tree.where(F.col("name") == "<Other Memory Clerks>")


def legacy_extra_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old servers' second root of multi-page memory with its top clerks."""
    s = _counters(spark, data_dir)
    return mt.legacy_extra_nodes(_described(spark, data_dir, s["server_info"]), s["server_info"])


def memory_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nodes of the per-collection memory distribution tree."""
    return _tree(spark, data_dir)


def memory_tree_fixed_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The memory tree with fixed columns and types, to compare collections exactly."""
    return _tree(spark, data_dir).select(
        "server_id", "collected_at", F.col("node_id").cast("int").alias("node_id"),
        F.col("parent_id").cast("int").alias("parent_id"), "name", F.col("mb").cast("decimal(20,2)").alias("mb")
    )


def tree_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and shares of parent and root for every tree node."""
    return mt.tree_shares(_tree(spark, data_dir))


def memory_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered, indented memory distribution rows per collection."""
    return mt.memory_distribution(mt.tree_shares(_tree(spark, data_dir)))


def memory_distribution_delta(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Change in MB per distribution row between two times."""
    perf, info, clerks = _read(spark, data_dir, "perf_counters", "server_info", "memory_clerks")
    seen = mt.tree_collections(mc.classify_counters(mc.delivered_memory_counters(perf, info)), info)
    harmonized, classified, described, info = tree_inputs(*cut_to_interval(seen, start, end, perf, info, clerks))
    tree = mt.memory_tree(harmonized, classified, described, info).checkpoint(eager=True)
    return mt.memory_distribution_delta(mt.memory_distribution(mt.tree_shares(tree)), start, end)


# Reference SQL (DuckDB dialect, export tables registered as views) stating what
# the jobs above return.  Tests compare against it.

_SELECTED = """
pc AS (SELECT DISTINCT * FROM perf_counters),
si AS (SELECT server_id, collected_at, service_name,
         CAST(split_part(product_version, '.', 1) AS INTEGER) < 11 AS is_old,
         CASE WHEN upper(service_name) = 'MSSQLSERVER' THEN 'sqlserver:' ELSE 'mssql$' || lower(service_name) || ':' END AS prefix
       FROM server_info),
j AS (SELECT pc.*, si.is_old, si.prefix, lower(rtrim(pc.object_name)) AS obj, lower(rtrim(pc.counter_name)) AS ctr,
        lower(rtrim(pc.instance_name)) AS inst
      FROM pc JOIN si USING (server_id, collected_at)),
selected AS (
  SELECT server_id, collected_at, object_name, counter_name, instance_name, cntr_value, is_old FROM j
  WHERE starts_with(obj, prefix) AND (
    (substr(obj, length(prefix) + 1) IN ('buffer node', 'buffer manager', 'memory node', 'plan cache')
       AND (contains(ctr || ' ', 'pages ') OR contains(ctr, 'node memory (kb)') OR ctr = 'page life expectancy'))
    OR (substr(obj, length(prefix) + 1) = 'memory manager' AND ctr IN (
       'memory grants outstanding', 'memory grants pending', 'granted workspace memory (kb)',
       'maximum workspace memory (kb)', 'target server memory (kb)', 'total server memory (kb)',
       'connection memory (kb)', 'lock memory (kb)', 'optimizer memory (kb)', 'sql cache memory (kb)',
       'free memory (kb)', 'reserved server memory (kb)', 'database cache memory (kb)',
       'stolen server memory (kb)', 'log pool memory (kb)'))
    OR (substr(obj, length(prefix) + 1) = 'cursor manager by type' AND ctr = 'cursor memory usage' AND inst = '_total'))),
classified AS (
  SELECT server_id, collected_at,
    CASE WHEN contains(lower(object_name), 'memory manager') THEN 'Memory Manager'
         WHEN contains(lower(object_name), 'buffer manager') THEN 'Buffer Manager'
         WHEN contains(lower(object_name), 'plan cache') THEN 'Plan Cache'
         WHEN contains(lower(object_name), 'buffer node') THEN 'Buffer Node'
         WHEN contains(lower(object_name), 'memory node') THEN 'Memory Node'
         WHEN contains(lower(object_name), 'cursor') THEN 'Cursor'
         WHEN contains(lower(object_name), 'databases') THEN 'Databases' END AS family,
    rtrim(counter_name) AS counter_name, rtrim(instance_name) AS instance_name,
    split_part(rtrim(counter_name), ' ', 1) AS short_name, cntr_value, is_old
  FROM selected),
normalized AS (
  SELECT server_id, collected_at, family,
    trim(regexp_replace(regexp_replace(counter_name, ' \\(KB\\)', '', 'i'), ' [Pp]ages$', '')) AS name,
    instance_name, short_name,
    CASE WHEN lower(counter_name) LIKE '%pages'
           THEN CAST(sign(cntr_value) * ((2 * abs(cntr_value) * 100 + 128) // 256) / 100 AS DECIMAL(20,2))
         WHEN lower(counter_name) LIKE '%(kb)' OR lower(counter_name) = 'cursor memory usage'
           THEN CAST(sign(cntr_value) * ((2 * abs(cntr_value) * 100 + 1024) // 2048) / 100 AS DECIMAL(20,2))
         ELSE CAST(cntr_value AS DECIMAL(20,2)) END AS value_mb,
    cntr_value, is_old
  FROM classified)"""

_HEALTH = _SELECTED + """,
ple AS (
  SELECT c.*, (SELECT count(DISTINCT instance_name) FROM classified n WHERE n.server_id = c.server_id
                 AND n.collected_at = c.collected_at AND n.family = 'Buffer Node') AS nodes
  FROM classified c WHERE c.family IN ('Buffer Manager', 'Buffer Node') AND lower(c.counter_name) = 'page life expectancy'),
cache AS (
  SELECT server_id, collected_at, 'Buffer Manager' AS family, instance_name,
    CAST(sign(cntr_value) * ((2 * abs(cntr_value) * 100 + 1024) // 2048) / 100 AS DECIMAL(20,2)) AS cache_mb
  FROM classified WHERE NOT is_old AND family = 'Memory Manager' AND lower(counter_name) = 'database cache memory (kb)'
  UNION ALL
  SELECT server_id, collected_at, family, instance_name,
    CAST(sign(cntr_value) * ((2 * abs(cntr_value) * 100 + 128) // 256) / 100 AS DECIMAL(20,2))
  FROM classified WHERE is_old AND family IN ('Buffer Manager', 'Buffer Node') AND lower(counter_name) = 'database pages'),
hrows AS (
  SELECT server_id, collected_at, counter_name, cntr_value AS value, CAST(NULL AS BIGINT) AS recommended_minimum
  FROM classified WHERE family = 'Memory Manager'
    AND lower(counter_name) IN ('memory grants outstanding', 'memory grants pending')
  UNION ALL
  SELECT p.server_id, p.collected_at,
    CASE WHEN p.family = 'Buffer Node' THEN p.counter_name || ' (Node: ' || p.instance_name || ')' ELSE p.counter_name END,
    p.cntr_value,
    CASE WHEN c.cache_mb IS NOT NULL THEN CAST(greatest(300, ceil(c.cache_mb * 5 / 4096) * 60) AS BIGINT) END
  FROM ple p LEFT JOIN cache c USING (server_id, collected_at, family, instance_name)
  WHERE p.family = 'Buffer Manager' OR p.nodes >= 2),
health AS (
  SELECT server_id, collected_at,
    CAST(row_number() OVER (PARTITION BY server_id, collected_at ORDER BY counter_name DESC) AS INTEGER) AS row_no,
    counter_name, value, recommended_minimum
  FROM hrows)"""

_CONFIG = _SELECTED + """,
tt AS (
  SELECT server_id, collected_at,
    max(CASE WHEN NOT is_old AND family = 'Memory Manager' AND lower(counter_name) = 'target server memory (kb)'
               THEN CAST(((2 * cntr_value * 100 + 1024) // 2048) / 100 AS DECIMAL(15,2))
             WHEN is_old AND family = 'Buffer Manager' AND lower(counter_name) = 'target pages'
               THEN CAST(((2 * cntr_value * 100 + 128) // 256) / 100 AS DECIMAL(15,2)) END) AS target_mb,
    max(CASE WHEN NOT is_old AND family = 'Memory Manager' AND lower(counter_name) = 'total server memory (kb)'
               THEN CAST(((2 * cntr_value * 100 + 1024) // 2048) / 100 AS DECIMAL(15,2))
             WHEN is_old AND family = 'Buffer Manager' AND lower(counter_name) = 'total pages'
               THEN CAST(((2 * cntr_value * 100 + 128) // 256) / 100 AS DECIMAL(15,2)) END) AS total_mb
  FROM classified GROUP BY server_id, collected_at),
config AS (
  SELECT s.server_id, s.collected_at,
    CAST(list_filter(s.configurations, lambda c: lower(rtrim(c.name)) = 'min server memory (mb)')[1].value_in_use AS DECIMAL(15,2)) AS min_server_mb,
    CAST(list_filter(s.configurations, lambda c: lower(rtrim(c.name)) = 'max server memory (mb)')[1].value_in_use AS DECIMAL(15,2)) AS max_server_mb,
    tt.target_mb, tt.total_mb, CAST(s.physical_mb AS DECIMAL(15,2)) AS physical_mb,
    CAST(sign(s.locked_page_allocations_kb) * ((2 * abs(s.locked_page_allocations_kb) * 100 + 1024) // 2048) / 100 AS DECIMAL(15,2)) AS locked_pages_mb,
    1 AS row_no
  FROM server_info s LEFT JOIN tt USING (server_id, collected_at))"""

_BOUNDS = """
bounds AS (SELECT server_id,
             min(collected_at) FILTER (WHERE collected_at >= date_trunc('minute', TIMESTAMPTZ '{start}')) AS first_at,
             max(collected_at) FILTER (WHERE collected_at <= date_trunc('minute', TIMESTAMPTZ '{end}')) AS last_at
           FROM {rows} GROUP BY server_id)"""

SELECT_MEMORY_COUNTERS_SQL = "WITH" + _SELECTED + """
SELECT server_id, collected_at, object_name, counter_name, instance_name, cntr_value FROM selected"""

CLASSIFY_COUNTERS_SQL = "WITH" + _SELECTED + """
SELECT server_id, collected_at, family, counter_name, instance_name, short_name, cntr_value FROM classified"""

NORMALIZE_COUNTER_UNITS_SQL = "WITH" + _SELECTED + """
SELECT server_id, collected_at, family, name, instance_name, short_name, value_mb, cntr_value FROM normalized"""

DROP_SUPERSEDED_COUNTERS_SQL = "WITH" + _SELECTED + """
SELECT server_id, collected_at, family, name, instance_name, short_name, value_mb FROM normalized b
WHERE NOT (b.family IN ('Buffer Manager', 'Buffer Node') AND EXISTS (
  SELECT 1 FROM normalized m WHERE m.server_id = b.server_id AND m.collected_at = b.collected_at
    AND m.family = CASE b.family WHEN 'Buffer Manager' THEN 'Memory Manager' ELSE 'Memory Node' END
    AND lower(m.short_name) = lower(b.short_name)))"""

MEMORY_HEALTH_SQL = "WITH" + _HEALTH + "\nSELECT * FROM health"

MEMORY_CONFIG_SQL = "WITH" + _CONFIG + "\nSELECT * FROM config"

MEMORY_HEALTH_DELTA_SQL = "WITH" + _HEALTH + "," + _BOUNDS.replace("{rows}", "health") + """
SELECT f.server_id, f.row_no, f.counter_name, f.value AS start_value, l.value AS end_value, l.value - f.value AS delta
FROM health f JOIN bounds b ON f.server_id = b.server_id AND f.collected_at = b.first_at
JOIN health l ON l.server_id = b.server_id AND l.collected_at = b.last_at AND l.row_no = f.row_no
  AND l.counter_name = f.counter_name
ORDER BY f.server_id, f.row_no"""

MEMORY_CONFIG_DELTA_SQL = "WITH" + _CONFIG + "," + _BOUNDS.replace("{rows}", "config") + """
SELECT f.server_id, f.target_mb AS start_target_mb, l.target_mb AS end_target_mb,
  CAST(l.target_mb - f.target_mb AS DECIMAL(16,2)) AS delta_target_mb,
  f.total_mb AS start_total_mb, l.total_mb AS end_total_mb, CAST(l.total_mb - f.total_mb AS DECIMAL(16,2)) AS delta_total_mb,
  f.locked_pages_mb AS start_locked_pages_mb, l.locked_pages_mb AS end_locked_pages_mb,
  CAST(l.locked_pages_mb - f.locked_pages_mb AS DECIMAL(16,2)) AS delta_locked_pages_mb
FROM config f JOIN bounds b ON f.server_id = b.server_id AND f.collected_at = b.first_at
JOIN config l ON l.server_id = b.server_id AND l.collected_at = b.last_at"""

MEMORY_PRESSURE_HOURLY_SQL = "WITH" + _SELECTED + """
SELECT server_id, date_trunc('hour', collected_at) AS hour, count(DISTINCT collected_at) AS collections,
  max(cntr_value) FILTER (WHERE family = 'Memory Manager' AND lower(counter_name) = 'memory grants pending') AS max_grants_pending,
  min(cntr_value) FILTER (WHERE family = 'Buffer Manager' AND lower(counter_name) = 'page life expectancy') AS min_ple,
  avg(cntr_value) FILTER (WHERE family = 'Buffer Manager' AND lower(counter_name) = 'page life expectancy') AS avg_ple
FROM classified GROUP BY ALL"""

PLE_LOW_RUNS_SQL = "WITH" + _HEALTH + """,
p AS (SELECT server_id, collected_at, value, coalesce(value < recommended_minimum, false) AS low,
        row_number() OVER (PARTITION BY server_id ORDER BY collected_at) AS idx
      FROM health WHERE counter_name = 'Page life expectancy'),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY server_id ORDER BY idx) AS grp FROM p WHERE low)
SELECT server_id, min(collected_at) AS run_start, max(collected_at) AS run_end, count(*) AS collections,
  min(value) AS min_value
FROM g GROUP BY server_id, grp"""

MEMORY_SETTING_CHANGES_SQL = """
WITH s AS (SELECT server_id, collected_at, unnest(configurations) AS c FROM server_info),
v AS (SELECT server_id, collected_at, c.name AS name, c.value_in_use AS value FROM s),
l AS (SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS n FROM v
      WINDOW w AS (PARTITION BY server_id, name ORDER BY collected_at))
SELECT server_id, name, collected_at AS changed_at, old_value, value AS new_value
FROM l WHERE n > 1 AND value IS DISTINCT FROM old_value"""

SERVER_INVENTORY_SQL = """
SELECT server_id, max(collected_at) AS last_collected_at, arg_max(product_version, collected_at) AS product_version,
  CAST(split_part(arg_max(product_version, collected_at), '.', 1) AS INTEGER) AS major,
  CAST(split_part(arg_max(product_version, collected_at), '.', 1) AS INTEGER) < 11 AS is_old,
  arg_max(service_name, collected_at) AS service_name, arg_max(physical_mb, collected_at) AS physical_mb,
  list_filter(arg_max(configurations, collected_at), lambda c: c.name = 'max server memory (MB)')[1].value_in_use AS max_server_mb,
  count(*) AS collections
FROM server_info GROUP BY server_id"""

PERF_COUNTER_DIFF_SQL = """
WITH p AS (SELECT DISTINCT server_id, collected_at, rtrim(object_name) AS object_name, rtrim(counter_name) AS counter_name,
             rtrim(instance_name) AS instance_name, cntr_value FROM perf_counters),""" + _BOUNDS.replace("{rows}", "p") + """
SELECT f.server_id, f.object_name, f.counter_name, f.instance_name, f.cntr_value AS start_value,
  l.cntr_value AS end_value, l.cntr_value - f.cntr_value AS delta
FROM p f JOIN bounds b ON f.server_id = b.server_id AND f.collected_at = b.first_at
JOIN p l ON l.server_id = b.server_id AND l.collected_at = b.last_at AND l.object_name = f.object_name
  AND l.counter_name = f.counter_name AND l.instance_name = f.instance_name"""

CLERK_USAGE_SQL = """
WITH c AS (SELECT DISTINCT m.*, CAST(split_part(s.product_version, '.', 1) AS INTEGER) < 11 AS is_old
           FROM memory_clerks m JOIN server_info s USING (server_id, collected_at)
           WHERE m.type <> 'MEMORYCLERK_SQLQERESERVATIONS'),
u AS (SELECT server_id, collected_at, type, 'pages' AS kind, pages_kb AS kb FROM c WHERE NOT is_old
      UNION ALL SELECT server_id, collected_at, type, 'single_pages', single_pages_kb FROM c WHERE is_old
      UNION ALL SELECT server_id, collected_at, type, 'multi_pages', multi_pages_kb FROM c WHERE is_old
      UNION ALL SELECT server_id, collected_at, type, 'virtual', virtual_memory_committed_kb FROM c
      UNION ALL SELECT server_id, collected_at, type, 'awe', awe_allocated_kb FROM c)
SELECT server_id, collected_at, type, kind,
  CAST(((2 * sum(kb) * 100 + 1024) // 2048) / 100 AS DECIMAL(20,2)) AS mb
FROM u WHERE kb > 0 GROUP BY ALL"""

CLERK_GROWTH_RATE_SQL = """
WITH c AS (SELECT DISTINCT m.*, CAST(split_part(s.product_version, '.', 1) AS INTEGER) < 11 AS is_old
           FROM memory_clerks m JOIN server_info s USING (server_id, collected_at)),
k AS (SELECT server_id, collected_at, type,
        sum(CASE WHEN is_old THEN coalesce(single_pages_kb, 0) + coalesce(multi_pages_kb, 0)
                 ELSE coalesce(pages_kb, 0) END) AS kb
      FROM c GROUP BY ALL)
SELECT server_id, type, count(*) AS points, regr_slope(kb, epoch_us(collected_at) / 86400000000.0) AS kb_per_day,
  CAST(arg_min(kb, collected_at) AS BIGINT) AS first_kb, CAST(arg_max(kb, collected_at) AS BIGINT) AS last_kb
FROM k GROUP BY server_id, type HAVING count(*) >= 2"""

FOREIGN_MEMORY_NODE_SQL = "WITH" + _SELECTED + """
SELECT server_id, collected_at, 1150 AS node_id, 1000 AS parent_id, 'Foreign Node Memory' AS name,
  CAST(sum((200 * cntr_value + 1024) // 2048) / 100 AS DECIMAL(20,2)) AS mb
FROM classified WHERE family = 'Memory Node' AND lower(counter_name) = 'foreign node memory (kb)'
GROUP BY server_id, collected_at HAVING mb > 0"""

WORKSPACE_NODES_SQL = """
WITH k AS (SELECT server_id, collected_at,
             CAST(((2 * coalesce(list_sum(semaphores_used_kb), 0) * 100 + 1024) // 2048) / 100 AS DECIMAL(20,2)) AS mb
           FROM server_info)
SELECT server_id, collected_at, 1111 AS node_id, 1110 AS parent_id, 'Used Workspace Memory' AS name, mb FROM k
UNION ALL
SELECT server_id, collected_at, 1221, 1220, 'Used Workspace Memory', mb FROM k"""


def _params(sql: str) -> str:
    return sql.replace("{start}", DEFAULT_START).replace("{end}", DEFAULT_END)


ORACLE_SQL = {
    "memory_config_stream": "WITH" + _CONFIG + "\nSELECT * EXCLUDE (row_no) FROM config",
    "select_memory_counters": SELECT_MEMORY_COUNTERS_SQL,
    "classify_counters": CLASSIFY_COUNTERS_SQL,
    "normalize_counter_units": NORMALIZE_COUNTER_UNITS_SQL,
    "drop_superseded_counters": DROP_SUPERSEDED_COUNTERS_SQL,
    "memory_health": MEMORY_HEALTH_SQL,
    "memory_config": MEMORY_CONFIG_SQL,
    "memory_health_delta": _params(MEMORY_HEALTH_DELTA_SQL),
    "memory_config_delta": _params(MEMORY_CONFIG_DELTA_SQL),
    "memory_pressure_hourly": MEMORY_PRESSURE_HOURLY_SQL,
    "ple_low_runs": PLE_LOW_RUNS_SQL,
    "memory_setting_changes": MEMORY_SETTING_CHANGES_SQL,
    "server_inventory": SERVER_INVENTORY_SQL,
    "perf_counter_diff": _params(PERF_COUNTER_DIFF_SQL),
    "clerk_usage": CLERK_USAGE_SQL,
    "clerk_growth_rate": CLERK_GROWTH_RATE_SQL,
    "foreign_memory_node": FOREIGN_MEMORY_NODE_SQL,
    "workspace_nodes": WORKSPACE_NODES_SQL,
}


def memory_snapshot_history(spark: SparkSession, data_dir: str, now: str = "2026-10-15 00:00:00",
                            retention_days: int = 7, history_dir: str | None = None) -> DataFrame:
    """The whole memory collector: per collection, health, configuration and the
    distribution tree are appended to three date-partitioned history tables (a
    collection already stored is not added again), which are then expired;
    returns the distribution history."""
    base = history_dir or job_table_path(spark, "memory_history")
    harmonized, classified, described, info = _tree_inputs(spark, data_dir)
    tree = mt.memory_tree(harmonized, classified, described, info).checkpoint(eager=True)
    tables = {
        "health": (mc.memory_health(classified), ["server_id", "collected_at", "row_no"]),
        "config": (mc.memory_config(classified, info), ["server_id", "collected_at"]),
        "distribution": (mt.memory_distribution(mt.tree_shares(tree)), ["server_id", "collected_at", "row_no"]),
    }
    for name, (rows, key) in tables.items():
        path = os.path.join(base, name)
        history.append_new(spark, rows, path, key)
        history.apply_retention(spark, path, now, retention_days)
    none = lambda: tables["distribution"][0].limit(0)
    return history.read_merged(spark, os.path.join(base, "distribution"), now=now, days=retention_days, empty=none).drop(
        history.PARTITION
    )
