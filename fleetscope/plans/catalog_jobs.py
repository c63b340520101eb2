"""Dependency and statistics-maintenance jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import catalog, maintenance_window, profiling, work_events
from fleetscope.session import job_table_path, prepare
from fleetscope.sources import history
from fleetscope.sources.tables import read_table

DEFAULT_NOW = "2026-10-15 00:00:00"


def _read(spark: SparkSession, data_dir: str, *kinds: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, data_dir, k) for k in kinds]


def _references(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    deps, objs = _read(spark, data_dir, "dependencies", "db_objects")
    return catalog.resolve_references(deps, objs), objs


def _expanded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    refs, objs = _references(spark, data_dir)
    return catalog.expand_dependencies(refs, objs), objs


def _worklist(spark: SparkSession, data_dir: str, fullscan: bool = False, maxdop: int = 0) -> DataFrame:
    expanded, objs = _expanded(spark, data_dir)
    (stats,) = _read(spark, data_dir, "stats_catalog")
    return catalog.statistics_worklist(catalog.statistics_targets(expanded, stats, objs), fullscan, maxdop)


def resolve_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-level references resolved to the referenced object's id and type."""
    return _references(spark, data_dir)[0]


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References that cannot be resolved, with the reason."""
    deps, objs = _read(spark, data_dir, "dependencies", "db_objects")
    return catalog.unresolved_references(deps, objs)


def expand_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects each routine reaches directly or through one routine or view."""
    return _expanded(spark, data_dir)[0].select(
        "server_id", "database_name", "root_id", "object_id", "type_desc", "hop"
    )


def statistics_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics with properties on the tables and views each routine reaches."""
    expanded, objs = _expanded(spark, data_dir)
    (stats,) = _read(spark, data_dir, "stats_catalog")
    return catalog.statistics_targets(expanded, stats, objs)


def statistics_worklist(spark: SparkSession, data_dir: str, fullscan: bool = False, maxdop: int = 0) -> DataFrame:
    """Distinct statistics to refresh per database, numbered, with run options."""
    return _worklist(spark, data_dir, fullscan, maxdop)


def statistics_commands(spark: SparkSession, data_dir: str, fullscan: bool = False, maxdop: int = 0) -> DataFrame:
    """The refresh command text of each worklist item."""
    return catalog.statistics_commands(_worklist(spark, data_dir, fullscan, maxdop)).select(
        "server_id", "database_name", "work_id", "schema_name", "object_name", "stat_name", "command"
    )


def routine_statistics_plan(spark: SparkSession, data_dir: str, routines: DataFrame | None = None,
                            fullscan: bool = False, maxdop: int = 0) -> DataFrame:
    """For one routine or several, the statistics that each depends on and the commands
    that would refresh them; commands are returned, never run.  See
    ``unknown_routines`` for given names that the catalog lacks."""
    refs, objs = _references(spark, data_dir)
    (stats,) = _read(spark, data_dir, "stats_catalog")
    plan = catalog.routine_statistics(refs, objs, stats, routines).withColumns(
        {"fullscan": F.lit(fullscan), "maxdop": F.lit(maxdop)}
    )
    return catalog.statistics_commands(plan).select(
        "server_id", "database_name", "root_id", "root_schema", "root_name", "work_id", "schema_name", "object_name",
        "stat_name", "command"
    )


def unknown_routines(spark: SparkSession, data_dir: str, routines: DataFrame) -> DataFrame:
    """Those of the given routines that the catalog does not hold under that name."""
    (objs,) = _read(spark, data_dir, "db_objects")
    return routines.distinct().join(objs, ["server_id", "database_name", "schema_name", "object_name"], "left_anti")


def object_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table or view: routines reaching it within two hops, and directly."""
    expanded, objs = _expanded(spark, data_dir)
    return catalog.object_impact(expanded, objs)


def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything each object reaches through any number of references."""
    return catalog.dependency_closure(_references(spark, data_dir)[0])


def stale_statistics(spark: SparkSession, data_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Statistics ranked per database by the share of rows modified."""
    stats, objs = _read(spark, data_dir, "stats_catalog", "db_objects")
    return catalog.stale_statistics(stats, objs, now)


def work_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per started maintenance item with its begin and end time."""
    (events,) = _read(spark, data_dir, "work_events")
    return work_events.work_log(events)


def running_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance items started but not finished."""
    (events,) = _read(spark, data_dir, "work_events")
    return work_events.running_work(work_events.work_log(events))


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worklist items not yet started by any maintenance run."""
    (events,) = _read(spark, data_dir, "work_events")
    return work_events.pending_work(_worklist(spark, data_dir), events)


def maintenance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per started item: status, duration and number of starts."""
    (events,) = _read(spark, data_dir, "work_events")
    return work_events.maintenance_status(events)


def decode_work_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each start event's work message decoded from its first Stat element."""
    (events,) = _read(spark, data_dir, "work_events")
    return work_events.decode_work_messages(events)


def maintenance_progress(spark: SparkSession, data_dir: str, readers: int = 4) -> DataFrame:
    """How far statistics maintenance has come in each database, and what is left."""
    return work_events.maintenance_progress(
        maintenance_status(spark, data_dir), pending_work(spark, data_dir), readers)


def maintenance_window_plan(spark: SparkSession, data_dir: str, window_minutes: int = 120, readers: int = 4) -> DataFrame:
    """What the next maintenance window can refresh, when, and what no longer fits."""
    events, stats, objs = _read(spark, data_dir, "work_events", "stats_catalog", "db_objects")
    return maintenance_window.maintenance_window_plan(
        _worklist(spark, data_dir), maintenance_window.modified_shares(stats, objs),
        work_events.maintenance_status(events), window_minutes, readers)


def refresh_statistics(spark: SparkSession, data_dir: str, fraction: float | None = None) -> DataFrame:
    """Recompute the statistics in the worklist from the exported table rows, fully or
    from a sample: per column rows, NULLs, distinct values, extremes and quartiles."""
    objs, stats, rows = _read(spark, data_dir, "db_objects", "stats_catalog", "table_rows")
    listed = profiling.worklist_columns(_worklist(spark, data_dir), objs, stats)
    return profiling.refresh_statistics(listed, rows, fraction)


def statistics_density(spark: SparkSession, data_dir: str, missing_path: str | None = None) -> DataFrame:
    """Distinct value combinations of every leading part of each statistic's columns.
    Statistics whose table has no rows are written to ``missing_path`` instead."""
    stats, rows = _read(spark, data_dir, "stats_catalog", "table_rows")
    missing = profiling.statistics_without_rows(stats, rows)
    missing.write.parquet(missing_path or job_table_path(spark, "statistics_without_rows"))
    return profiling.statistics_density(stats, rows)


# Reference SQL (DuckDB dialect, export tables registered as views) stating what
# the jobs above return.  Tests compare against it.

_EXPANDED = """
obj AS (SELECT DISTINCT * FROM db_objects),
refs AS (
  SELECT DISTINCT d.server_id, d.database_name, d.referencing_id, o.object_id AS referenced_id,
    o.type_desc AS referenced_type
  FROM dependencies d JOIN obj o ON o.server_id = d.server_id AND o.database_name = d.database_name
    AND o.schema_name = d.referenced_schema_name AND o.object_name = d.referenced_entity_name
  WHERE d.referenced_minor_id = 0 AND d.referenced_schema_name IS NOT NULL),
ex AS (SELECT unnest(['VIEW', 'SQL_INLINE_TABLE_VALUED_FUNCTION', 'SQL_STORED_PROCEDURE', 'CLR_STORED_PROCEDURE',
         'SQL_SCALAR_FUNCTION', 'CLR_SCALAR_FUNCTION', 'SQL_TABLE_VALUED_FUNCTION', 'CLR_TABLE_VALUED_FUNCTION']) AS t),
roots AS (SELECT server_id, database_name, object_id AS root_id FROM obj WHERE type_desc IN (SELECT t FROM ex)),
hops AS (
  SELECT r.server_id, r.database_name, r.root_id, e.referenced_id AS object_id, e.referenced_type AS type_desc, 1 AS hop
  FROM roots r JOIN refs e ON e.server_id = r.server_id AND e.database_name = r.database_name AND e.referencing_id = r.root_id
  UNION ALL
  SELECT r.server_id, r.database_name, r.root_id, e2.referenced_id, e2.referenced_type, 2
  FROM roots r JOIN refs e1 ON e1.server_id = r.server_id AND e1.database_name = r.database_name AND e1.referencing_id = r.root_id
  JOIN refs e2 ON e2.server_id = r.server_id AND e2.database_name = r.database_name AND e2.referencing_id = e1.referenced_id
  WHERE e1.referenced_type IN (SELECT t FROM ex)),
expanded AS (SELECT server_id, database_name, root_id, object_id, type_desc, min(hop) AS hop FROM hops GROUP BY ALL),
targets AS (
  SELECT x.server_id, x.database_name, x.root_id, x.object_id, s.stats_id, o.schema_name, o.object_name, s.stat_name
  FROM expanded x
  JOIN (SELECT DISTINCT * FROM stats_catalog) s ON s.server_id = x.server_id AND s.database_name = x.database_name
    AND s.object_id = x.object_id AND s.last_updated IS NOT NULL
  JOIN obj o ON o.server_id = x.server_id AND o.database_name = x.database_name AND o.object_id = x.object_id
  WHERE x.type_desc IN ('USER_TABLE', 'VIEW')),
worklist AS (
  SELECT server_id, database_name,
    CAST(row_number() OVER (PARTITION BY server_id, database_name ORDER BY stat_name, schema_name, object_name) AS INTEGER) AS work_id,
    schema_name, object_name, stat_name, 0 AS maxdop, false AS fullscan
  FROM (SELECT DISTINCT server_id, database_name, schema_name, object_name, stat_name FROM targets))"""

RESOLVE_REFERENCES_SQL = "WITH" + _EXPANDED + "\nSELECT * FROM refs"
EXPAND_DEPENDENCIES_SQL = "WITH" + _EXPANDED + "\nSELECT * FROM expanded"
STATISTICS_TARGETS_SQL = "WITH" + _EXPANDED + "\nSELECT * FROM targets"
STATISTICS_WORKLIST_SQL = "WITH" + _EXPANDED + "\nSELECT * FROM worklist"

STATISTICS_COMMANDS_SQL = "WITH" + _EXPANDED + """
SELECT server_id, database_name, work_id, schema_name, object_name, stat_name,
  'use [' || replace(database_name, ']', ']]') || ']; UPDATE STATISTICS [' || replace(schema_name, ']', ']]') || '].['
    || replace(object_name, ']', ']]') || '] ([' || replace(stat_name, ']', ']]') || ']) with maxdop=0;' AS command
FROM worklist"""

OBJECT_IMPACT_SQL = "WITH" + _EXPANDED + """
SELECT x.server_id, x.database_name, x.object_id, o.schema_name, o.object_name,
  count(DISTINCT x.root_id) AS routines, count(DISTINCT x.root_id) FILTER (WHERE x.hop = 1) AS direct
FROM expanded x JOIN obj o USING (server_id, database_name, object_id)
WHERE x.type_desc IN ('USER_TABLE', 'VIEW') GROUP BY ALL"""

UNRESOLVED_REFERENCES_SQL = """
WITH d AS (SELECT DISTINCT server_id, database_name, referencing_id, referenced_database_name, referenced_schema_name,
             referenced_entity_name FROM dependencies WHERE referenced_minor_id = 0),
r AS (SELECT d.*,
        CASE WHEN referenced_schema_name IS NULL THEN 'no_schema'
             WHEN referenced_database_name IS NOT NULL AND referenced_database_name <> database_name THEN 'other_database'
             WHEN NOT EXISTS (SELECT 1 FROM db_objects o WHERE o.server_id = d.server_id AND o.database_name = d.database_name
                                AND o.schema_name = d.referenced_schema_name AND o.object_name = d.referenced_entity_name)
               THEN 'not_found' END AS reason
      FROM d)
SELECT * FROM r WHERE reason IS NOT NULL"""

DEPENDENCY_CLOSURE_SQL = "WITH" + _EXPANDED + """,
walk AS (
  WITH RECURSIVE w(server_id, database_name, source_id, target_id, hops, path) AS (
    SELECT server_id, database_name, referencing_id, referenced_id, 1, [referencing_id, referenced_id] FROM refs
    UNION ALL
    SELECT w.server_id, w.database_name, w.source_id, e.referenced_id, w.hops + 1, list_append(w.path, e.referenced_id)
    FROM w JOIN refs e ON e.server_id = w.server_id AND e.database_name = w.database_name AND e.referencing_id = w.target_id
    WHERE NOT list_contains(list_slice(w.path, 2, len(w.path)), e.referenced_id) AND w.target_id <> w.source_id)
  SELECT * FROM w)
SELECT server_id, database_name, source_id, target_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY ALL"""

STALE_STATISTICS_SQL = """
WITH s AS (SELECT DISTINCT * FROM stats_catalog WHERE last_updated IS NOT NULL),
j AS (SELECT s.server_id, s.database_name, s.object_id, s.stats_id, o.schema_name, o.object_name, s.stat_name,
        CASE WHEN s.rows = 0 THEN NULL ELSE CAST(s.modification_counter AS DOUBLE) / s.rows END AS mod_ratio,
        (epoch_us(TIMESTAMPTZ '{now}') - epoch_us(s.last_updated)) / 86400000000.0 AS age_days
      FROM s JOIN (SELECT DISTINCT * FROM db_objects) o USING (server_id, database_name, object_id))
SELECT *, CAST(row_number() OVER (PARTITION BY server_id, database_name
                 ORDER BY mod_ratio DESC NULLS LAST, stat_name, object_id, stats_id) AS INTEGER) AS rank
FROM j"""

_LOG = """
log AS (SELECT server_id, database_name, schema_name, object_name, stat_name,
          min(event_time) FILTER (WHERE phase = 'start') AS begin_time,
          max(event_time) FILTER (WHERE phase = 'finish') AS end_time
        FROM work_events GROUP BY ALL HAVING min(event_time) FILTER (WHERE phase = 'start') IS NOT NULL)"""

WORK_LOG_SQL = "WITH" + _LOG + "\nSELECT * FROM log"

RUNNING_WORK_SQL = "WITH" + _LOG + """
SELECT server_id, database_name, schema_name, object_name, stat_name, begin_time FROM log WHERE end_time IS NULL"""

PENDING_WORK_SQL = "WITH" + _EXPANDED + """
SELECT server_id, database_name, work_id, schema_name, object_name, stat_name FROM worklist w
WHERE NOT EXISTS (SELECT 1 FROM work_events e WHERE e.phase = 'start' AND e.server_id = w.server_id
  AND e.database_name = w.database_name AND e.schema_name = w.schema_name AND e.object_name = w.object_name
  AND e.stat_name = w.stat_name)"""

MAINTENANCE_STATUS_SQL = """
WITH g AS (SELECT server_id, database_name, schema_name, object_name, stat_name,
             min(event_time) FILTER (WHERE phase = 'start') AS begin_time,
             max(event_time) FILTER (WHERE phase = 'finish') AS end_time,
             count(DISTINCT event_id) FILTER (WHERE phase = 'start') AS starts
           FROM work_events GROUP BY ALL)
SELECT server_id, database_name, schema_name, object_name, stat_name, begin_time, end_time,
  CASE WHEN end_time IS NULL THEN 'running' ELSE 'done' END AS status,
  CASE WHEN end_time IS NOT NULL THEN (epoch_us(end_time) - epoch_us(begin_time)) / 1000000.0 END AS duration_s, starts
FROM g WHERE begin_time IS NOT NULL"""

DECODE_WORK_MESSAGES_SQL = """
WITH f AS (SELECT event_id, regexp_extract(message_body, '<Stat>(.*?)</Stat>', 1) AS s FROM work_events
           WHERE message_body IS NOT NULL)
SELECT event_id,
  CAST(regexp_extract(s, '<id>(.*?)</id>', 1) AS BIGINT) AS work_id,
  replace(regexp_extract(s, '<name_schema>(.*?)</name_schema>', 1), '&amp;', '&') AS schema_name,
  replace(regexp_extract(s, '<name_object>(.*?)</name_object>', 1), '&amp;', '&') AS object_name,
  replace(regexp_extract(s, '<name_stat>(.*?)</name_stat>', 1), '&amp;', '&') AS stat_name,
  CAST(regexp_extract(s, '<maxdop_work>(.*?)</maxdop_work>', 1) AS INTEGER) AS maxdop,
  CAST(regexp_extract(s, '<fullscan_work>(.*?)</fullscan_work>', 1) AS INTEGER) <> 0 AS fullscan
FROM f"""

MAINTENANCE_PROGRESS_SQL = f"""
WITH status AS ({MAINTENANCE_STATUS_SQL}), pending AS ({PENDING_WORK_SQL}),
s AS (SELECT server_id, database_name, count(*) FILTER (WHERE status = 'running') AS running,
        count(*) FILTER (WHERE status = 'done') AS done, min(begin_time) AS begin_time, max(end_time) AS last_time,
        avg(duration_s) AS avg_duration_s FROM status GROUP BY ALL),
p AS (SELECT server_id, database_name, count(*) AS pending FROM pending GROUP BY ALL)
SELECT server_id, database_name, coalesce(pending, 0) AS pending, running, done, begin_time, last_time, avg_duration_s,
  CASE WHEN coalesce(pending, 0) + running = 0 THEN 0 ELSE avg_duration_s * (coalesce(pending, 0) + running) / 4 END AS remaining_s
FROM s LEFT JOIN p USING (server_id, database_name)"""

MAINTENANCE_WINDOW_PLAN_SQL = "WITH RECURSIVE" + _EXPANDED + f""",
done AS (SELECT *, epoch_us(end_time) - epoch_us(begin_time) AS us FROM ({MAINTENANCE_STATUS_SQL}) WHERE status = 'done'),
means AS (SELECT server_id, database_name, avg(us) AS us FROM done GROUP BY ALL),
shares AS (
  SELECT server_id, database_name, schema_name, object_name, stat_name,
    max(CASE WHEN s.rows <> 0 THEN CAST(s.modification_counter AS DOUBLE) / s.rows END) AS mod_ratio
  FROM stats_catalog s JOIN obj o USING (server_id, database_name, object_id) GROUP BY ALL),
queue AS (
  SELECT w.server_id, w.database_name, w.work_id, w.schema_name, w.object_name, w.stat_name, mod_ratio,
    CAST(floor(greatest(coalesce(d.us, m.us, 60000000), 0) / 1000 + 0.5) AS BIGINT) AS expected_ms,
    row_number() OVER (PARTITION BY w.server_id, w.database_name ORDER BY mod_ratio DESC NULLS LAST, w.work_id) AS place
  FROM worklist w LEFT JOIN shares USING (server_id, database_name, schema_name, object_name, stat_name)
  LEFT JOIN done d USING (server_id, database_name, schema_name, object_name, stat_name)
  LEFT JOIN means m USING (server_id, database_name)),
-- free: when each reader is free, before the item at this place
turns AS (
  SELECT server_id, database_name, CAST(1 AS BIGINT) AS place, [CAST(0 AS BIGINT), 0, 0, 0] AS free FROM queue WHERE place = 1
  UNION ALL
  SELECT t.server_id, t.database_name, t.place + 1,
    list_transform(t.free, lambda x, i: CASE WHEN i = list_position(t.free, list_min(t.free)) THEN x + q.expected_ms ELSE x END)
  FROM turns t JOIN queue q USING (server_id, database_name, place))
SELECT server_id, database_name, work_id, schema_name, object_name, stat_name, mod_ratio, expected_ms,
  CAST(list_position(free, list_min(free)) AS INTEGER) AS reader, list_min(free) AS start_ms,
  list_min(free) + expected_ms AS end_ms, list_min(free) + expected_ms <= 120 * 60000 AS fits
FROM queue JOIN turns USING (server_id, database_name, place)"""

STATISTICS_DENSITY_SQL = """
WITH s AS (SELECT DISTINCT server_id, database_name, object_id, stats_id, stat_name, stat_columns FROM stats_catalog),
x AS (SELECT *, unnest(range(1, len(stat_columns) + 1)) AS prefix_length FROM s),
v AS (
  SELECT x.*, list_transform(stat_columns[1:prefix_length], lambda c: list_filter(r.cells, lambda e: e.column_name = c)[1]) AS found
  FROM x JOIN table_rows r USING (server_id, database_name, object_id))
SELECT server_id, database_name, object_id, stats_id, stat_name, CAST(prefix_length AS INTEGER) AS prefix_length,
  stat_columns[1:prefix_length] AS prefix_columns, count(*) AS row_count,
  count(DISTINCT list_transform(found, lambda e: {'n': e.number, 't': e.text})) AS distinct_count,
  1.0 / count(DISTINCT list_transform(found, lambda e: {'n': e.number, 't': e.text})) AS density
FROM v GROUP BY ALL"""

REFRESH_STATISTICS_SQL = "WITH" + _EXPANDED + """,
listed AS (
  SELECT w.server_id, w.database_name, o.object_id, w.schema_name, w.object_name, w.stat_name,
    CAST(generate_subscripts(s.stat_columns, 1) AS INTEGER) AS column_position, unnest(s.stat_columns) AS column_name
  FROM worklist w JOIN obj o USING (server_id, database_name, schema_name, object_name)
  JOIN (SELECT DISTINCT * FROM stats_catalog) s USING (server_id, database_name, object_id, stat_name)),
cells AS (SELECT server_id, database_name, object_id, unnest(cells, recursive := true) FROM (SELECT DISTINCT * FROM table_rows)),
measured AS (
  SELECT server_id, database_name, object_id, column_name, count(*) AS rows,
    count(*) FILTER (WHERE number IS NULL AND text IS NULL) AS nulls,
    count(DISTINCT number) + count(DISTINCT text) AS distinct_values,
    coalesce(CAST(min(number) AS VARCHAR), min(text)) AS min_value, coalesce(CAST(max(number) AS VARCHAR), max(text)) AS max_value,
    quantile_cont(CAST(number AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(number AS DOUBLE), 0.5) AS p50,
    quantile_cont(CAST(number AS DOUBLE), 0.75) AS p75
  FROM cells GROUP BY ALL)
SELECT l.*, CASE WHEN m.rows IS NULL THEN 'no rows' ELSE 'refreshed' END AS status, m.rows, m.nulls, m.distinct_values,
  m.min_value, m.max_value, m.p25, m.p50, m.p75, 1.0 AS sampled_fraction
FROM listed l LEFT JOIN measured m USING (server_id, database_name, object_id, column_name)"""

ORACLE_SQL = {
    "refresh_statistics": REFRESH_STATISTICS_SQL,
    "maintenance_progress": MAINTENANCE_PROGRESS_SQL,
    "maintenance_window_plan": MAINTENANCE_WINDOW_PLAN_SQL,
    "statistics_density": STATISTICS_DENSITY_SQL,
    "work_status_stream": WORK_LOG_SQL,
    "statistics_update_plan": "WITH" + _EXPANDED + """
SELECT server_id, database_name, work_id, schema_name, object_name, stat_name, maxdop, fullscan,
  'use [' || replace(database_name, ']', ']]') || ']; UPDATE STATISTICS [' || replace(schema_name, ']', ']]') || '].['
    || replace(object_name, ']', ']]') || '] ([' || replace(stat_name, ']', ']]') || ']) with maxdop=0;' AS command
FROM worklist""",
    "resolve_references": RESOLVE_REFERENCES_SQL,
    "unresolved_references": UNRESOLVED_REFERENCES_SQL,
    "expand_dependencies": EXPAND_DEPENDENCIES_SQL,
    "statistics_targets": STATISTICS_TARGETS_SQL,
    "statistics_worklist": STATISTICS_WORKLIST_SQL,
    "statistics_commands": STATISTICS_COMMANDS_SQL,
    "object_impact": OBJECT_IMPACT_SQL,
    "dependency_closure": DEPENDENCY_CLOSURE_SQL,
    "stale_statistics": STALE_STATISTICS_SQL.replace("{now}", DEFAULT_NOW),
    "work_log": WORK_LOG_SQL,
    "running_work": RUNNING_WORK_SQL,
    "pending_work": PENDING_WORK_SQL,
    "maintenance_status": MAINTENANCE_STATUS_SQL,
    "decode_work_messages": DECODE_WORK_MESSAGES_SQL,
}


def statistics_update_plan(spark: SparkSession, data_dir: str, fullscan: bool = False, maxdop: int = 0,
                           worklist_path: str | None = None) -> DataFrame:
    """For every routine in the catalog, the statistics it depends on and the command
    that would refresh each.  The worklist is written per database (replacing that
    database's previous list); commands are returned, never run."""
    plan = catalog.statistics_commands(_worklist(spark, data_dir, fullscan, maxdop))
    path = worklist_path or job_table_path(spark, "statistics_worklist")
    history.replace_partitions(spark, plan, path, ["server_id", "database_name"])
    return spark.read.parquet(path).select(
        "server_id", "database_name", "work_id", "schema_name", "object_name", "stat_name", "maxdop",
        "fullscan", "command",
    )
