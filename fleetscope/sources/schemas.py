"""Fixed schemas of the telemetry exports.  Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, L, T = StringType(), IntegerType(), LongType(), TimestampType()

FILE_STATS = _schema(
    ("server_id", S), ("collected_at", T), ("database_id", I), ("file_id", I),
    ("file_handle", S), ("num_of_reads", L), ("num_of_writes", L),
    ("io_stall_read_ms", L), ("io_stall_write_ms", L),
    ("io_stall_queued_read_ms", L), ("io_stall_queued_write_ms", L),
    ("num_of_bytes_read", L), ("num_of_bytes_written", L),
)

MASTER_FILES = _schema(
    ("server_id", S), ("collected_at", T), ("database_id", I), ("file_id", I),
    ("database_name", S), ("physical_name", S), ("type_desc", S), ("size_pages", L),
)

SESSIONS = _schema(
    ("server_id", S), ("collected_at", T), ("session_id", I), ("login_name", S),
    ("host_name", S), ("program_name", S), ("status", S), ("login_time", T),
    ("last_request_start_time", T), ("reads", L), ("writes", L), ("logical_reads", L),
)

REQUESTS = _schema(
    ("server_id", S), ("collected_at", T), ("session_id", I), ("request_id", I),
    ("start_time", T), ("status", S), ("blocking_session_id", I), ("wait_type", S),
    ("wait_time", L), ("wait_resource", S), ("reads", L), ("writes", L),
    ("logical_reads", L), ("input_buffer", S), ("observer_session_id", I),
)

TASK_SPACE = _schema(
    ("server_id", S), ("collected_at", T), ("session_id", I), ("request_id", I),
    ("exec_context_id", I), ("internal_objects_alloc_page_count", L),
    ("internal_objects_dealloc_page_count", L), ("user_objects_alloc_page_count", L),
    ("user_objects_dealloc_page_count", L),
)

SERVER_INFO = _schema(
    ("server_id", S), ("collected_at", T), ("product_version", S), ("service_name", S),
    ("physical_mb", L), ("locked_page_allocations_kb", L),
    ("semaphores_used_kb", ArrayType(L)),
    ("configurations", ArrayType(_schema(("name", S), ("value_in_use", L)))),
)

PERF_COUNTERS = _schema(
    ("server_id", S), ("collected_at", T), ("object_name", S), ("counter_name", S),
    ("instance_name", S), ("cntr_value", L), ("cntr_type", I),
)

MEMORY_CLERKS = _schema(
    ("server_id", S), ("collected_at", T), ("type", S), ("memory_node_id", I),
    ("pages_kb", L), ("single_pages_kb", L), ("multi_pages_kb", L),
    ("virtual_memory_committed_kb", L), ("awe_allocated_kb", L),
)

DB_OBJECTS = _schema(
    ("server_id", S), ("database_name", S), ("object_id", L), ("schema_name", S),
    ("object_name", S), ("type_desc", S), ("modify_date", T),
)

DEPENDENCIES = _schema(
    ("server_id", S), ("database_name", S), ("referencing_id", L),
    ("referenced_database_name", S), ("referenced_schema_name", S),
    ("referenced_entity_name", S), ("referenced_minor_id", I),
)

STATS_CATALOG = _schema(
    ("server_id", S), ("database_name", S), ("object_id", L), ("stats_id", I),
    ("stat_name", S), ("stat_columns", ArrayType(S)), ("last_updated", T),
    ("rows", L), ("modification_counter", L),
)

WORK_EVENTS = _schema(
    ("event_id", L), ("server_id", S), ("database_name", S), ("schema_name", S),
    ("object_name", S), ("stat_name", S), ("phase", S), ("event_time", T),
    ("message_body", S),
)

TABLE_ROWS = _schema(
    ("row_id", L), ("server_id", S), ("database_name", S), ("object_id", L),
    ("cells", ArrayType(_schema(("column_name", S), ("number", L), ("text", S)))),
)

LIVE_SESSIONS = _schema(
    ("server_id", S), ("collected_at", T), ("session_id", L), ("login_name", S), ("host_name", S),
    ("program_name", S), ("login_time", T), ("reads", L), ("writes", L), ("logical_reads", L),
    ("internal_objects_alloc_page_count", L), ("internal_objects_dealloc_page_count", L),
    ("user_objects_alloc_page_count", L), ("user_objects_dealloc_page_count", L),
)

SCHEMAS: dict[str, StructType] = {
    "file_stats": FILE_STATS,
    "master_files": MASTER_FILES,
    "sessions": SESSIONS,
    "requests": REQUESTS,
    "task_space": TASK_SPACE,
    "server_info": SERVER_INFO,
    "perf_counters": PERF_COUNTERS,
    "memory_clerks": MEMORY_CLERKS,
    "db_objects": DB_OBJECTS,
    "dependencies": DEPENDENCIES,
    "stats_catalog": STATS_CATALOG,
    "work_events": WORK_EVENTS,
    "table_rows": TABLE_ROWS,
    "live_sessions": LIVE_SESSIONS,
}

# Columns whose equality makes two rows copies of one another (redelivery key).
ROW_KEYS: dict[str, list[str]] = {
    "file_stats": ["server_id", "collected_at", "database_id", "file_id"],
    "master_files": ["server_id", "collected_at", "database_id", "file_id"],
    "sessions": ["server_id", "collected_at", "session_id"],
    "requests": ["server_id", "collected_at", "session_id", "request_id"],
    "task_space": ["server_id", "collected_at", "session_id", "request_id", "exec_context_id"],
    "server_info": ["server_id", "collected_at"],
    "perf_counters": ["server_id", "collected_at", "object_name", "counter_name", "instance_name"],
    "memory_clerks": ["server_id", "collected_at", "type", "memory_node_id"],
    "db_objects": ["server_id", "database_name", "object_id"],
    "stats_catalog": ["server_id", "database_name", "object_id", "stats_id"],
    "work_events": ["event_id"],
    "table_rows": ["row_id"],
    "live_sessions": ["server_id", "collected_at", "session_id"],
}
