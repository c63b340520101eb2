"""Blocking, workload and temporary-space jobs over an export folder.

Each job takes (spark, data_dir) and reads the exports with their fixed schemas;
all collections of all servers are handled in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import activity, blocking
from fleetscope.session import checkpoint_root, prepare
from fleetscope.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, *kinds: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, data_dir, k) for k in kinds]


def _participants(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    requests, sessions = _read(spark, data_dir, "requests", "sessions")
    return blocking.participants_from(requests, sessions), requests


def _shared_participants(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Participants for jobs that read them several times: computed once and kept."""
    participants, requests = _participants(spark, data_dir)
    checkpoint_root(spark)
    return participants.checkpoint(eager=True), requests


def active_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """User requests other than the observer's, with login, host, program and statement."""
    requests, sessions = _read(spark, data_dir, "requests", "sessions")
    return blocking.active_requests(requests, sessions)


def idle_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that block someone but run no active request in that collection."""
    requests, sessions = _read(spark, data_dir, "requests", "sessions")
    return blocking.idle_blockers(sessions, blocking.active_requests(requests, sessions))


def blocking_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and idle rows that wait on a blocker or block someone."""
    return _participants(spark, data_dir)[0]


def blocking_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every waiter with each direct or indirect blocker, per collection."""
    return blocking.blocking_closure(_participants(spark, data_dir)[0])


def blocking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection, every blocking participant with the number of chains it heads."""
    participants = _participants(spark, data_dir)[0]
    return blocking.blocking_leaders(participants, blocking.blocking_closure(participants))


def blocking_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deadlock-like cycles in each collection's wait-for graph."""
    return blocking.blocking_cycles(_participants(spark, data_dir)[0])


def blocking_head_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive collections in which a session heads blocking."""
    participants, requests = _shared_participants(spark, data_dir)
    return blocking.blocking_head_runs(participants, requests)


def blocking_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and day, how often and how widely sessions were blocked."""
    participants, requests = _shared_participants(spark, data_dir)
    return blocking.blocking_daily(participants, requests)


def wait_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, day and wait type: waiting requests and wait time."""
    (requests,) = _read(spark, data_dir, "requests")
    return activity.wait_summary_daily(requests)


def wait_resource_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, the locked keys blocked requests wait on most."""
    (requests,) = _read(spark, data_dir, "requests")
    return activity.wait_resource_hotspots(requests)


def statement_top_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, the ten statements with the most logical reads."""
    (requests,) = _read(spark, data_dir, "requests")
    return activity.statement_top_reads(requests, 10)


def login_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, day and login: sessions, peak concurrency and collections."""
    (sessions,) = _read(spark, data_dir, "sessions")
    return activity.login_activity_daily(sessions)


def distinct_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and day: approximate distinct client hosts and logins."""
    (sessions,) = _read(spark, data_dir, "sessions")
    return activity.distinct_hosts_approx(sessions)


def temp_space_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection and session: temporary pages allocated, largest first."""
    task_space, sessions = _read(spark, data_dir, "task_space", "sessions")
    return activity.temp_space_by_session(task_space, sessions)


def temp_space_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and hour: peak net temporary pages in one collection."""
    (task_space,) = _read(spark, data_dir, "task_space")
    return activity.temp_space_hourly(task_space)


def temp_space_peak_by_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and login: the largest temporary space held in one collection."""
    task_space, sessions = _read(spark, data_dir, "task_space", "sessions")
    return activity.temp_space_peak_by_login(task_space, sessions)


def temp_space_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and collection: growth of the net temporary pages it holds
    since its previous collection, in pages and pages per minute."""
    task_space, sessions = _read(spark, data_dir, "task_space", "sessions")
    return activity.temp_space_growth(task_space, sessions)


def blocking_culprit_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement patterns at the head of blocking chains and the waits they cause."""
    return blocking.blocking_culprit_statements(_shared_participants(spark, data_dir)[0])


def login_workload_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, hour, login and program: the load its sessions caused."""
    (live,) = _read(spark, data_dir, "live_sessions")
    return activity.login_workload_hourly(live)


# Reference SQL (DuckDB dialect, export tables registered as views) stating what
# the jobs above return.  Tests compare against it.

_PARTICIPANTS = """
active AS (
  SELECT r.server_id, r.collected_at, r.session_id, r.request_id, s.login_name, s.host_name, s.program_name,
    r.start_time, r.blocking_session_id, r.wait_type, r.wait_time, r.wait_resource, r.reads, r.writes,
    r.logical_reads, r.input_buffer AS statement
  FROM requests r JOIN sessions s USING (server_id, collected_at, session_id)
  WHERE r.session_id > 50 AND r.session_id <> r.observer_session_id AND r.input_buffer IS NOT NULL),
idle AS (
  SELECT s.server_id, s.collected_at, s.session_id, CAST(NULL AS INTEGER) AS request_id, s.login_name, s.host_name,
    s.program_name, s.last_request_start_time AS start_time, CAST(NULL AS INTEGER) AS blocking_session_id,
    CAST(NULL AS VARCHAR) AS wait_type, CAST(NULL AS BIGINT) AS wait_time, CAST(NULL AS VARCHAR) AS wait_resource,
    s.reads, s.writes, s.logical_reads, CAST(NULL AS VARCHAR) AS statement
  FROM sessions s
  WHERE EXISTS (SELECT 1 FROM active a WHERE a.server_id = s.server_id AND a.collected_at = s.collected_at
                  AND a.blocking_session_id = s.session_id)
    AND NOT EXISTS (SELECT 1 FROM active a WHERE a.server_id = s.server_id AND a.collected_at = s.collected_at
                  AND a.session_id = s.session_id)),
rows_ AS (SELECT * FROM active UNION ALL SELECT * FROM idle),
participants AS (
  SELECT * FROM rows_ x
  WHERE (x.blocking_session_id IS NOT NULL AND x.blocking_session_id <> 0)
     OR EXISTS (SELECT 1 FROM rows_ y WHERE y.server_id = x.server_id AND y.collected_at = x.collected_at
                  AND y.blocking_session_id = x.session_id))"""

_CLOSURE = _PARTICIPANTS + """,
edges AS (SELECT server_id, collected_at, session_id AS src, blocking_session_id AS dst FROM participants
          WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0),
closure AS (
  WITH RECURSIVE c(server_id, collected_at, waiter_id, blocker_id, depth, path) AS (
    SELECT DISTINCT server_id, collected_at, src, dst, 1, [src, dst] FROM edges WHERE src <> dst
    UNION ALL
    SELECT c.server_id, c.collected_at, c.waiter_id, e.dst, c.depth + 1, list_append(c.path, e.dst)
    FROM c JOIN edges e ON e.server_id = c.server_id AND e.collected_at = c.collected_at AND e.src = c.blocker_id
    WHERE NOT list_contains(c.path, e.dst))
  SELECT server_id, collected_at, waiter_id, blocker_id, depth FROM c)"""

_HEADS = """,
heads AS (
  SELECT server_id, collected_at, session_id FROM participants p
  GROUP BY server_id, collected_at, session_id
  HAVING max(CASE WHEN blocking_session_id IS NOT NULL AND blocking_session_id <> 0 THEN 1 ELSE 0 END) = 0
     AND EXISTS (SELECT 1 FROM participants q WHERE q.server_id = p.server_id AND q.collected_at = p.collected_at
                   AND q.blocking_session_id = p.session_id))"""

ACTIVE_REQUESTS_SQL = "WITH" + _PARTICIPANTS + "\nSELECT * FROM active"
IDLE_BLOCKERS_SQL = "WITH" + _PARTICIPANTS + "\nSELECT * FROM idle"
BLOCKING_PARTICIPANTS_SQL = "WITH" + _PARTICIPANTS + "\nSELECT * FROM participants"
BLOCKING_CLOSURE_SQL = "WITH" + _CLOSURE + "\nSELECT * FROM closure"

BLOCKING_REPORT_SQL = "WITH" + _CLOSURE + """,
counts AS (SELECT server_id, collected_at, blocker_id AS session_id, count(*) AS n FROM closure
           GROUP BY ALL),
groups_ AS (SELECT DISTINCT server_id, collected_at, session_id, login_name, blocking_session_id, start_time,
              host_name, statement, program_name FROM participants)
SELECT g.*, CAST(coalesce(c.n, 0) AS BIGINT) AS blocked_count
FROM groups_ g LEFT JOIN counts c USING (server_id, collected_at, session_id)
ORDER BY blocked_count DESC"""

BLOCKING_HEAD_RUNS_SQL = "WITH" + _PARTICIPANTS + _HEADS + """,
cols AS (SELECT server_id, collected_at, row_number() OVER (PARTITION BY server_id ORDER BY collected_at) AS idx
         FROM (SELECT DISTINCT server_id, collected_at FROM requests)),
h AS (SELECT h.server_id, h.session_id, h.collected_at, c.idx,
        c.idx - row_number() OVER (PARTITION BY h.server_id, h.session_id ORDER BY c.idx) AS grp
      FROM heads h JOIN cols c USING (server_id, collected_at))
SELECT server_id, session_id, min(collected_at) AS run_start, max(collected_at) AS run_end, count(*) AS collections
FROM h GROUP BY server_id, session_id, grp"""

BLOCKING_DAILY_SQL = "WITH" + _PARTICIPANTS + _HEADS + """,
k AS (SELECT DISTINCT server_id, collected_at FROM requests),
b AS (SELECT server_id, collected_at, count(*) AS n FROM participants
      WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0 GROUP BY ALL),
hc AS (SELECT server_id, collected_at, count(*) AS n FROM heads GROUP BY ALL)
SELECT k.server_id, CAST(k.collected_at AS DATE) AS day, count(*) AS collections,
  count(*) FILTER (WHERE b.n > 0) AS blocked_collections, CAST(max(coalesce(b.n, 0)) AS BIGINT) AS max_blocked,
  CAST(sum(coalesce(hc.n, 0)) AS BIGINT) AS head_blockers
FROM k LEFT JOIN b USING (server_id, collected_at) LEFT JOIN hc USING (server_id, collected_at)
GROUP BY k.server_id, CAST(k.collected_at AS DATE)"""

WAIT_SUMMARY_DAILY_SQL = """
SELECT server_id, CAST(collected_at AS DATE) AS day, wait_type, count(*) AS requests,
  CAST(sum(wait_time) AS BIGINT) AS total_wait_ms, max(wait_time) AS max_wait_ms,
  count(*) FILTER (WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0) AS blocked
FROM requests WHERE wait_type IS NOT NULL GROUP BY ALL"""

WAIT_RESOURCE_HOTSPOTS_SQL = """
WITH k AS (
  SELECT server_id, collected_at, wait_time,
    CAST(regexp_extract(wait_resource, '^KEY: (\\d+):(\\d+) \\((.*)\\)$', 1) AS INTEGER) AS db_id,
    CAST(regexp_extract(wait_resource, '^KEY: (\\d+):(\\d+) \\((.*)\\)$', 2) AS BIGINT) AS hobt_id,
    regexp_extract(wait_resource, '^KEY: (\\d+):(\\d+) \\((.*)\\)$', 3) AS key_hash
  FROM requests
  WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0
    AND regexp_matches(wait_resource, '^KEY: (\\d+):(\\d+) \\((.*)\\)$'))
SELECT server_id, db_id, hobt_id, key_hash, count(*) AS waits, CAST(sum(wait_time) AS BIGINT) AS total_wait_ms,
  count(DISTINCT collected_at) AS collections
FROM k GROUP BY ALL"""

STATEMENT_TOP_READS_SQL = """
WITH s AS (SELECT server_id, input_buffer AS statement, count(*) AS requests,
             CAST(sum(logical_reads) AS BIGINT) AS logical_reads, max(wait_time) AS max_wait_ms
           FROM requests WHERE input_buffer IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY server_id ORDER BY logical_reads DESC, statement) AS INTEGER) AS rank
      FROM s)
SELECT server_id, rank, statement, requests, logical_reads, max_wait_ms FROM r WHERE rank <= 10"""

LOGIN_ACTIVITY_DAILY_SQL = """
WITH u AS (SELECT *, CAST(collected_at AS DATE) AS day FROM sessions WHERE session_id > 50),
pc AS (SELECT server_id, day, login_name, collected_at, count(*) AS n FROM u GROUP BY ALL)
SELECT server_id, day, login_name,
  (SELECT count(*) FROM (SELECT DISTINCT session_id, login_time FROM u
     WHERE u.server_id = pc.server_id AND u.day = pc.day AND u.login_name = pc.login_name)) AS sessions,
  max(n) AS peak, count(*) AS collections
FROM pc GROUP BY server_id, day, login_name"""

TEMP_SPACE_BY_SESSION_SQL = """
WITH t AS (SELECT server_id, collected_at, session_id,
             CAST(sum(internal_objects_alloc_page_count) AS BIGINT) AS internal_pages,
             CAST(sum(user_objects_alloc_page_count) AS BIGINT) AS user_pages,
             CAST(sum(user_objects_dealloc_page_count) AS BIGINT) AS user_dealloc_pages
           FROM task_space GROUP BY ALL)
SELECT t.server_id, t.collected_at, t.session_id, s.login_name, s.host_name, s.login_time,
  internal_pages, internal_pages // 131072 AS internal_gb, user_pages, user_pages // 131072 AS user_gb,
  user_dealloc_pages, user_dealloc_pages // 131072 AS user_dealloc_gb
FROM t JOIN sessions s USING (server_id, collected_at, session_id)
ORDER BY internal_pages DESC, user_pages DESC"""

TEMP_SPACE_HOURLY_SQL = """
WITH k AS (SELECT server_id, collected_at,
             CAST(sum(internal_objects_alloc_page_count + user_objects_alloc_page_count
                      - internal_objects_dealloc_page_count - user_objects_dealloc_page_count) AS BIGINT) AS pages
           FROM task_space GROUP BY ALL),
h AS (SELECT *, date_trunc('hour', collected_at) AS hour, max(pages) OVER (PARTITION BY server_id, date_trunc('hour', collected_at)) AS peak FROM k)
SELECT server_id, hour, count(*) AS collections, max(pages) AS peak_pages,
  min(collected_at) FILTER (WHERE pages = peak) AS peak_at
FROM h GROUP BY server_id, hour"""

TEMP_SPACE_PEAK_BY_LOGIN_SQL = """
WITH t AS (SELECT server_id, collected_at, session_id,
             sum(internal_objects_alloc_page_count + user_objects_alloc_page_count) AS pages
           FROM task_space GROUP BY ALL),
l AS (SELECT t.server_id, t.collected_at, s.login_name, CAST(sum(t.pages) AS BIGINT) AS total
      FROM t JOIN sessions s USING (server_id, collected_at, session_id) GROUP BY ALL),
m AS (SELECT *, max(total) OVER (PARTITION BY server_id, login_name) AS peak FROM l)
SELECT server_id, login_name, max(total) AS peak_pages, min(collected_at) FILTER (WHERE total = peak) AS peak_at,
  count(*) AS collections
FROM m GROUP BY server_id, login_name"""

TEMP_SPACE_GROWTH_SQL = """
WITH t AS (SELECT DISTINCT ON (server_id, collected_at, session_id, request_id, exec_context_id) *
           FROM task_space),
h AS (SELECT server_id, collected_at, session_id,
        sum(internal_objects_alloc_page_count - internal_objects_dealloc_page_count
            + user_objects_alloc_page_count - user_objects_dealloc_page_count) AS net_pages
      FROM t GROUP BY ALL),
s AS (SELECT DISTINCT ON (server_id, collected_at, session_id) server_id, collected_at, session_id,
        login_name, login_time FROM sessions),
p AS (SELECT h.*, s.login_name, s.login_time,
        lag(h.collected_at) OVER w AS previous_at, lag(h.net_pages) OVER w AS previous_pages,
        row_number() OVER w AS n
      FROM h JOIN s USING (server_id, collected_at, session_id)
      WINDOW w AS (PARTITION BY h.server_id, h.session_id, s.login_time ORDER BY h.collected_at))
SELECT server_id, session_id, login_name, login_time, collected_at, previous_at, net_pages, previous_pages,
  net_pages - previous_pages AS growth_pages,
  CAST(net_pages - previous_pages AS DOUBLE) / ((epoch_us(collected_at) - epoch_us(previous_at)) / 60000000.0)
    AS growth_pages_per_minute
FROM p WHERE n > 1"""

DISTINCT_HOSTS_SQL = """
SELECT server_id, CAST(collected_at AS DATE) AS day, count(DISTINCT host_name) AS hosts,
  count(DISTINCT login_name) AS logins
FROM sessions GROUP BY ALL"""

BLOCKING_CYCLES_SQL = "WITH" + _PARTICIPANTS + """,
e AS (SELECT DISTINCT server_id, collected_at, session_id AS src, blocking_session_id AS dst FROM participants
      WHERE blocking_session_id > 0 AND blocking_session_id <> session_id),
walk AS (
  WITH RECURSIVE w(server_id, collected_at, origin, tip, path, closed) AS (
    SELECT server_id, collected_at, src, dst, [src, dst], false FROM e WHERE dst > src
    UNION ALL
    SELECT w.server_id, w.collected_at, w.origin, e.dst,
      CASE WHEN e.dst = w.origin THEN w.path ELSE list_append(w.path, e.dst) END, e.dst = w.origin
    FROM w JOIN e ON e.server_id = w.server_id AND e.collected_at = w.collected_at AND e.src = w.tip
    WHERE NOT w.closed AND (e.dst = w.origin OR (e.dst > w.origin AND NOT list_contains(w.path, e.dst))))
  SELECT * FROM w)
SELECT DISTINCT server_id, collected_at, list_sort(path) AS members, CAST(len(path) AS INTEGER) AS size
FROM walk WHERE closed"""

BLOCKING_CULPRITS_SQL = "WITH" + _PARTICIPANTS + r""",
waits AS (SELECT * FROM participants WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0),
heads AS (
  SELECT DISTINCT server_id, collected_at, session_id,
    trim(regexp_replace(regexp_replace(regexp_replace(statement, '''(?:[^'']|'''')*''', '?', 'g'), '[0-9]+', '?', 'g'),
         '[ \t\r\n]+', ' ', 'g')) AS pattern
  FROM participants p
  WHERE EXISTS (SELECT 1 FROM waits w WHERE w.server_id = p.server_id AND w.collected_at = p.collected_at
                  AND w.blocking_session_id = p.session_id)
    AND NOT EXISTS (SELECT 1 FROM waits w WHERE w.server_id = p.server_id AND w.collected_at = p.collected_at
                  AND w.session_id = p.session_id))
SELECT h.server_id, h.pattern, count(DISTINCT (h.collected_at, h.session_id)) AS heads, count(*) AS waiters,
  CAST(sum(w.wait_time) AS BIGINT) AS wait_ms, max(w.wait_time) AS longest_wait_ms
FROM heads h JOIN waits w ON w.server_id = h.server_id AND w.collected_at = h.collected_at
  AND w.blocking_session_id = h.session_id
GROUP BY h.server_id, h.pattern"""

LOGIN_WORKLOAD_HOURLY_SQL = """
WITH r AS (
  SELECT DISTINCT *, internal_objects_alloc_page_count + user_objects_alloc_page_count AS pages FROM live_sessions),
p AS (
  SELECT *, login_time > min(collected_at) OVER (PARTITION BY server_id) AS seen_from_login, row_number() OVER s = 1 AS first,
    reads - lag(reads) OVER s AS dr, writes - lag(writes) OVER s AS dw, logical_reads - lag(logical_reads) OVER s AS dl,
    pages - lag(pages) OVER s AS dp
  FROM r WINDOW s AS (PARTITION BY server_id, session_id, login_time ORDER BY collected_at)),
a AS (
  SELECT *, CASE WHEN NOT first THEN 1 WHEN seen_from_login THEN 2 ELSE 0 END AS how FROM p)
SELECT server_id, date_trunc('hour', collected_at) AS hour, login_name, program_name,
  count(DISTINCT (session_id, login_time)) AS sessions,
  CAST(sum(CASE how WHEN 1 THEN dr WHEN 2 THEN reads ELSE 0 END) AS BIGINT) AS reads,
  CAST(sum(CASE how WHEN 1 THEN dw WHEN 2 THEN writes ELSE 0 END) AS BIGINT) AS writes,
  CAST(sum(CASE how WHEN 1 THEN dl WHEN 2 THEN logical_reads ELSE 0 END) AS BIGINT) AS logical_reads,
  CAST(sum(CASE how WHEN 1 THEN dp WHEN 2 THEN pages ELSE 0 END) AS BIGINT) AS temp_pages
FROM a GROUP BY ALL"""

ORACLE_SQL = {
    "blocking_culprit_statements": BLOCKING_CULPRITS_SQL,
    "login_workload_hourly": LOGIN_WORKLOAD_HOURLY_SQL,
    "distinct_hosts_approx": DISTINCT_HOSTS_SQL,
    "blocking_cycles": BLOCKING_CYCLES_SQL,
    "active_requests": ACTIVE_REQUESTS_SQL,
    "idle_blockers": IDLE_BLOCKERS_SQL,
    "blocking_participants": BLOCKING_PARTICIPANTS_SQL,
    "blocking_closure": BLOCKING_CLOSURE_SQL,
    "blocking_report": BLOCKING_REPORT_SQL,
    "blocking_leaders": BLOCKING_REPORT_SQL,
    "blocking_head_runs": BLOCKING_HEAD_RUNS_SQL,
    "blocking_daily": BLOCKING_DAILY_SQL,
    "wait_summary_daily": WAIT_SUMMARY_DAILY_SQL,
    "wait_resource_hotspots": WAIT_RESOURCE_HOTSPOTS_SQL,
    "statement_top_reads": STATEMENT_TOP_READS_SQL,
    "login_activity_daily": LOGIN_ACTIVITY_DAILY_SQL,
    "temp_space_by_session": TEMP_SPACE_BY_SESSION_SQL,
    "temp_space_hourly": TEMP_SPACE_HOURLY_SQL,
    "temp_space_peak_by_login": TEMP_SPACE_PEAK_BY_LOGIN_SQL,
    "temp_space_growth": TEMP_SPACE_GROWTH_SQL,
}
