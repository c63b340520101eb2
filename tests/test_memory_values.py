"""Memory history of values: the stream equals the batch jobs, and two collections compare by name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from fleetscope.operators import memory_history
from fleetscope.plans import memory_jobs, stream_jobs
from fleetscope.sources.tables import read_table


def test_stream_equals_batch_when_files_arrive_in_pieces(spark, sf0001):
    """Half of each export arrives first, in a different half per kind, then the rest."""
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="work-")
    parts = {}
    for at, kind in enumerate(("perf_counters", "server_info", "memory_clerks")):
        rows = read_table(spark, sf0001, kind)
        late = F.pmod(F.xxhash64("server_id", "collected_at", F.lit(at)), F.lit(2)) == 0
        parts[kind] = rows.where(late)
        rows.where(~late).write.parquet(os.path.join(landing, f"{kind}-1.parquet"))
    stream_jobs.memory_collect_stream(spark, os.path.join(landing), work)
    for kind, rows in parts.items():
        rows.write.parquet(os.path.join(landing, f"{kind}-2.parquet"))
    got = stream_jobs.memory_collect_stream(spark, landing, work)
    got = sorted(map(tuple, got.select("server_id", "collected_at", "section", "node_id", "name", "value").collect()), key=repr)

    want = []
    for r in memory_jobs.memory_health(spark, sf0001).collect():
        want.append((r.server_id, r.collected_at, "health", None, r.counter_name, Decimal(r.value).quantize(Decimal("0.01"))))
    for r in memory_jobs.memory_config(spark, sf0001).collect():
        want += [(r.server_id, r.collected_at, "config", None, c, r[c]) for c in memory_history.CONFIGURATION]
    for r in memory_jobs.memory_tree_fixed_output(spark, sf0001).collect():
        want.append((r.server_id, r.collected_at, "distribution", r.node_id, r.name, r.mb if r.mb and r.mb > 0 else None))
    assert want and got == sorted(want, key=repr)


def test_change_between_matches_by_name(spark):
    one, between, two = (dt.datetime(2026, 10, d) for d in (2, 3, 4))
    rows = [
        ("a", one, "health", None, "grants", Decimal(3), 1), ("a", two, "health", None, "grants", Decimal(1), 1),
        ("a", one, "distribution", 5, "cache", None, 1), ("a", two, "distribution", 5, "cache", Decimal(7), 1),
        ("a", one, "config", None, "max", None, 1), ("a", two, "config", None, "max", Decimal(9), 1),
        ("a", two, "distribution", 4, "new", Decimal(2), 1),
        ("a", two, "health", None, "grants", Decimal(100), 0),  # an older computation
        ("a", between, "health", None, "grants", Decimal(50), 1),
        ("b", one, "health", None, "grants", Decimal(4), 1),
        ("c", two, "health", None, "grants", Decimal(4), 1),
    ]
    stored = spark.createDataFrame(
        rows, "server_id string, collected_at timestamp, section string, node_id int, name string, value decimal(20,2), batch_id long")
    got = memory_history.change_between(stored, "2026-10-02 00:00:30", "2026-10-04 10:00:00").collect()
    assert {(r.server_id, r.name): r.delta for r in got} == {
        ("a", "grants"): -2, ("a", "cache"): 7, ("a", "max"): None, ("b", "grants"): 0, ("c", "grants"): 0}
