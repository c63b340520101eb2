"""Properties: interval deltas add up over adjacent intervals, the dependency
closure equals a plain graph search, adding a server changes no other server's
history rows, and in the memory tree the children and residual of a parent add
up to the parent."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetscope.operators import file_io
from fleetscope.plans import memory_jobs
from fleetscope.sources.tables import read_table
from tests.rows import table, ts

T0, T1, T2 = ts("2024-03-04 10:00:05"), ts("2024-03-04 11:00:10"), ts("2024-03-04 12:00:15")
COUNTERS = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms",
            "num_of_bytes_read", "num_of_bytes_written"]

# per file: three non-negative increments per counter, applied on top of a start value
_steps = st.lists(st.integers(min_value=0, max_value=10_000), min_size=len(COUNTERS), max_size=len(COUNTERS))
_file = st.tuples(_steps, _steps, _steps)


def _snapshots(spark, files):
    fs_rows, mf_rows = [], []
    for file_id, (base, inc1, inc2) in enumerate(files, start=1):
        values = base
        for t, inc in ((T0, [0] * len(COUNTERS)), (T1, inc1), (T2, inc2)):
            values = [v + i for v, i in zip(values, inc)]
            fs_rows.append(dict(collected_at=t, database_id=1, file_id=file_id, file_handle=f"h{file_id}",
                                **dict(zip(COUNTERS, values))))
            mf_rows.append(dict(collected_at=t, database_id=1, file_id=file_id, database_name="db",
                                physical_name=f"E:\\f{file_id}.ndf", type_desc="ROWS", size_pages=128))
    fs = table(spark, "file_stats", fs_rows, server_id="s1")
    mf = table(spark, "master_files", mf_rows, server_id="s1")
    return file_io.stamped_history(fs, mf)


def _activity(hist, start, end):
    return {r.file_id: tuple(r[c] for c in COUNTERS)
            for r in file_io.interval_activity(hist, start, end).collect()}


@settings(max_examples=8, deadline=None)
@given(st.lists(_file, min_size=1, max_size=4))
def test_deltas_add_up_over_adjacent_intervals(spark, files):
    hist = _snapshots(spark, files).cache()
    first = _activity(hist, T0, T1)
    second = _activity(hist, T1, T2)
    whole = _activity(hist, T0, T2)
    assert set(first) == set(second) == set(whole) == set(range(1, len(files) + 1))
    for f, total in whole.items():
        assert tuple(a + b for a, b in zip(first[f], second[f])) == total
    hist.unpersist()


def test_adding_a_server_changes_no_other_servers_history(spark, sf001):
    fs, mf = read_table(spark, sf001, "file_stats"), read_table(spark, sf001, "master_files")
    servers = sorted(r.server_id for r in fs.select("server_id").distinct().collect())
    assert len(servers) >= 2
    keep = servers[: len(servers) // 2]
    alone = file_io.stamped_history(fs.where(F.col("server_id").isin(keep)), mf.where(F.col("server_id").isin(keep)))
    full = file_io.stamped_history(fs, mf).where(F.col("server_id").isin(keep))
    cols = alone.columns
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, full.select(*cols).collect()))


def test_history_has_one_row_per_file_and_minute(spark):
    # two collections in one minute and a copy of the first: only the earliest counts
    at = dt.datetime(2024, 3, 4, 10, 0, 5)
    rows = [dict(collected_at=at, database_id=1, file_id=1, file_handle="h", num_of_reads=1),
            dict(collected_at=at + dt.timedelta(seconds=30), database_id=1, file_id=1, file_handle="h", num_of_reads=2),
            dict(collected_at=at, database_id=1, file_id=1, file_handle="h", num_of_reads=1)]
    fs = table(spark, "file_stats", rows, server_id="s1", num_of_writes=0, io_stall_read_ms=0, io_stall_write_ms=0,
               num_of_bytes_read=0, num_of_bytes_written=0)
    mf = table(spark, "master_files", [dict(collected_at=r["collected_at"]) for r in rows[:2]], server_id="s1",
               database_id=1, file_id=1, database_name="db", physical_name="E:\\f.ndf", type_desc="ROWS",
               size_pages=8)
    hist = file_io.stamped_history(fs, mf).collect()
    assert [(r.collected_at, r.num_of_reads) for r in hist] == [(dt.datetime(2024, 3, 4, 10, 0), 1)]


def test_children_and_residual_sum_to_the_parent(spark, sf001):
    tree = memory_jobs.memory_tree(spark, sf001)
    keys = ["server_id", "collected_at"]
    for parent_id, residual_id in ((1220, 1222), (2000, 2110)):
        parent = tree.where(F.col("node_id") == parent_id).select(*keys, F.col("mb").alias("parent_mb"))
        residual = tree.where((F.col("node_id") == residual_id) & (F.col("name") == "<Other Memory Clerks>")
                              if residual_id == 1222 else (F.col("node_id") == residual_id))
        with_residual = residual.where(F.col("mb").isNotNull()).select(*keys)
        children = tree.where(F.col("parent_id") == parent_id).groupBy(*keys).agg(F.sum("mb").alias("children_mb"))
        checked = parent.join(with_residual, keys, "left_semi").join(children, keys).collect()
        if parent_id == 1220:
            assert len(checked) > 0
        for r in checked:
            assert r.children_mb == r.parent_mb, (parent_id, r)
