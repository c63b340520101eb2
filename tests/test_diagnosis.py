"""Incidents, summaries, change points, overlaps and refresh orders against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.operators import change_points, refresh_order, summaries
from fleetscope.operators.file_io import stamp_collections, steady_pairs
from fleetscope.sources.tables import read_table
from tests.rows import table, ts

START = ts("2026-10-01 00:00:00")
minutes = lambda n: START + dt.timedelta(minutes=n)


def latencies(spark, data_dir):
    pairs = steady_pairs(stamp_collections(read_table(spark, data_dir, "file_stats"))).where("since is not null").toPandas()
    for kind in ("read", "write"):
        used = pairs[pairs[f"d_num_of_{kind}s"] > 0]
        for server, rows in used.groupby("server_id"):
            yield server, kind, rows["collected_at"], rows[f"d_io_stall_{kind}_ms"] / rows[f"d_num_of_{kind}s"]


def test_many_values_merge_within_the_error(spark):
    hours = spark.range(200_000).selectExpr("'s' AS server_id", "'read' AS measure", "id % 400 AS hour", "pow(rand(3), 4) * 1000 AS ms").cache()
    parts = hours.groupBy("server_id", "measure", "hour").agg(
        F.kll_sketch_agg_double("ms", F.lit(summaries.SKETCH_SIZE)).alias("sketch"), F.count("*").alias("points"), F.max("ms").alias("max_ms"))
    found, values = summaries.latencies_of_period(parts).first(), hours.select("ms").toPandas()["ms"]
    for value, q in ((found.p50, 0.5), (found.p90, 0.9), (found.p99, 0.99)):
        assert abs((values <= value).mean() - q) <= 0.01


def test_frequent_statements_of_any_days(spark, tmp_path):
    draw, rows = random.Random(2), []
    for n in range(6000):
        kind = draw.choice(["often"] * 40 + ["some"] * 5 + [f"rare_{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)])
        rows.append({"server_id": "a", "collected_at": minutes(draw.randrange(5 * 1440)), "session_id": n, "request_id": 0, "input_buffer": f"SELECT '{n}' FROM {kind} WHERE x = {n}"})
    summary = summaries.daily_statements(table(spark, "requests", rows)).cache()
    assert summary.groupBy("day").count().agg(F.max("count")).first()[0] <= 1 + 1 / summaries.SMALLEST_SHARE
    for first, last in ((0, 4), (1, 2)):
        inside = [r for r in rows if first <= (r["collected_at"] - START).days <= last]
        exact = Counter(r["input_buffer"].split("FROM ")[1].split()[0] for r in inside)
        days = summary.where(F.col("day").between((START + dt.timedelta(first)).date(), (START + dt.timedelta(last)).date()))
        got = {r.pattern.split()[3]: r for r in summaries.frequent_statements(days, 0.01).collect()}
        assert {k for k, n in exact.items() if n >= 0.01 * len(inside)} <= set(got)
        assert all(r.total_requests == len(inside) and exact[k] >= 0.009 * len(inside) and abs(r.requests - exact[k]) <= 0.001 * len(inside) for k, r in got.items())


def cheapest_cut(values, shortest):
    """All cuts into periods of at least ``shortest`` values, one by one."""
    n = len(values)
    price = 1 + 3 * float(np.square(np.diff(values)).sum()) / (2 * (n - 1)) * math.log(n)
    best = None
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            bounds = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(bounds, bounds[1:])]
            if min(map(len, parts)) >= shortest:
                total = sum(float(np.square(p - p.mean()).sum()) + price for p in parts)
                if best is None or total < best[0] - 1e-9:
                    best = total, bounds[:-1]
    return best[1]


def test_periods_are_the_cheapest_cut():
    draw = np.random.default_rng(4)
    for _ in range(60):
        levels = draw.choice([1.0, 5.0, 30.0], draw.integers(1, 5))
        values = np.concatenate([draw.normal(level, 1, draw.integers(2, 9)) for level in levels])
        if len(values) > 1:
            assert change_points.steady_periods(values, 3) == (cheapest_cut(values, 3) if len(values) >= 6 else [0])


def test_planted_shifts_are_dated_and_steady_files_have_one_period():
    draw = np.random.default_rng(1)
    values = np.concatenate([draw.normal(5, 1, 400), draw.normal(9, 1, 700), draw.normal(4, 1, 300)])
    assert np.allclose(change_points.steady_periods(values), [0, 400, 1100], atol=3)
    assert change_points.steady_periods(np.full(500, 3.0)) == [0]
    assert change_points.steady_periods(draw.normal(5, 1, 2000)) == [0]


def test_periods_of_odd_files(spark):
    # file 1 is only read, file 2 never used, file 3 restarted before its last collection; copies count once
    reads = {1: [0, 10, 30, 30], 2: [5, 5, 5, 5], 3: [0, 10, 20, 1]}
    rows = [{"server_id": server, "database_id": None if server is None else 1, "collected_at": minutes(1440 * i), "file_id": f,
             "num_of_reads": n, "io_stall_read_ms": 2 * n, "num_of_writes": 7 * i if f == 3 else 0, "io_stall_write_ms": 0}
            for server in ("a", None) for f, counts in reads.items() for i, n in enumerate(counts)]
    got = change_points.latency_periods(stamp_collections(table(spark, "file_stats", rows + rows, file_handle="h"))).collect()
    assert Counter(map(tuple, got)) == Counter(
        (server, server and 1, f, measure, 1, minutes(1440), minutes(2880), 2, ms)
        for server in ("a", None) for f, measure, ms in ((1, "read", 2.0), (3, "read", 2.0), (3, "write", 0.0)))


def test_circles_and_levels_match_a_plain_search(spark):
    draw = random.Random(6)
    for size in (1, 5, 12, 25):
        uses = {n: draw.sample(range(size), draw.randint(0, min(2, size))) for n in range(size)}
        reach = {n: set(u) for n, u in uses.items()}
        for _ in range(size):
            reach = {n: u | {y for x in u for y in reach[x]} for n, u in reach.items()}
        together = {n: frozenset(m for m in uses if m == n or (m in reach[n] and n in reach[m])) for n in uses}
        groups = refresh_order.circles(uses)
        assert sorted(map(sorted, groups)) == sorted(map(sorted, set(together.values())))
        done = set()
        for group in groups:
            done |= set(group)
            assert all(set(uses[n]) <= done for n in group)


def test_refresh_order_of_a_small_database(spark):
    names = ["table", "view", "outer", "one", "two", "own", "alone"]
    objects = table(spark, "db_objects", [{"object_id": k, "object_name": n} for k, n in enumerate(names)], server_id="s", database_name="d", schema_name="dbo")
    links = [(1, "table"), (2, "view"), (2, "table"), (3, "two"), (4, "one"), (4, "outer"), (5, "own"), (6, "TABLE"), (6, "missing"), (1, "table"), (99, "table")]
    found = table(spark, "dependencies", [{"referencing_id": a, "referenced_entity_name": b} for a, b in links] + [{"referencing_id": 0, "referenced_entity_name": "view", "referenced_minor_id": 3}, {"referencing_id": 0, "referenced_entity_name": "view", "referenced_schema_name": None}],
                  server_id="s", database_name="d", referenced_schema_name="dbo", referenced_minor_id=0)
    got = {r.object_name: (r.level, r.cycle_id) for r in refresh_order.object_refresh_order(objects, found).collect()}
    assert got == {"table": (0, None), "view": (1, None), "outer": (2, None), "one": (3, 3), "two": (3, 3), "own": (0, None), "alone": (0, None)}
