"""Positions in time order and flagged runs, checked against a whole-key row_number
on rows that cross day boundaries (UTC midnight, gaps of several days, one key
with most of the rows)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetscope.operators.series import flagged_runs, position_in_time, previous_points_stats, with_previous


def _rows():
    rnd = random.Random(7)
    start = dt.datetime(2026, 10, 1, 23, 58)
    out = []
    # one heavy server with most rows, spread over many days, and two light ones
    for server, n in (("heavy", 400), ("light", 5), ("one", 1)):
        t = start
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 1, 2, 59, 60 * 24, 60 * 49]))
            out.append((server, t, rnd.random() < 0.4))
    # exactly at midnight, and the last microsecond before it
    out.append(("light", dt.datetime(2026, 12, 1, 0, 0), True))
    out.append(("light", dt.datetime(2026, 11, 30, 23, 59, 59, 999999), True))
    return out


def test_position_matches_whole_key_numbering(spark):
    # a NULL key and a NULL time keep their rows, numbered as a window numbers them
    rows = _rows() + [(None, dt.datetime(2026, 10, 3, 8, 0), True), (None, dt.datetime(2026, 10, 4, 8, 0), False),
                      ("one", None, False)]
    df = spark.createDataFrame(rows, "server_id string, collected_at timestamp, low boolean")
    got = position_in_time(df, ["server_id"]).select("server_id", "collected_at", "_idx")
    want = df.select(
        "server_id", "collected_at",
        F.row_number().over(Window.partitionBy("server_id").orderBy("collected_at")).alias("_idx"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_flagged_runs_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "server_id string, collected_at timestamp, low boolean")
    runs = flagged_runs(df, ["server_id"], "low").groupBy("server_id", "_run").agg(
        F.min("collected_at").alias("a"), F.max("collected_at").alias("b"), F.count(F.lit(1)).alias("n")
    ).drop("_run")
    expected = []
    for server in {r[0] for r in rows}:
        series = sorted((r for r in rows if r[0] == server), key=lambda r: r[1])
        current: list = []
        for r in series + [(server, None, False)]:
            if r[2]:
                current.append(r[1])
            elif current:
                expected.append((server, current[0], current[-1], len(current)))
                current = []
    assert sorted(map(tuple, runs.collect())) == sorted(expected)


@pytest.mark.parametrize("together", [False, True])
def test_previous_row_matches_whole_key_lag(spark, together):
    rows = [(s, t, i if i % 7 else None) for i, (s, t, _) in enumerate(_rows())]
    # a NULL key forms its own series, as in a window partition
    rows += [(None, dt.datetime(2026, 10, 3, 23, 59), 1), (None, dt.datetime(2026, 10, 5, 0, 1), 2)]
    df = spark.createDataFrame(rows, "server_id string, collected_at timestamp, v int")
    got = with_previous(df, ["server_id"], ["v"], together=together).select("server_id", "collected_at", "_prev_v", "_has_prev")
    w = Window.partitionBy("server_id").orderBy("collected_at")
    want = df.select(
        "server_id", "collected_at", F.lag("v").over(w).alias("_prev_v"),
        F.lag(F.lit(True)).over(w).isNotNull().alias("_has_prev"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@pytest.mark.parametrize("together", [False, True])
def test_rows_without_time_stay_apart(spark, together):
    rows = [("a", None, 1), ("a", dt.datetime(2026, 10, 1, 8, 0), 2), ("a", dt.datetime(2026, 10, 2, 8, 0), 3)]
    df = spark.createDataFrame(rows, "server_id string, collected_at timestamp, v int")
    got = {r.v: (r._prev_v, r._has_prev) for r in with_previous(df, ["server_id"], ["v"], together=together).collect()}
    assert got == {1: (None, False), 2: (None, False), 3: (2, True)}


def test_previous_points_stats_match_whole_key_frame(spark):
    rows = [(s, t, float(i % 11) if i % 5 else None) for i, (s, t, _) in enumerate(_rows())]
    df = spark.createDataFrame(rows, "server_id string, collected_at timestamp, v double")
    for n in (1, 3, 8):
        got = previous_points_stats(df, ["server_id"], "v", n).select(
            "server_id", "collected_at", "_prev_mean", "_prev_std", "_prev_count")
        frame = Window.partitionBy("server_id").orderBy("collected_at").rowsBetween(-n, -1)
        want = df.select("server_id", "collected_at", F.avg("v").over(frame), F.stddev_samp("v").over(frame),
                         F.count("v").over(frame))
        g = sorted(map(tuple, got.collect()), key=repr)
        w = sorted(map(tuple, want.collect()), key=repr)
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert a[:2] == b[:2] and a[4] == b[4]
            for x, y in zip(a[2:4], b[2:4]):
                assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(y))
