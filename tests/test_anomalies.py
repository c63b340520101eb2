"""Latency anomaly scores against a brute-force version: hourly I/O between
consecutive collections of each file (same handle, no counter fallen), then each
point against the mean and sample deviation of the file's previous points."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

from fleetscope.operators import file_io
from tests.rows import table

PARAMS = dict(baseline_hours=6, min_points=3, threshold=2.0, min_transfers=5, min_increase_ratio=1.5)
COUNTERS = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms"]


def _collections():
    rnd = random.Random(11)
    start = dt.datetime(2026, 10, 1, 9, 0)
    rows = []
    for file_id in (1, 2):
        totals = dict.fromkeys(COUNTERS, 0)
        handle = f"h{file_id}"
        for i in range(95):  # every 20 minutes, across midnight
            at = start + dt.timedelta(minutes=20 * i)
            if file_id == 2 and i == 50:  # restart: new handle, counters from zero
                handle, totals = "h2b", dict.fromkeys(COUNTERS, 0)
            quiet = at.hour in (2, 3)  # hours below the transfer minimum
            reads, writes = (rnd.randint(0, 1), rnd.randint(0, 1)) if quiet else (rnd.randint(5, 40), rnd.randint(5, 40))
            slow = 25 if (file_id == 1 and at.hour == 20) else 1  # a spike of write latency
            totals["num_of_reads"] += reads
            totals["num_of_writes"] += writes
            totals["io_stall_read_ms"] += reads * rnd.randint(2, 6)
            totals["io_stall_write_ms"] += writes * rnd.randint(3, 7) * slow
            rows.append(dict(file_id=file_id, collected_at=at, file_handle=handle, **totals))
    return rows


def _brute_force(rows):
    hourly = defaultdict(lambda: dict.fromkeys(COUNTERS, 0))
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["file_id"]].append(r)
    for file_id, series in by_file.items():
        series.sort(key=lambda r: r["collected_at"])
        for prev, cur in zip(series, series[1:]):
            if cur["file_handle"] == prev["file_handle"] and all(cur[c] >= prev[c] for c in COUNTERS):
                hour = cur["collected_at"].replace(minute=0, second=0)
                for c in COUNTERS:
                    hourly[(file_id, hour)][c] += cur[c] - prev[c]
    points = defaultdict(list)
    for (file_id, hour), d in hourly.items():
        for measure, n, stall in (("read", d["num_of_reads"], d["io_stall_read_ms"]),
                                  ("write", d["num_of_writes"], d["io_stall_write_ms"])):
            points[(file_id, measure)].append((hour, n, stall / n if n else None))
    out = {}
    for (file_id, measure), series in points.items():
        series.sort()
        for i, (hour, n, latency) in enumerate(series):
            base = [p[2] for p in series[max(0, i - PARAMS["baseline_hours"]):i] if p[2] is not None]
            mean = statistics.fmean(base) if base else None
            std = statistics.stdev(base) if len(base) >= 2 else None
            z = (latency - mean) / std if std and latency is not None else None
            anomaly = bool(n >= PARAMS["min_transfers"] and len(base) >= PARAMS["min_points"] and z is not None and z > PARAMS["threshold"]
                           and latency >= mean * PARAMS["min_increase_ratio"])
            out[(file_id, hour, measure)] = (n, latency, mean, std, len(base), z, anomaly)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_scores_match_brute_force(spark):
    rows = _collections()
    fs = table(spark, "file_stats", rows, server_id="s", database_id=5, io_stall_queued_read_ms=0,
               io_stall_queued_write_ms=0, num_of_bytes_read=0, num_of_bytes_written=0)
    got = {
        (r.file_id, r.hour, r.measure): (r.transfers, r.latency_ms, r.baseline_mean, r.baseline_std,
                                         r.baseline_points, r.z_score, r.is_anomaly)
        for r in file_io.io_latency_anomalies(fs, **PARAMS).collect()
    }
    want = _brute_force(rows)
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g[0] == w[0] and g[4] == w[4] and g[6] == w[6], key
        assert all(_close(x, y) for x, y in zip((g[1], g[2], g[3], g[5]), (w[1], w[2], w[3], w[5]))), key
    assert any(w[6] for w in want.values())  # the spike is found
