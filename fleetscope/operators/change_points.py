"""Change points: a file's latency history cut into periods of steady latency.

A period costs its values' squared deviations from their mean, and a fixed price that
rises with the noise of the series. The cheapest cut is found exactly, by dynamic
programming over prefix sums; starts that can never again begin the best last period
are dropped on the way, so the work stays close to the length of the series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.file_io import steady_pairs

SHORTEST = 12
FILE = ["server_id", "database_id", "file_id"]
PERIODS = ("server_id string, database_id int, file_id int, measure string, period_no int, "
           "start_at timestamp, end_at timestamp, points long, mean_ms double")


def steady_periods(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where periods begin: the cheapest cut into periods of at least ``shortest`` values.

    Of equally cheap cuts, one with the fewest periods and then the earliest cuts."""
    n = len(values)
    if n < 2 * shortest:
        return [0]
    noise = float(np.square(np.diff(values)).sum()) / (2 * (n - 1))
    price = 1 + 3 * noise * math.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
    cost, periods, last = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = 0.0
    starts, useless_from = np.array([0]), np.full(n + 1, n + 1)
    for end in range(shortest, n + 1):
        if end - shortest >= shortest:
            starts = np.append(starts, end - shortest)
        starts = starts[useless_from[starts] > end]
        spread = np.maximum(squares[end] - squares[starts] - np.square(sums[end] - sums[starts]) / (end - starts), 0)
        whole = cost[starts] + spread
        best = whole.min()
        equal = starts[whole <= best + 1e-12 * (1 + best)]
        chosen = equal[np.argmin(periods[equal])]
        cost[end], periods[end], last[end] = best + price, periods[chosen] + 1, chosen
        # once a period may begin at `end`, it is better than one that begins at these
        worse = starts[whole > cost[end] * (1 + 1e-12)]
        useless_from[worse] = np.minimum(useless_from[worse], end + shortest)
    cuts, end = [], n
    while end:
        end = int(last[end])
        cuts.append(end)
    return cuts[::-1]


def _cut(file: pd.DataFrame) -> pd.DataFrame:
    """The periods of one file's read latencies, then of its write latencies."""
    file = file.sort_values("collected_at")
    found = []
    for measure in ("read", "write"):
        series = file[file[measure].notna()]
        if series.empty:
            continue
        values, times = series[measure].to_numpy(np.float64), series["collected_at"].to_numpy()
        starts = np.array(steady_periods(values))
        ends = np.append(starts[1:], len(values))
        found.append(pd.DataFrame({name: series[name].iloc[0] for name in FILE} | {
            "measure": measure, "period_no": np.arange(1, len(starts) + 1), "start_at": times[starts], "end_at": times[ends - 1],
            "points": ends - starts, "mean_ms": np.add.reduceat(values, starts) / (ends - starts)}))
    return pd.concat(found)


def latency_periods(first_collections: DataFrame) -> DataFrame:
    """Per file and measure (read or write): its periods of steady latency, in time order.

    A task holds one file's values, one for each collection in which it was used. Files are
    brought together once, to pair their collections, and cut into periods where they are."""
    latency = lambda kind: F.when(F.col(f"d_num_of_{kind}s") > 0, F.col(f"d_io_stall_{kind}_ms") / F.col(f"d_num_of_{kind}s")).alias(kind)
    values = steady_pairs(first_collections, together=True).select(*FILE, "collected_at", latency("read"), latency("write"))
    return values.where("read is not null or write is not null").groupBy(*FILE).applyInPandas(_cut, PERIODS)
