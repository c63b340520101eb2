"""Exact quartiles of a full statistics refresh against Spark's own percentile,
on columns with copies of values, NULLs, negatives, one value and no values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetscope.operators.profiling import QUARTILES, profile_columns
from fleetscope.operators.profiling import refresh_statistics as profiled
from fleetscope.plans.catalog_jobs import refresh_statistics
from tests.rows import table


def _table(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(997):
        heavy = 5 if rnd.random() < 0.35 else rnd.randint(-50, 400)  # a third of rows share one value
        rows.append((i, heavy, None if i % 7 == 0 else rnd.random() * 10, 42, None, f"t{i % 13}"))
    return spark.createDataFrame(rows, "id long, skewed int, spread double, same int, empty int, tag string")


def test_exact_quantiles_equal_spark_percentile(spark):
    df = _table(spark)
    columns = ["id", "skewed", "spread", "same", "empty"]
    found = {r.column_name: r for r in profile_columns(df, columns).collect()}
    for c in columns:
        got = found[c]
        want = df.agg(F.percentile(F.col(c).cast("double"), QUARTILES).alias("q")).first().q
        if want is None:
            assert (got.p25, got.p50, got.p75) == (None, None, None)
            continue
        for g, w in zip((got.p25, got.p50, got.p75), want):
            assert abs(g - w) <= 1e-9 * max(1.0, abs(w)), (c, g, w)


def test_full_profile_carries_exact_quartiles(spark):
    df = _table(spark)
    prof = {r.column_name: r for r in profile_columns(df, ["skewed", "spread", "tag"]).collect()}
    want = df.agg(F.percentile(F.col("skewed").cast("double"), QUARTILES).alias("q")).first().q
    assert [prof["skewed"].p25, prof["skewed"].p50, prof["skewed"].p75] == want
    assert prof["tag"].p50 is None and prof["tag"].distinct_values == 13
    assert prof["spread"].nulls == len([i for i in range(997) if i % 7 == 0])
    assert prof["spread"].rows == 997


def test_sampled_refresh_is_close_to_full(spark, sf001):
    key = lambda r: (r.server_id, r.database_name, r.object_id, r.stat_name, r.column_position)
    full = {key(r): r for r in refresh_statistics(spark, sf001).collect()}
    sampled = refresh_statistics(spark, sf001, fraction=0.5).collect()
    assert len(sampled) == len(full) and {r.status for r in sampled} == {"refreshed", "no rows"}
    for r in sampled:
        if r.status == "refreshed":
            assert abs(r.rows - full[key(r)].rows) <= 0.35 * full[key(r)].rows
            assert r.distinct_values <= full[key(r)].distinct_values


def test_rows_without_a_cell_count_as_null(spark):
    listed = spark.createDataFrame([("s", "d", 1, "x"), ("s", "d", 1, "gone"), ("s", "d", 2, "x")], "server_id string, database_name string, object_id long, column_name string")
    rows = table(spark, "table_rows", [{"row_id": k, "cells": cells} for k, cells in enumerate([[("x", 5, None)], [("x", None, None)], [("other", 1, None)], []])], server_id="s", database_name="d", object_id=1)
    got = {(r.object_id, r.column_name): (r.status, r.rows, r.nulls, r.distinct_values) for r in profiled(listed, rows).collect()}
    assert got == {(1, "x"): ("refreshed", 4, 3, 1), (1, "gone"): ("refreshed", 4, 4, 0), (2, "x"): ("no rows", None, None, None)}
