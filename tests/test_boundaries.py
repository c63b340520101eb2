"""Boundary rules: whole-gigabyte division of temporary space and retention cutoffs."""

from __future__ import annotations

import os
import tempfile
from fleetscope.sources import history
from tests.rows import table, ts

AT = ts("2024-01-01 10:00:00")


def test_retention_boundary(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "history")
    rows = spark.createDataFrame(
        [("s", ts("2024-01-01 12:00:00"), 1), ("s", ts("2024-01-01 12:00:20"), 2),
         ("s", ts("2023-12-30 08:00:00"), 3), ("s", ts("2024-01-05 08:00:00"), 4)],
        "server_id string, collected_at timestamp, v int")
    history.append_new(spark, rows, path, ["server_id", "collected_at"])
    history.append_new(spark, rows, path, ["server_id", "collected_at"])
    assert spark.read.parquet(path).count() == 4
    history.apply_retention(spark, path, "2024-01-08 12:00:45", 7)
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [2, 4]


def test_tables_written_elsewhere_are_only_appended_to(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "history")
    rows = spark.createDataFrame(
        [("s", ts("2024-01-01 12:00:00"), 1), ("s", ts("2024-01-01 12:00:20"), 2),
         ("s", None, 5), ("s", ts("2024-01-05 08:00:00"), 4)],
        "server_id string, collected_at timestamp, v int")
    # a table this session did not create: written directly, not through the history API
    history.with_partition(rows).write.partitionBy(history.PARTITION).parquet(path)
    history.apply_retention(spark, path, "2024-01-08 12:00:45", 7)
    assert spark.read.parquet(path).count() == 4
    kept = history.read_merged(spark, path, now="2024-01-08 12:00:45", days=7)
    assert sorted(r.v for r in kept.collect()) == [2, 4, 5]
    late = spark.createDataFrame([("s", ts("2024-01-05 08:00:00"), 4), ("s", ts("2024-01-06 09:00:00"), 6)],
                                 "server_id string, collected_at timestamp, v int")
    history.append_new(spark, late, path, ["server_id", "collected_at"])
    history.append_new(spark, late, path, ["server_id", "collected_at"])
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 2, 4, 5, 6]
    try:
        history.replace_partitions(spark, history.with_partition(late), path,
                                   [history.PARTITION])
        raise AssertionError("replacing partitions of a table written elsewhere must be refused")
    except ValueError:
        pass
