"""Rules of the I/O history that hold however its rows arrive, and exact arithmetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from fleetscope.functions.scalars import half_away_ratio, int_div_or_zero
from fleetscope.operators import file_io
from fleetscope.plans import io_history_jobs, stream_jobs
from fleetscope.session import job_table_path
from fleetscope.sources.tables import read_table

from tests.rows import table

START = datetime(2026, 10, 2, 6, 0)
COUNTERS = dict(io_stall_read_ms=0, io_stall_write_ms=0, io_stall_queued_read_ms=0, io_stall_queued_write_ms=0,
                num_of_bytes_read=0, num_of_bytes_written=0, num_of_writes=0)


def _exports(spark, times, listed):
    """One file of one server, collected at `times`; the catalog lists it at `listed`."""
    stats = [dict(collected_at=t, num_of_reads=1000 + k) for k, t in enumerate(times)]
    files = [dict(collected_at=t) for t in listed]
    return (table(spark, "file_stats", stats, server_id="s", database_id=5, file_id=1, file_handle="h", **COUNTERS),
            table(spark, "master_files", files, server_id="s", database_id=5, file_id=1, database_name="d",
                  physical_name="C:\\d", type_desc="ROWS", size_pages=128))


def test_division_is_exact(spark):
    row = spark.range(1).select(
        int_div_or_zero(spark_long(34_999_999), spark_long(5_000_000)).alias("cut"),
        int_div_or_zero(spark_long(-7), spark_long(2)).alias("toward_zero"),
        int_div_or_zero(spark_long(7), spark_long(0)).alias("by_zero"),
        half_away_ratio(spark_long(2_499_999), spark_long(50_000_000), 1).alias("rounded"),
    ).first()
    assert (row["cut"], row["toward_zero"], row["by_zero"], float(row["rounded"])) == (6, -3, 0, 0.0)


def spark_long(value):
    from pyspark.sql import functions as F

    return F.lit(value).cast("long")


def test_bounds_ignore_collections_without_catalog_rows(spark):
    times = [START + timedelta(hours=k) for k in range(3)]
    fs, mf = _exports(spark, times, times[1:])
    end = START + timedelta(hours=5)
    from_exports = file_io.activity_between(*file_io.interval_snapshots_from_exports(fs, mf, START, end)).collect()
    from_history = file_io.interval_activity(file_io.stamped_history(fs, mf), START, end).collect()
    assert from_exports == from_history and [r["num_of_reads"] for r in from_exports] == [1]


def test_earliest_collection_of_a_minute_wins_across_batches(spark):
    first, second = START, START + timedelta(seconds=20)
    path = job_table_path(spark, "history-test")
    for at in (first, second):  # the earlier one has no catalog rows
        io_history_jobs.collect_io_history(spark, *_exports(spark, [at], [second]), path)
    assert io_history_jobs.read_io_history(spark, path).count() == 0


def test_fully_expired_history_is_empty(spark, sf0001):
    for job in (io_history_jobs.io_collect_history, io_history_jobs.io_retention):
        assert job(spark, sf0001, now="2100-01-01").count() == 0


def test_stream_of_one_file_per_server_equals_batch(spark, sf0001, tmp_path):
    stats = read_table(spark, sf0001, "file_stats")
    for server in sorted(r[0] for r in stats.select("server_id").distinct().collect())[:4]:
        stats.where(stats.server_id == server).coalesce(1).write.parquet(str(tmp_path / f"file_stats_{server}.parquet"))
    read_table(spark, sf0001, "master_files").write.parquet(str(tmp_path / "master_files.parquet"))
    landed = tmp_path / "landing"
    landed.mkdir()
    for k, part in enumerate(sorted(tmp_path.glob("file_stats_*/part-*.parquet"))):
        (landed / f"file_stats-{k}.parquet").write_bytes(part.read_bytes())
    (tmp_path / "master_files.parquet").rename(landed / "master_files.parquet")
    got = stream_jobs.io_stream_collect(spark, str(landed))
    servers = [r[0] for r in got.select("server_id").distinct().collect()]
    want = file_io.stamped_history(stats, read_table(spark, sf0001, "master_files"))
    assert got.count() == want.where(want.server_id.isin(servers)).count() and len(servers) > 1


def test_history_is_the_same_whenever_the_catalog_arrives(spark, sf0001, tmp_path):
    fs, mf = read_table(spark, sf0001, "file_stats"), read_table(spark, sf0001, "master_files")
    want = sorted(map(tuple, file_io.stamped_history(fs, mf).collect()))
    odd, even = (mf.where(f"pmod(hash(file_id, collected_at), 2) = {k}") for k in (1, 0))
    orders = {"before": [(fs.limit(0), mf), (fs, mf.limit(0))], "after": [(fs, mf.limit(0)), (fs, mf)], "between": [(fs, odd), (fs, even)]}
    for name, batches in orders.items():
        path = str(tmp_path / name)
        for batch in batches:
            io_history_jobs.collect_io_history(spark, *batch, path)
        assert sorted(map(tuple, io_history_jobs.read_io_history(spark, path).collect())) == want, name


def test_stream_completes_history_when_the_catalog_arrives(spark, sf0001, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    read_table(spark, sf0001, "file_stats").coalesce(1).write.parquet(str(landing / "file_stats.parquet"))
    read_table(spark, sf0001, "master_files").limit(0).coalesce(1).write.parquet(str(landing / "master_files.parquet"))
    assert stream_jobs.io_stream_collect(spark, str(landing), work).count() == 0
    read_table(spark, sf0001, "master_files").coalesce(1).write.parquet(str(landing / "master_files-late.parquet"))
    assert stream_jobs.io_stream_collect(spark, str(landing), work).count() == file_io.stamped_history(read_table(spark, sf0001, "file_stats"), read_table(spark, sf0001, "master_files")).count()


def test_bounds_pass_over_collections_whose_files_are_not_cataloged(spark):
    times = [START + timedelta(hours=k) for k in range(4)]
    fs, mf = _exports(spark, times, times[1:3])
    other = mf.unionByName(_exports(spark, times, [times[0], times[3]])[1].selectExpr("* except (file_id)", "2 AS file_id"))  # lists another file only
    row = file_io.cataloged_bounds(fs, other, START, times[3]).first()
    assert (row["first_stamp"], row["last_stamp"]) == (times[1], times[2])
