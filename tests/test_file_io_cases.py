"""Hand-worked file I/O cases: interval resolution, deltas, new and reset files."""

from __future__ import annotations

from decimal import Decimal

from fleetscope.operators import file_io
from fleetscope.operators.snapshots import interval_summary, resolve_interval
from tests.rows import table, ts

START, END = "2024-01-01 09:50:30", "2024-01-01 11:10:10"


def _counters(r, rs, w, ws, br, bw):
    return dict(num_of_reads=r, io_stall_read_ms=rs, num_of_writes=w, io_stall_write_ms=ws,
                num_of_bytes_read=br, num_of_bytes_written=bw)


def _case(spark):
    at10, at1030, at11 = ts("2024-01-01 10:00:05"), ts("2024-01-01 10:30:02"), ts("2024-01-01 11:00:07")
    files = [
        (at10, 1, 1, "h-steady", _counters(100, 1000, 50, 500, 819200, 409600)),
        (at11, 1, 1, "h-steady", _counters(130, 1200, 57, 600, 1064960, 466944)),
        (at11, 1, 2, "h-new", _counters(0, 0, 4, 10, 0, 2048)),
        (at10, 1, 3, "h-reset", _counters(100, 900, 0, 0, 1000, 0)),
        (at11, 1, 3, "h-reset", _counters(10, 50, 0, 0, 100, 0)),
        (at10, 1, 4, "h-dropped", _counters(5, 5, 5, 5, 5, 5)),
        (at1030, 1, 1, "h-steady", _counters(110, 1100, 52, 520, 901120, 425984)),
    ]
    fs_rows = [dict(collected_at=t, database_id=d, file_id=f, file_handle=h, **c) for t, d, f, h, c in files]
    # A redelivered copy and a second collection seconds later in the same minute.
    fs_rows.append(dict(fs_rows[0]))
    fs_rows.append(dict(fs_rows[1], collected_at=ts("2024-01-01 11:00:40"), num_of_reads=131))
    fs = table(spark, "file_stats", fs_rows, server_id="srv1")
    mf_rows = [dict(collected_at=r["collected_at"], database_id=r["database_id"], file_id=r["file_id"],
                    database_name="db1", physical_name=f"D:\\data\\f{r['file_id']}.mdf", type_desc="ROWS",
                    size_pages=1280) for r in fs_rows]
    mf = table(spark, "master_files", mf_rows, server_id="srv1").dropDuplicates()
    return fs, mf


def test_interval_report(spark):
    fs, mf = _case(spark)
    hist = file_io.stamped_history(fs, mf)
    report = {r.file_id: r for r in file_io.io_latency_report(file_io.interval_activity(hist, START, END)).collect()}
    assert set(report) == {1, 2, 3}
    steady, new, reset = report[1], report[2], report[3]
    assert (steady.num_of_reads, steady.num_of_writes, steady.read_latency_ms, steady.write_latency_ms,
            steady.bytes_per_read, steady.bytes_per_write) == (30, 7, 6, 14, 8192, 8192)
    assert (new.num_of_reads, new.num_of_writes, new.read_latency_ms, new.write_latency_ms,
            new.bytes_per_read, new.bytes_per_write) == (0, 4, 0, 2, 0, 512)
    assert (reset.num_of_reads, reset.num_of_writes, reset.read_latency_ms, reset.write_latency_ms,
            reset.bytes_per_read, reset.bytes_per_write) == (-90, 0, 9, 0, 10, 0)
    assert steady.drive == "D:"


def test_lifetime_latency_and_size(spark):
    fs, mf = _case(spark)
    rows = file_io.io_file_metrics(fs, mf).where("file_id = 1 AND collected_at = '2024-01-01 10:00:05'").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.avg_read_latency_ms, r.avg_write_latency_ms, r.avg_io_latency_ms) == (
        Decimal("9.9"), Decimal("9.8"), Decimal("9.9"))
    assert r.file_size_mb == Decimal("10.00")


def test_interval_summary_text(spark):
    fs, _ = _case(spark)
    stamps = fs.selectExpr("server_id", "date_trunc('minute', collected_at) AS stamp")
    rows = {r.kind: r for r in interval_summary(resolve_interval(stamps, START, END), START, END).collect()}
    assert rows["Requested interval"].span_text == "2 / 80 / 4780"
    assert rows["Found time interval"].span_text == "1 / 60 / 3600"


def test_gap_request_resolves_reversed(spark):
    fs, _ = _case(spark)
    stamps = fs.selectExpr("server_id", "date_trunc('minute', collected_at) AS stamp")
    b = resolve_interval(stamps, "2024-01-01 10:10:00", "2024-01-01 10:20:00").collect()[0]
    assert b.first_stamp == ts("2024-01-01 10:30:00") and b.last_stamp == ts("2024-01-01 10:00:00")
    assert b.is_reversed is True


def test_first_collection_of_a_minute_wins(spark):
    fs, _ = _case(spark)
    kept = file_io.stamp_collections(fs).where("file_id = 1 AND stamp = '2024-01-01 11:00:00'").collect()
    assert len(kept) == 1 and kept[0].num_of_reads == 130


def test_reset_aware_deltas(spark):
    fs, mf = _case(spark)
    first, last = file_io.interval_snapshots(file_io.stamped_history(fs, mf), START, END)
    rows = {r.file_id: r for r in file_io.io_reset_aware_deltas(first, last).collect()}
    assert rows[1].num_of_reads == 30 and rows[1].restarted is False
    assert rows[3].num_of_reads == 10 and rows[3].restarted is True
    assert all(getattr(r, c) is None or getattr(r, c) >= 0 for r in rows.values() for c in file_io.DELTA_COUNTERS)


def test_weekly_baseline_by_hour_of_week(spark):
    # Two Mondays at 10:00 and one Sunday at 23:00; a reset and a handle change break
    # the pairs they end; an hour with no writes adds no write point.
    def row(t, h, r, rs, w, ws):
        return dict(collected_at=ts(t), database_id=1, file_id=1, file_handle=h, **_counters(r, rs, w, ws, 0, 0))

    rows = [
        row("2024-01-01 09:59:00", "a", 100, 1000, 10, 100),
        row("2024-01-01 10:20:00", "a", 110, 1100, 10, 100),   # Monday 10h: 10 reads, 100 ms; no writes
        row("2024-01-01 10:40:00", "a", 130, 1500, 12, 130),   # Monday 10h: 20 reads, 400 ms; 2 writes, 30 ms
        row("2024-01-07 23:10:00", "a", 131, 1530, 12, 130),   # Sunday 23h: 1 read, 30 ms
        row("2024-01-08 09:00:00", "a", 5, 5, 0, 0),           # counter fell: no point
        row("2024-01-08 10:15:00", "a", 15, 205, 1, 9),        # Monday 10h again: 10 reads, 200 ms; 1 write, 9 ms
        row("2024-01-08 10:30:00", "b", 30, 300, 2, 10),       # new handle: no point
    ]
    fs = table(spark, "file_stats", rows, server_id="srv1")
    got = {(r.measure, r.hour_of_week): r for r in file_io.io_latency_weekly_baseline(fs).collect()}
    assert set(got) == {("read", 10), ("write", 10), ("read", 167)}
    monday_reads = got[("read", 10)]
    # hourly points: week 1 (30 reads, 500 ms) = 16.67 ms, week 2 (10 reads, 200 ms) = 20 ms
    assert (monday_reads.hours, monday_reads.transfers, monday_reads.stall_ms) == (2, 40, 700)
    assert monday_reads.avg_latency_ms == 700 / 40
    assert abs(monday_reads.median_latency_ms - (500 / 30 + 20) / 2) < 1e-9
    monday_writes = got[("write", 10)]
    assert (monday_writes.hours, monday_writes.transfers, monday_writes.stall_ms) == (2, 3, 39)
    assert (got[("read", 167)].hours, got[("read", 167)].avg_latency_ms) == (1, 30.0)
