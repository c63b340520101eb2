"""Every kind of telemetry reads the same from Parquet, CSV and JSON."""

from __future__ import annotations

import pytest

from fleetscope.sources.schemas import SCHEMAS
from fleetscope.sources.tables import read_snapshot, read_table, write_snapshot
from tests.rows import table, ts


@pytest.mark.parametrize("fmt", ["csv", "json"])
@pytest.mark.parametrize("kind", sorted(SCHEMAS))
def test_kinds_read_the_same(spark, odd_dir, tmp_path, kind, fmt):
    rows = read_table(spark, odd_dir, kind).limit(2000).cache()
    write_snapshot(rows, str(tmp_path / kind), fmt)
    again = read_snapshot(spark, kind, str(tmp_path / kind), fmt)
    assert again.schema.simpleString() == rows.schema.simpleString()
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows.collect()))


def test_nested_values_of_a_csv_file_from_elsewhere(spark, tmp_path):
    (tmp_path / "info.csv").write_text(
        "server_id,collected_at,product_version,service_name,physical_mb,locked_page_allocations_kb,semaphores_used_kb,configurations\n"
        's,2026-10-01T10:00:00.123456Z,15.0,MSSQLSERVER,5,,"[1, null]","[{""name"": ""a, """"b"""""", ""value_in_use"": 7}]"\n'.replace('a, """"b""""', 'a, \\""b\\""'))
    row = read_snapshot(spark, "server_info", str(tmp_path / "info.csv"), "csv").first()
    assert row.semaphores_used_kb == [1, None] and row.configurations[0].asDict() == {"name": 'a, "b"', "value_in_use": 7}
    assert row.collected_at == ts("2026-10-01 10:00:00.123456") and row.locked_page_allocations_kb is None


def test_texts_with_quotes_commas_and_line_breaks(spark, tmp_path):
    texts = ['a,"b"\n c ', "\\", '\\"', "", None, " padded  ", "é\t'x'"]
    rows = table(spark, "requests", [{"session_id": k, "input_buffer": t} for k, t in enumerate(texts)])
    write_snapshot(rows, str(tmp_path / "requests"), "csv")
    got = read_snapshot(spark, "requests", str(tmp_path / "requests"), "csv").orderBy("session_id").collect()
    assert [r.input_buffer for r in got] == texts
