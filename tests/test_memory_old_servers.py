"""Old servers (major version below 11), worked by hand: buffer counters moved to
the memory families under the tree's names, the extra root that sums multi-page
clerk memory, its five largest clerks above 1 MB and the residual, and top clerks
taken from single pages."""

from __future__ import annotations

from decimal import Decimal

from fleetscope.operators import memory_counters as mc
from tests.rows import table, ts

AT = ts("2024-01-01 10:00:00")
D = Decimal


def _clerk(server, type_, single_kb=None, multi_kb=None, node=0, pages_kb=None):
    return dict(server_id=server, type=type_, memory_node_id=node, single_pages_kb=single_kb,
                multi_pages_kb=multi_kb, pages_kb=pages_kb, virtual_memory_committed_kb=0, awe_allocated_kb=0)


def _counter(obj, name, value, instance=""):
    return dict(object_name=f"SQLServer:{obj}".ljust(128), counter_name=name.ljust(128),
                instance_name=instance.ljust(128), cntr_value=value, cntr_type=65792)


def test_buffer_counters_take_memory_names(spark):
    perf = table(spark, "perf_counters", [
        _counter("Buffer Manager", "Free pages", 100 * 128),  # superseded by the Memory Manager's Free
        _counter("Buffer Manager", "Database pages", 4000 * 128),
        _counter("Buffer Manager", "Stolen pages", 900 * 128),
        _counter("Buffer Manager", "Reserved pages", 10 * 128),
        _counter("Buffer Manager", "Target pages", 8000 * 128),
        _counter("Buffer Manager", "Page life expectancy", 700),
        _counter("Buffer Node", "Foreign pages", 3 * 128, "000"),
        _counter("Memory Manager", "Free Memory (KB)", 50 * 1024),
        _counter("Memory Manager", "Total Server Memory (KB)", 6000 * 1024),
    ], server_id="old", collected_at=AT)
    info = table(spark, "server_info", [dict(product_version="10.50.6000.34", service_name="MSSQLSERVER",
                                             configurations=[])], server_id="old", collected_at=AT)
    harmonized = mc.memory_counter_pipeline(perf, info)["harmonized"]
    got = sorted(tuple(r) for r in harmonized.select("family", "name", "instance_name", "value_mb").collect())
    assert got == [
        ("Memory Manager", "Database Cache Memory", "", D("4000.00")),
        ("Memory Manager", "Free Memory", "", D("50.00")),
        ("Memory Manager", "Page life expectancy", "", D("700.00")),
        ("Memory Manager", "Reserved Server Memory", "", D("10.00")),
        ("Memory Manager", "Stolen Server Memory", "", D("900.00")),
        ("Memory Manager", "Target", "", D("8000.00")),
        ("Memory Manager", "Total Server Memory", "", D("6000.00")),
        ("Memory Node", "Foreign Node Memory", "000", D("3.00")),
    ]
