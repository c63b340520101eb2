"""Memory jobs agree with their reference SQL on the sf0.01 exports."""

from __future__ import annotations

import pytest

from fleetscope.plans import memory_jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(n for n in memory_jobs.ORACLE_SQL if hasattr(memory_jobs, n)))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(memory_jobs, name)(spark, sf001)
    assert_same_rows(df, memory_jobs.ORACLE_SQL[name], sf001, rel=1e-6)
