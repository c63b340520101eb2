"""Dependency and maintenance jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from fleetscope.plans import catalog_jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(n for n in catalog_jobs.ORACLE_SQL if hasattr(catalog_jobs, n)))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root
    import os

    data_dir = os.path.join(data_root(), folder)
    df = getattr(catalog_jobs, name)(spark, data_dir)
    assert_same_rows(df, catalog_jobs.ORACLE_SQL[name], data_dir, rel=1e-6)
