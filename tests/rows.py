"""Build small export tables with their fixed schemas for hand-worked cases, and count the
shuffles of a plan."""

from __future__ import annotations

import datetime as dt

from fleetscope.sources.schemas import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark, kind: str, rows: list[dict], **defaults):
    """A DataFrame of ``kind`` from partial row dicts; missing columns are NULL
    unless given in ``defaults``."""
    schema = SCHEMAS[kind]
    full = []
    for r in rows:
        merged = {**defaults, **r}
        full.append(tuple(merged.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def shuffles(df) -> int:
    """How often ``df`` deals out rows anew, by its plan before it runs."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
