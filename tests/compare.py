"""Compare a Spark DataFrame with DuckDB SQL over the same export tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, ordered_by: str | None = None):
    """Multiset equality of rows (column order as in the DataFrame)."""
    cols = spark_df.columns
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    assert sorted(names) == sorted(cols), f"columns differ: {names} vs {cols}"
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    gs, ws = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(gs, ws):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
    if ordered_by:
        pos = cols.index(ordered_by)
        seq = [r[pos] for r in got]
        assert seq == sorted(seq, reverse=True), f"not sorted by {ordered_by} descending"
