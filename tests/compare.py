"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from croplake import schemas


def duck(root: str, sql: str, tables=None) -> pd.DataFrame:
    con = duckdb.connect()
    for name in tables or schemas.TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def k(v):
        v = _plain(v)
        if isinstance(v, (list, dict)):
            return str(v)
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
            return str(v.date())
        return str(v)
    return tuple((v is None, k(v)) for v in row)


def _plain(v):
    """Arrays and structs as plain lists and dicts."""
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if hasattr(v, "tolist") and not isinstance(v, (float, int)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


def same_value(a, b, tol: float) -> bool:
    a, b = _plain(a), _plain(b)
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(same_value(x, y, tol) for x, y in zip(a, b)))
    if isinstance(a, dict) or isinstance(b, dict):
        return (isinstance(a, dict) and isinstance(b, dict) and a.keys() == b.keys()
                and all(same_value(a[k], b[k], tol) for k in a))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if not isinstance(a, datetime.datetime) or not isinstance(b, datetime.datetime):
            return str(a)[:10] == str(b)[:10]
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-6, ordered: bool = False,
                col_tol: dict[str, float] | None = None):
    got = spark_df.toPandas()
    tols = [(col_tol or {}).get(c, tol) for c in got.columns]
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    bad = []
    for x, y in zip(g, e):
        cols = [c for c, a, b, t in zip(got.columns, x, y, tols) if not same_value(a, b, t)]
        if cols:
            bad.append({c: (a, b) for c, a, b in zip(got.columns, x, y) if c in cols or c in got.columns[:2]})
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
