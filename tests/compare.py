"""Compare a Spark result with a DuckDB reference query, row by row."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        lst = v.tolist()
        return [_norm(x) for x in lst] if isinstance(lst, list) else _norm(lst)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return _norm(pd.Timestamp(v))
    if hasattr(v, "timestamp") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        return _norm(ts)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, (list, str)) else (1, v) for v in row)


def assert_same(spark_df, duck_con, sql: str, key=None, tol: float = 1e-9):
    got = spark_df.toPandas()
    want = duck_con.execute(sql).fetchdf()
    cols = list(got.columns)
    assert list(want.columns) == cols, f"columns {list(want.columns)} != {cols}"
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        w.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        g.sort(key=_sort_key)
        w.sort(key=_sort_key)
    for a, b in zip(g, w):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"row differs:\n spark {a}\n duck  {b}"
    return len(g)
