"""Compare a Spark result with DuckDB running equivalent SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import defaultdict

import duckdb
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(x, y) -> bool:
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _float_key(t: tuple) -> tuple:
    return tuple((x is None, float(x) if _is_num(x) else 0.0) for x in t)


def _groups(pdf: pd.DataFrame) -> dict:
    out = defaultdict(list)
    for r in pdf.itertuples(index=False, name=None):
        row = tuple(_norm(v) for v in r)
        key = tuple("<n>" if _is_num(v) else v for v in row)
        out[key].append(row)
    return out


def assert_same(spark_df, base: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duck(base, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _groups(got), _groups(want)
    for key, rows in g.items():
        other = w.get(key)
        assert other is not None and len(other) == len(rows), ("unmatched", key)
        for a, b in zip(sorted(rows, key=_float_key), sorted(other, key=_float_key)):
            assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
