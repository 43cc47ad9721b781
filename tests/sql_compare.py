"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(source_dir: str, sql: str) -> pd.DataFrame:
    return duck(source_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, source_dir: str, sql: str, key: list[str] | None = None, rel: float = 1e-9):
    """Same columns, same row count and the same rows (doubles to a relative tolerance)."""
    expected = run_sql(source_dir, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns) or set(got.columns) == set(expected.columns), (
        f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    )
    columns = list(got.columns)
    a = rows_of(got, columns)
    b = rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    order = key or columns

    def sort_key(row):
        idx = [columns.index(k) for k in order]
        return tuple((row[i] is None, str(row[i]) if not isinstance(row[i], (int, float)) else row[i]) for i in idx)

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for x, y in zip(a, b):
        assert all(_close(u, v, rel) for u, v in zip(x, y)), f"row differs:\n spark {x}\n sql   {y}"
