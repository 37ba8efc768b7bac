"""Helpers: run reference SQL in DuckDB and compare result multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["obs_history", "station_catalog", "station_lines", "archives", "job_config"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.strftime("%Y-%m-%d")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return str(v)[:10]
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    cols = list(pdf.columns)
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return cols, out


def _key(row):
    k = []
    for v in row:
        if v is None:
            k.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            k.append((1, f"{round(float(v), 6):.6f}"))
        else:
            k.append((1, str(v)))
    return k


def _close(a, b, rel=1e-7, abs_=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame):
    """Equal column names and equal row multisets (floats within tolerance)."""
    acols, arows = rows_of(actual)
    ecols, erows = rows_of(expected)
    assert acols == ecols, f"columns {acols} != {ecols}"
    assert len(arows) == len(erows), f"{len(arows)} rows != {len(erows)} expected"
    arows.sort(key=_key)
    erows.sort(key=_key)
    for a, e in zip(arows, erows):
        assert all(_close(x, y) for x, y in zip(a, e)), f"row {a} != {e}"
