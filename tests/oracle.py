"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


class DuckResult:
    """Rows of a DuckDB query as Python values (None for null, float NaN for NaN)."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duck(base_dir: str, sql: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return DuckResult(cols, cur.fetchall())


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    if isinstance(v, datetime.datetime):
        ts = v if v.tzinfo else v.replace(tzinfo=datetime.timezone.utc)
        return round(ts.timestamp() * 1_000_000)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6), ""))
        elif v is None:
            out.append((0, 0, ""))
        else:
            out.append((2, 0, str(v)))
    return out


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _tuples(rows, names, cols):
    idx = [names.index(c) for c in cols]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same(spark_df, expected, tol: float = 1e-6, cols: list[str] | None = None):
    cols = cols or list(spark_df.columns)
    got = _tuples([tuple(r) for r in spark_df.collect()], list(spark_df.columns), cols)
    if isinstance(expected, DuckResult):
        exp = _tuples(expected.rows, expected.columns, cols)
    else:
        exp = rows_of(expected, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (a, b) in enumerate(zip(got, exp)):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
