"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duck_connection(data_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_normal(x) for x in v)
    if isinstance(v, (datetime.date, datetime.datetime)) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if v is pd.NaT:
        return None
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else (str(x) if x is not None else ""))
                 for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, columns=None, rel: float = 1e-6):
    """Assert two frames hold the same multiset of rows over ``columns``."""
    columns = list(columns or want.columns)
    missing = [c for c in columns if c not in got.columns]
    assert not missing, f"query lacks columns {missing}; has {list(got.columns)}"
    g = sorted(([_normal(v) for v in row] for row in got[columns].itertuples(index=False)), key=_sort_key)
    w = sorted(([_normal(v) for v in row] for row in want[columns].itertuples(index=False)), key=_sort_key)
    assert len(g) == len(w), f"row counts differ: query {len(g)}, reference {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        ok = all(_close(x, y, rel) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n query     {a}\n reference {b}\n columns   {columns}"


def compare_with_sql(df, sql: str, data_dir: str, columns=None, rel: float = 1e-6):
    """Run ``df`` and ``sql`` and assert equal results."""
    want = run_sql(sql, data_dir)
    got = df.toPandas()
    compare_frames(got, want, columns or list(want.columns), rel)
    return got
