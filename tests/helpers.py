"""Comparison helpers: run a SQL statement in DuckDB over table views and compare frames."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trades", "agg_responses", "landing_lines", "bar_store", "watchlist"]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if col.dtype == object:
            df[c] = col.map(lambda v: str(list(map(str, v))) if hasattr(v, "__len__") and not isinstance(v, str)
                            else (None if v is None or v is pd.NA else str(v)))
        elif str(col.dtype).startswith("datetime64"):
            s = pd.to_datetime(col)
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s
            df[c] = df[c].astype("datetime64[us]").astype(str)
    return df


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats compared with a tolerance, NULL equal to NULL."""
    a, e = _normalise(actual), _normalise(expected)
    assert list(a.columns) == list(e.columns)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    a = a.sort_values(list(a.columns), na_position="first").reset_index(drop=True)
    e = e.sort_values(list(e.columns), na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind in "fiub" and y.dtype.kind in "fiub" and (x.dtype.kind == "f" or y.dtype.kind == "f"):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            same = (np.isnan(xv) & np.isnan(yv)) | np.isclose(xv, yv, rtol=rtol, atol=atol)
        else:
            same = (x.isna() & y.isna()) | (x.astype(str) == y.astype(str))
        assert bool(np.all(same)), f"column {c}: {int((~same).sum())} rows differ"
