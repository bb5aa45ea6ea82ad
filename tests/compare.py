"""Comparing a Spark result with the same query run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object).where(s.notna(), None)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
    return out


def _plain(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts
    return v


def assert_frames_equal(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None,
                        rtol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g, w = _normal(got), _normal(want)
    order = key or list(g.columns)
    g = g.sort_values(order, na_position="first", key=_sort_key).reset_index(drop=True)
    w = w.sort_values(order, na_position="first", key=_sort_key).reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.to_numpy(), b.to_numpy(), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = np.array([(x is None or x is pd.NaT or (isinstance(x, float) and np.isnan(x)))
                           and (y is None or y is pd.NaT or (isinstance(y, float) and np.isnan(y)))
                           or x == y for x, y in zip(a, b)])
        if not ok.all():
            bad = np.flatnonzero(~ok)[:5]
            raise AssertionError(f"column {c} differs at rows {bad.tolist()}:\n"
                                 f"got  {a.iloc[bad].tolist()}\nwant {b.iloc[bad].tolist()}")


def _sort_key(s: pd.Series) -> pd.Series:
    if s.dtype == object:
        return s.map(lambda v: (v is None, str(v)))
    return s


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, key: list[str] | None = None) -> None:
    assert_frames_equal(df.toPandas(), duck(data_dir, sql), key)
