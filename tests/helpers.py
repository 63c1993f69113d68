"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ratings", "rating_feed", "catalog_lines")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _plain(df: pd.DataFrame) -> pd.DataFrame:
    """Timestamps as epoch microseconds and dates as ISO text, so both engines' frames compare."""
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if c in ("day", "month"):
                df[c] = s.dt.strftime("%Y-%m-%d")
            else:
                df[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]").astype("int64")
        elif s.dtype == object:
            vals = s.dropna()
            if len(vals) and hasattr(vals.iloc[0], "isoformat") and not isinstance(vals.iloc[0], str):
                df[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v)[:10])
    return df


def frame_difference(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """``None`` when the frames hold the same multiset of rows (floats within
    ``tol``, NULL equal to NULL); otherwise a short description."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    a, b = _plain(got), _plain(want)
    order = []
    for c in list(a.columns):
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c]):
            a[c], b[c] = a[c].astype(float), b[c].astype(float)
            a["_o_" + c], b["_o_" + c] = a[c].round(5), b[c].round(5)
            order.append("_o_" + c)
        else:
            a[c], b[c] = a[c].astype(str), b[c].astype(str)
            order.append(c)
    a = a.sort_values(order, na_position="last").reset_index(drop=True)
    b = b.sort_values(order, na_position="last").reset_index(drop=True)
    problems = []
    for c in got.columns:
        if pd.api.types.is_float_dtype(a[c]):
            ok = np.isclose(a[c].to_numpy(), b[c].to_numpy(), rtol=tol, atol=tol, equal_nan=True)
        else:
            ok = (a[c] == b[c]).to_numpy()
        if not ok.all():
            problems.append(f"{c}: {int((~ok).sum())} rows differ, e.g. {a[c][~ok].iloc[0]!r} vs {b[c][~ok].iloc[0]!r}")
    return "; ".join(problems) or None
