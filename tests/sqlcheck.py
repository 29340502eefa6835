"""Compare a Spark result with the same query written in SQL and run on DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("enrollments", "applicants", "outcome_forecasts", "code_labels", "feature_roles")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s)
    return out


def assert_same_rows(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same columns, same number of rows, and equal rows once both are sorted."""
    assert list(spark_df.columns) == list(sql_df.columns), (list(spark_df.columns), list(sql_df.columns))
    assert len(spark_df) == len(sql_df), (len(spark_df), len(sql_df))
    a = _normalise(spark_df)
    b = _normalise(sql_df)
    # Sort by exact columns: non-float ones, and float ones holding only whole
    # numbers (an integer column with nulls arrives as float).
    def exact(c):
        if not pd.api.types.is_float_dtype(a[c]):
            return True
        vals = a[c].dropna().to_numpy()
        return bool(len(vals)) and bool(np.all(np.isfinite(vals)) and np.all(vals == np.round(vals)))

    keys = [c for c in a.columns if exact(c)] or list(a.columns)
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c].to_numpy(), b[c].to_numpy()
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c]):
            x, y = x.astype(float), y.astype(float)
            both_nan = np.isnan(x) & np.isnan(y)
            close = np.isclose(x, y, rtol=rel, atol=abs_) | both_nan
            assert close.all(), (c, x[~close][:5], y[~close][:5])
        else:
            for i, (u, v) in enumerate(zip(x, y)):
                if (u is None or (isinstance(u, float) and math.isnan(u))) and \
                        (v is None or (isinstance(v, float) and math.isnan(v))):
                    continue
                if pd.isna(u) and pd.isna(v):
                    continue
                assert u == v, (c, i, u, v)
