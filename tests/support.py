"""Test helpers: sessions, data folders, and result comparison with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["telemetry", "telemetry_drops", "signal_groups"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1, odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_query(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_col(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]").astype(str).where(s.notna(), None)
    if pd.api.types.is_bool_dtype(s):
        return s.astype(object)
    if pd.api.types.is_numeric_dtype(s):
        return s.astype("float64")
    return s.astype(object).where(s.notna(), None)


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 6) + 0.0:.6f}")
    return (1, str(v))


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats within tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = got.apply(_norm_col)
    w = want.apply(_norm_col)
    g_rows = sorted((tuple(r) for r in g.itertuples(index=False)), key=lambda r: tuple(_key(x) for x in r))
    w_rows = sorted((tuple(r) for r in w.itertuples(index=False)), key=lambda r: tuple(_key(x) for x in r))
    for i, (a, b) in enumerate(zip(g_rows, w_rows)):
        for col, x, y in zip(got.columns, a, b):
            xn = x is None or (isinstance(x, float) and math.isnan(x))
            yn = y is None or (isinstance(y, float) and math.isnan(y))
            if xn or yn:
                assert xn and yn, f"row {i} col {col}: {x!r} != {y!r}\n{a}\n{b}"
            elif isinstance(x, float) or isinstance(y, float):
                assert np.isclose(float(x), float(y), rtol=rel, atol=abs_tol), f"row {i} col {col}: {x} != {y}\n{a}\n{b}"
            else:
                assert x == y, f"row {i} col {col}: {x!r} != {y!r}\n{a}\n{b}"
