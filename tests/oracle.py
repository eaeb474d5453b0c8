"""Compare a Spark job with a reference SQL query run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("observations", "series_catalog", "entities", "forecast_archive", "event_calendar", "model_pairs")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_scalar(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.datetime64):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
            return v.strftime("%Y-%m-%d") + "T"
        return v.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
            return v.strftime("%Y-%m-%d") + "T"
        return v.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d") + "T"
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, dict):
        return tuple(_norm_scalar(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_scalar(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_scalar(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: pd.Series([_norm_scalar(v) for v in df[c].tolist()], dtype=object) for c in df.columns})
    return out


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def assert_same(spark_df, sql: str, root: str, keys, rtol: float = 1e-7, atol: float = 1e-7) -> int:
    """Assert the job's rows equal the query's rows (columns by name, rows by key)."""
    got = normalize(spark_df.toPandas())
    con = duck(root)
    want = normalize(con.execute(sql).fetchdf())
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    want = want[cols]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    keys = list(keys)
    for frame in (got, want):
        # A whole-number column with nulls arrives as floats.
        frame["_k"] = [repr(tuple(int(v) if isinstance(v, float) and v.is_integer() else v for v in t)) for t in zip(*[frame[k] for k in keys])]
    assert got["_k"].is_unique, "job keys not unique"
    got = got.sort_values("_k").reset_index(drop=True)
    want = want.sort_values("_k").reset_index(drop=True)
    assert (got["_k"] == want["_k"]).all(), "key sets differ: " + str(
        sorted(set(got["_k"]) ^ set(want["_k"]))[:5]
    )
    for c in cols:
        bad = [i for i, (a, b) in enumerate(zip(got[c], want[c])) if not _close(a, b, rtol, atol)]
        assert not bad, f"column {c}: {len(bad)} rows differ, e.g. key={got['_k'][bad[0]]} got={got[c][bad[0]]!r} want={want[c][bad[0]]!r}"
    return len(got)
