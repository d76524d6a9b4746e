"""Helpers to check a job against a SQL statement of the same result run on DuckDB."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd

TABLES = (
    "behavior_events", "game_records", "order_records", "payments", "word_lines",
    "product_changes", "members", "category_dim", "ip_ranges",
)


def duckdb_result(sql: str, base: str) -> pd.DataFrame:
    """Run ``sql`` on DuckDB with each input table registered as a view of its parquet file."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> list[str]:
    """Compare two results as multisets of rows; floats within tolerance.  Returns the problems found."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        return problems
    cols = list(actual.columns)
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(actual[c]) and getattr(actual[c].dt, "tz", None) is not None:
            actual[c] = actual[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(expected[c]) and getattr(expected[c].dt, "tz", None) is not None:
            expected[c] = expected[c].dt.tz_convert("UTC").dt.tz_localize(None)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    if len(a) != len(e):
        problems.append(f"row count {len(a)} vs {len(e)}")
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        problems.append(f"{c}: {x} vs {y} in {ra} / {re_}")
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{c}: {x} vs {y} in {ra} / {re_}")
            elif _norm(x) != _norm(y):
                problems.append(f"{c}: {x!r} vs {y!r} in {ra} / {re_}")
        if len(problems) > 5:
            break
    return problems
