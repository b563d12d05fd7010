"""Row-multiset comparison of a Spark result with a reference result.

Rows are compared as a multiset: both sides are sorted on every column, with
floating-point columns rounded for the sort and compared with a relative
tolerance, so results that differ only by summation order still match.
"""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

REL_TOL = 1e-9
TABLES = ["event_landing", "csv_feed_lines", "json_feed_lines"]


def _text(v) -> str | None:
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp,)) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return repr(float(v))
    if isinstance(v, decimal.Decimal):
        return repr(float(v))
    if isinstance(v, (list, tuple)):
        return "[" + ",".join("" if x is None else str(_text(x)) for x in v) + "]"
    if hasattr(v, "tolist"):
        return _text(v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return repr(float(v))
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return str(v)


def _prepare(df: pd.DataFrame, float_cols: set[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        if c in float_cols:
            out[c] = pd.to_numeric(df[c].map(lambda v: None if v is None else float(v)), errors="coerce")
        else:
            out[c] = df[c].map(_text).astype(object)
    return out


def _sorted(df: pd.DataFrame, float_cols: set[str]) -> pd.DataFrame:
    keys = {}
    for i, c in enumerate(df.columns):
        if c in float_cols:
            keys[f"__k{i}"] = df[c].map(lambda v: "~" if pd.isna(v) else f"{v:.6e}")
        else:
            keys[f"__k{i}"] = df[c].map(lambda v: "~" if v is None else v)
    k = pd.DataFrame(keys, index=df.index)
    order = k.sort_values(list(k.columns)).index
    return df.loc[order].reset_index(drop=True)


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, float_cols=()) -> list[str]:
    """Differences between two results as readable messages; empty when equal."""
    float_cols = set(float_cols)
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} != {list(expected.columns)}"]
    if len(actual) != len(expected):
        return [f"row counts differ: {len(actual)} != {len(expected)}"]
    a = _sorted(_prepare(actual, float_cols), float_cols)
    e = _sorted(_prepare(expected, float_cols), float_cols)
    problems = []
    for c in a.columns:
        x, y = a[c], e[c]
        if c in float_cols:
            close = (x - y).abs() <= REL_TOL * (1 + y.abs())
            same = close | (x.isna() & y.isna())
        else:
            same = (x == y) | (x.isna() & y.isna())
        if not same.all():
            bad = ~same
            problems.append(f"{c}: {int(bad.sum())} rows differ, e.g. {x[bad].head(3).tolist()} vs {y[bad].head(3).tolist()}")
    return problems


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project's tables under ``root`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
