"""Compare a Spark result with the same question answered by DuckDB SQL.

The reference SQL files live beside the jobs they check, named after them.
"""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ("users", "links", "visits", "click_messages", "click_events", "logged_clicks", "link_requests", "link_asks",
          "host_addresses", "ip_ranges")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple((k, _norm_value(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim == 1):
        return tuple(_norm_value(x) for x in list(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _is_missing(x):
    if x is None:
        return True
    if isinstance(x, (list, tuple, dict)) or hasattr(x, "asDict") or hasattr(x, "ndim"):
        return False
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if _is_missing(x) else x) for x in rec))
    return sorted(out, key=lambda r: repr(r))


def assert_same(spark_df, sql: str, data_dir: str, columns=None):
    """Assert the Spark DataFrame and the DuckDB SQL return the same multiset of rows."""
    left = spark_df.toPandas()
    right = duckdb_result(sql, data_dir)
    cols = list(columns or spark_df.columns)
    assert list(right.columns) == list(spark_df.columns) or set(cols) <= set(right.columns), \
        f"columns differ: {list(right.columns)} vs {spark_df.columns}"
    a, b = _rows(left, cols), _rows(right, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
