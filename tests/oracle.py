"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables (test helper)."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return float(f"{float(v):.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(df, con, sql: str, ordered_by: list[int] | None = None) -> str | None:
    """None when equal as bags (and in order on ``ordered_by`` positions), else a message."""
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if [c for c in df.columns] != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    if len(got) != len(expected):
        return f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    if ordered_by:
        g = [tuple(r[i] for i in ordered_by) for r in got]
        e = [tuple(r[i] for i in ordered_by) for r in expected]
        if g != e:
            return "order differs"
    gs, es = sorted(got, key=_key), sorted(expected, key=_key)
    for a, b in zip(gs, es):
        if a != b:
            return f"rows differ, first: spark {a} vs sql {b}"
    return None
