"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, float_digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), float_digits)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df, columns=None, json_cols=()):
    columns = columns or df.columns
    out = []
    for r in df.select(*columns).collect():
        row = []
        for c in columns:
            v = r[c]
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            row.append(v)
        out.append(row)
    return out


def duck_rows(con, sql, columns, json_cols=()):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q").fetchall()
    out = []
    for r in res:
        row = []
        for c, v in zip(columns, r):
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            row.append(v)
        out.append(row)
    return out


def as_multiset(rows, float_digits=6):
    normed = [tuple(_norm(v, float_digits) for v in r) for r in rows]
    return sorted(normed, key=lambda t: repr(t))


def assert_same(spark_df, con, sql, json_cols=(), float_digits=6):
    columns = spark_df.columns
    got = as_multiset(spark_rows(spark_df, columns, json_cols), float_digits)
    want = as_multiset(duck_rows(con, sql, columns, json_cols), float_digits)
    if got != want:
        gs, ws = set(got), set(want)
        missing = [w for w in want if w not in gs][:5]
        extra = [g for g in got if g not in ws][:5]
        raise AssertionError(f"rows differ: spark {len(got)} vs duckdb {len(want)}\n"
                             f"missing from spark: {missing}\nextra in spark: {extra}")
