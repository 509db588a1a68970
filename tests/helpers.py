"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def _parse(v):
    if v is None:
        return None
    return _norm(json.loads(v))


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_parse(r[c]) if c in json_cols else _norm(r[c]) for c in cols))
    return cols, out


def duck_rows(con, sql, json_cols=()):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        out.append(tuple(_parse(v) if c in json_cols else _norm(v) for c, v in zip(cols, r)))
    return cols, out


def assert_same(df, sql, data_dir, json_cols=(), ordered=False):
    """The Spark result and the SQL result hold the same rows (as multisets)."""
    s_cols, s_rows = spark_rows(df, json_cols)
    d_cols, d_rows = duck_rows(duck(data_dir), sql, json_cols)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    if ordered:
        assert s_rows == d_rows
        return
    cs, cd = Counter(s_rows), Counter(d_rows)
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    assert cs == cd, f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; sql only {only_d}"
