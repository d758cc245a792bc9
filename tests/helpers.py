"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck_connection(data_dir)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v



def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: [repr(x) for x in r])


def assert_same_rows(actual, expected, ordered_by: int | None = None):
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    na, ne = normalise(a), normalise(e)
    for i, (x, y) in enumerate(zip(na, ne)):
        assert x == y, f"first difference at sorted row {i}: {x} != {y}"
    if ordered_by is not None:
        keys = [_norm(r[ordered_by]) for r in a]
        present = [k for k in keys if k is not None]
        assert present == sorted(present), "rows are not in order"
        if None in keys:
            assert all(k is None for k in keys[keys.index(None):]), "NULLs are not last"
