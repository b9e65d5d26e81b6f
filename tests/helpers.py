"""Comparison helpers: Spark results against DuckDB SQL or hand-built expectations."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(base_dir: str):
    """A DuckDB connection with every Parquet table of ``base_dir`` as a view (UTC)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_bag(spark_df, expected_rows, ordered: bool = False):
    got = rows_of(spark_df)
    exp = [tuple(_norm(x) for x in r) for r in expected_rows]
    if not ordered:
        got, exp = sorted(got, key=repr), sorted(exp, key=repr)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (a, b) in enumerate(zip(got, exp)):
        assert a == b, f"row {i}: {a} != {b}"


def assert_matches_sql(spark_df, base_dir: str, sql: str, ordered: bool = False):
    con = duck(base_dir)
    expected = con.execute(sql).fetchall()
    assert_same_bag(spark_df, expected, ordered=ordered)
