"""Helpers to compare query results as row multisets, across Spark and DuckDB."""

import datetime as dt
import math
from decimal import Decimal

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql, folder, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row {a} != expected {e}"
