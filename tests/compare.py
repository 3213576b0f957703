"""Comparison of Spark results with DuckDB results as multisets, floats within a tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("daily", "stations", "inventory", "countries", "states")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (_norm(v) for v in row))


def same_value(a, b, rel=1e-9, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.datetime):
        a = a.date()
    if isinstance(b, datetime.datetime):
        b = b.date()
    return a == b


def assert_same_rows(spark_rows, sql_rows, context=""):
    assert len(spark_rows) == len(sql_rows), f"{context}: {len(spark_rows)} rows from Spark, {len(sql_rows)} from SQL"
    left = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(r) for r in sql_rows), key=_sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b), f"{context}: width differs {a} vs {b}"
        assert all(same_value(x, y) for x, y in zip(a, b)), f"{context}: {a} != {b}"
