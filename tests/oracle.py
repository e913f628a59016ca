"""Comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from landfall.sources.tables import INPUT_NAMES, input_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{input_path(root, name)}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalise(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_same(df, sql, root, digits=6):
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    con = duck(root)
    expected, names = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    got = normalise(spark_rows(df), digits)
    want = normalise(expected, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"missing {missing}; extra {extra}")
    return sum(got.values())


def bag(df):
    """The rows of a DataFrame as a multiset of tuples."""
    return Counter(tuple(r) for r in df.collect())
