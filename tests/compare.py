"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["call_events", "cdr_lines", "accounts", "account_changes", "cells", "churn_labels", "line_contacts", "cell_counters"]


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):  # a struct, which Spark gives as a tuple
        return tuple(_canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def canon_rows(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_key)


def assert_rows_equal(actual, expected, columns=None):
    a, e = canon_rows(actual), canon_rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(_same(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"row {i} differs ({columns}):\n  got      {ra}\n  expected {re_}")


def assert_matches_sql(df, con, sql):
    """``df`` holds the same rows (as a multiset) and column names as ``sql`` in DuckDB."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == names, f"columns differ:\n  got      {df.columns}\n  expected {names}"
    assert_rows_equal(df.collect(), expected, names)


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
