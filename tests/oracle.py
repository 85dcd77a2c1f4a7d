"""Comparing a Spark result with DuckDB running reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from conftest import SHOP_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", float(value), value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)):
        return ("n", float(value), value)
    if isinstance(value, (dt.datetime, dt.date)):
        return ("t", value.isoformat())
    if value is None:
        return ("0",)
    return ("s", str(value))


def _sort_key(row):
    return tuple((n[0], str(n[1]) if len(n) > 1 else "") for n in (_norm(v) for v in row))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b
    if isinstance(a, (int, float, Decimal)) and isinstance(b, (int, float, Decimal)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows (same column names; order ignored unless ``ordered``)."""
    con = duck(folder)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = [tuple(r) for r in rel.fetchall()]
    assert list(spark_df.columns) == duck_cols, (spark_df.columns, duck_cols)
    spark_rows = [tuple(r) for r in spark_df.collect()]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if not ordered:
        spark_rows.sort(key=_sort_key)
        duck_rows.sort(key=_sort_key)
    for i, (s, d) in enumerate(zip(spark_rows, duck_rows)):
        for col, x, y in zip(duck_cols, s, d):
            assert _same(x, y), f"row {i} column {col}: spark={x!r} duckdb={y!r}\n{s}\n{d}"
    return len(spark_rows)
