"""Shared helpers for comparing Spark results with DuckDB statements."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from grantscope.schema import ARRIVING_TABLES, ENTITY_TABLES


def norm(value):
    if isinstance(value, float):
        return repr(round(value, 9))
    if isinstance(value, Decimal):
        value = value.normalize()
        return str(value) if value == value.to_integral() else format(value, "f")
    return repr(value)


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def duckdb_over(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ENTITY_TABLES + ARRIVING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
