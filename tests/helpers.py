"""Comparison helpers: rows of a Spark DataFrame against rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def canonical(value):
    """A comparable, hashable form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else repr(float(value))
    if isinstance(value, Decimal):
        return repr(float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dict):
        return tuple(sorted((canonical(k), canonical(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return str(value)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(canonical(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(folder: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(canonical(v) for v in row) for row in rows), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    if actual == expected:
        return
    have, want = set(actual), set(expected)
    missing = [r for r in expected if r not in have]
    extra = [r for r in actual if r not in want]
    raise AssertionError(
        f"{len(actual)} rows, expected {len(expected)}; missing {missing[:3]}, extra {extra[:3]}"
    )


def plan_text(df) -> str:
    """The steps that Spark plans for ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()
