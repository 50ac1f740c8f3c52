"""Compare a Spark result with a DuckDB result as unordered multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}\n missing from spark: {missing}\n extra in spark: {extra}"
        )


def assert_same_columns(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    want = [c[0] for c in con.sql(sql).description]
    assert df.columns == want, (df.columns, want)
