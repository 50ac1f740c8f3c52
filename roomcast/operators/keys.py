"""Primary-key checks for keyed tables.

Storage formats such as Parquet accept a declared key but do not enforce it,
so keyed writes check it first: null keys and keys held by more than one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by two or more rows, and the null key if any, with ``row_count`` and ``distinct_rows``.

    Identical rows are combined first (partial aggregation on whole rows), then rows are
    counted per key, so a hot key never gathers its raw rows in one task.
    """
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    return per_key.where((F.col("row_count") >= 2) | any_null)


class KeyViolation(ValueError):
    """A keyed table would hold a null or duplicate key."""


def require_primary_key(df: DataFrame, keys: list[str]) -> None:
    """Fail when ``df`` holds a null key or a key twice: one aggregation, stopping at the first offender."""
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    offenders = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | any_null).limit(1).collect()
    )
    if offenders:
        raise KeyViolation(f"primary key {keys} violated, e.g. {offenders[0].asDict()}")
