"""Validation of the booking export and of the appended loads.

Both cleanings run as one keyed aggregation: rows are grouped by key and the
smallest and largest whole row are kept.  If they are equal every row of the
key is the same (exact repeats collapse); otherwise the key holds conflicting
rows and is dropped.  Partial aggregation combines a hot key's rows before the
shuffle, so a key holding a large share of the table costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.sources.schemas import KEY, TARGET

LABEL_VALUES = ("Canceled", "Not_Canceled")


def valid_label(label_col: str = TARGET) -> Column:
    return F.col(label_col).isin(*LABEL_VALUES)


def collapse_repeats(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key whose rows are all identical; keys with differing rows are dropped."""
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    grouped = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(key, *[F.col("_lo." + c).alias(c) for c in others])


def clean_bookings(bookings: DataFrame, key: str = KEY, label_col: str = TARGET) -> DataFrame:
    """Clean bookings: non-null key, an exact label, repeats once, conflicting keys dropped."""
    valid = bookings.where(F.col(key).isNotNull() & valid_label(label_col))
    return collapse_repeats(valid, key).select(*bookings.columns)


def quarantine_groups(bookings: DataFrame, key: str = KEY, label_col: str = TARGET) -> DataFrame:
    """Export rows grouped into identical copies, each group with its validation reason.

    Returns the export columns plus ``reason`` and ``rows`` (how many export rows the group
    stands for).  Each row gets the first reason that applies: ``null_key``, ``bad_label``,
    ``conflicting_key`` (its key has two or more different rows among the rows left),
    ``repeat`` (all copies of a row but one) or ``kept``.  Everything is decided with
    aggregations (identical rows, then rows per key), never a window over a key, so a hot
    key is combined map-side instead of landing in one task.
    """
    cols = bookings.columns
    pre = (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.col(label_col).isNull() | ~valid_label(label_col), F.lit("bad_label"))
    )
    copies = bookings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_pre", pre)
    rejected = copies.where(F.col("_pre").isNotNull()).select(*cols, F.col("_pre").alias("reason"), F.col("_copies").alias("rows"))
    rest = copies.where(F.col("_pre").isNull()).drop("_pre")
    variants = rest.groupBy(key).agg(F.count(F.lit(1)).alias("_variants"))
    decided = rest.join(variants, key).select(
        *cols,
        F.explode(
            F.when(F.col("_variants") > 1, F.array(F.struct(F.lit("conflicting_key").alias("reason"), F.col("_copies").alias("rows"))))
            .otherwise(
                F.array(
                    F.struct(F.lit("kept").alias("reason"), F.lit(1).cast("bigint").alias("rows")),
                    F.struct(F.lit("repeat").alias("reason"), (F.col("_copies") - 1).alias("rows")),
                )
            )
        ).alias("_r"),
    ).select(*cols, "_r.reason", "_r.rows")
    return rejected.unionByName(decided).where(F.col("rows") > 0)


def quarantine_rows(bookings: DataFrame, key: str = KEY, label_col: str = TARGET) -> DataFrame:
    """Every rejected export row with its reason, one output row per rejected input row.

    Rejected means a null key, a label other than the two exact values, or a key with two or
    more different rows; exact repeats of a clean row are not rejected.  Rows are kept as
    they are (no expansion of counted copies): conflicting keys are found by aggregation and
    their rows selected with a semi-join.
    """
    pre = (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.col(label_col).isNull() | ~valid_label(label_col), F.lit("bad_label"))
    )
    tagged = bookings.withColumn("reason", pre)
    rejected = tagged.where(F.col("reason").isNotNull())
    rest = tagged.where(F.col("reason").isNull()).drop("reason")
    variants = rest.groupBy(*bookings.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy(key).agg(
        F.count(F.lit(1)).alias("_variants")
    )
    conflicting = variants.where(F.col("_variants") > 1).select(key)
    return rejected.unionByName(rest.join(conflicting, key, "left_semi").withColumn("reason", F.lit("conflicting_key")))


def current_loads(loads: DataFrame, key: str = KEY, label_col: str = TARGET, version: int | None = None,
                  version_col: str = "batch_id") -> DataFrame:
    """Current rows of the appended loads: per key only its latest load's row.

    Rows need a non-null key and an exact label.  Among a key's rows of its highest
    ``batch_id`` exact repeats count once; a key with different such rows is dropped.
    With ``version`` only loads up to that version are considered.
    """
    df = loads.where(F.col(key).isNotNull() & valid_label(label_col))
    if version is not None:
        df = df.where(F.col(version_col) <= F.lit(version))
    others = [c for c in loads.columns if c not in (key, version_col)]
    body = [F.col(c) for c in others]
    # Ordered first by load number: max picks the latest load's largest row and the
    # negated load number in min picks the latest load's smallest row.
    hi = F.max(F.struct(F.col(version_col).alias("__v"), *body)).alias("_hi")
    lo = F.min(F.struct((-F.col(version_col)).alias("__v"), *body)).alias("_lo")
    grouped = df.groupBy(key).agg(hi, lo)
    same = F.struct(*[F.col("_hi." + c) for c in others]).eqNullSafe(F.struct(*[F.col("_lo." + c) for c in others]))
    out = grouped.where(same).select(
        key, *[F.col("_hi." + c).alias(c) for c in others], F.col("_hi.__v").alias(version_col)
    )
    return out.select(*loads.columns)
