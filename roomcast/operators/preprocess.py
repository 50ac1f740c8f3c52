"""Preprocessing learned from training rows: category vocabularies, scaler
statistics, one-hot and standardised columns, and assembled feature arrays.

Statistics are small aggregates (one pass for all numeric columns; distinct
values for categories) and are applied as literal expressions, so applying
them is a narrow projection fused into whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_categories(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per input row and categorical column: ``column_name``, ``category``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in cols])
    return df.select(*(keep or []), F.inline(pairs))


def category_vocabulary(train: DataFrame, cols: list[str]) -> DataFrame:
    """Sorted distinct values per categorical column, null last: ``column_name, position, category``.

    Values sort by code point (Spark compares UTF-8 bytes).  Distinct values are few
    compared with rows, so numbering them in a window per column is cheap.
    """
    distinct = unpivot_categories(train, cols).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("category").asc_nulls_last())
    return distinct.select("column_name", (F.row_number().over(w) - 1).cast("int").alias("position"), "category")


def fit_vocabulary(train: DataFrame, cols: list[str]) -> dict[str, list[str | None]]:
    """Vocabulary per column as Python lists (code-point order, ``None`` last if present)."""
    vocab: dict[str, list[str | None]] = {c: [] for c in cols}
    rows = unpivot_categories(train, cols).distinct().collect()
    for r in rows:
        vocab[r["column_name"]].append(r["category"])
    for c in cols:
        vals = vocab[c]
        vocab[c] = sorted(v for v in vals if v is not None) + ([None] if any(v is None for v in vals) else [])
    return vocab


def _numeric(col: str) -> Column:
    x = F.col(col).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def scaler_statistics(train: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: ``n`` non-null values, ``mean`` and population ``std``; one aggregation pass."""
    aggs = []
    for i, c in enumerate(cols):
        x = _numeric(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs)
    stats = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return row.select(F.inline(stats))


@dataclass
class ScalerStats:
    cols: list[str]
    n: dict[str, int] = field(default_factory=dict)
    mean: dict[str, float | None] = field(default_factory=dict)
    std: dict[str, float | None] = field(default_factory=dict)

    def divisor(self, col: str) -> float | None:
        s = self.std.get(col)
        if s is None:
            return None
        return 1.0 if s == 0.0 or math.isnan(s) else s


def fit_scaler(train: DataFrame, cols: list[str]) -> ScalerStats:
    stats = ScalerStats(list(cols))
    for r in scaler_statistics(train, cols).collect():
        stats.n[r["column_name"]] = r["n"]
        stats.mean[r["column_name"]] = r["mean"]
        stats.std[r["column_name"]] = r["std"]
    return stats


def standardised(col: str, stats: ScalerStats) -> Column:
    """``(x - mean) / std`` with training statistics; std 0 divides by 1; null stays null."""
    mean, div = stats.mean.get(col), stats.divisor(col)
    if mean is None or div is None:
        return F.lit(None).cast("double")
    return (_numeric(col) - F.lit(float(mean))) / F.lit(float(div))


def one_hot_array(col: str, vocabulary: list[str | None]) -> Column:
    """0/1 doubles, one slot per vocabulary entry; unseen values (and null without a null entry) give zeros."""
    x = F.col(col).cast("string")
    slots = [(x.isNull() if v is None else F.coalesce(x == F.lit(v), F.lit(False))).cast("double") for v in vocabulary]
    return F.array(*slots) if slots else F.array().cast("array<double>")


def fit_preprocessing(train: DataFrame, cat_cols: list[str], num_cols: list[str]) -> tuple[dict[str, list[str | None]], ScalerStats]:
    """Vocabularies and scaler statistics from one aggregation pass over the training rows.

    Distinct values are gathered per column with ``collect_set`` (partial sets combine
    map-side; their size is the vocabulary's, not the rows'), next to counts, means and
    population deviations of the numeric columns.
    """
    aggs = []
    for i, c in enumerate(cat_cols):
        x = F.col(c).cast("string")
        aggs += [F.collect_set(x).alias(f"v{i}"), F.max(x.isNull().cast("int")).alias(f"z{i}")]
    for i, c in enumerate(num_cols):
        x = _numeric(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    if not aggs:
        return {}, ScalerStats([])
    row = train.agg(*aggs).first()
    vocab = {c: sorted(row[f"v{i}"]) + ([None] if row[f"z{i}"] == 1 else []) for i, c in enumerate(cat_cols)}
    stats = ScalerStats(list(num_cols))
    for i, c in enumerate(num_cols):
        stats.n[c], stats.mean[c], stats.std[c] = row[f"n{i}"], row[f"m{i}"], row[f"s{i}"]
    return vocab, stats


def one_hot_encoded(df: DataFrame, vocab: dict[str, list[str | None]]) -> DataFrame:
    """``df`` with each column of ``vocab`` replaced by its one-hot array, for vocabularies of any size.

    Gives the arrays of ``one_hot_array``.  The vocabulary is joined as a table instead of written into the plan, where
    thousands of long texts would take more memory than the rows.  It is broadcast: a few values hold most rows, and
    every output row is as wide as the vocabulary anyway.
    """
    for c, values in vocab.items():
        slots = df.sparkSession.createDataFrame([(v, i) for i, v in enumerate(values)], "__value string, __slot int")
        df = df.join(F.broadcast(slots), F.col(c).cast("string").eqNullSafe(F.col("__value")), "left")
        zeros = lambda n: F.array_repeat(F.lit(0.0), n)
        slot, size = F.col("__slot"), F.lit(len(values))
        one_hot = F.when(slot.isNull(), zeros(size)).otherwise(F.concat(zeros(slot), F.array(F.lit(1.0)), zeros(size - slot - 1)))
        df = df.withColumn(c, one_hot).drop("__value", "__slot")
    return df


def feature_array(cat_cols: list[str], num_cols: list[str], stats: ScalerStats) -> Column:
    """One-hot blocks (encoded already) in column order, then standardised numeric columns; a null input gives a null element."""
    scaled = F.array(*[standardised(c, stats) for c in num_cols]) if num_cols else F.array().cast("array<double>")
    return F.concat(*cat_cols, scaled)
