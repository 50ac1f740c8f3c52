"""Exact, reproducible train/test split and exact-size sampling with replacement.

The split puts the first ``ceil(test_size * n)`` rows, ordered by
``md5('<seed>:' || key)`` then key, into the test set.  No global sort or
window is used: a histogram of hash prefixes (a small aggregate) locates the
bucket holding the cut; the histogram is refined inside that bucket until it
is small, and only that bucket's rows are ranked.  The split of a key then is a
comparison with the cut, a narrow projection that does not depend on
partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.sources.schemas import KEY

HEX_PER_LEVEL = 4            # 65,536 buckets per histogram level
MAX_RANKED_ROWS = 200_000    # rows ranked in one task once the cut's bucket is this small


def split_hash(key: str = KEY, seed: int = 42) -> Column:
    """Lower-case hex md5 of ``'<seed>:' || key``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def test_rows_for(n: int, test_size: float) -> int:
    """``ceil(test_size * n)``, multiplying as doubles."""
    return int(math.ceil(float(test_size) * float(n)))


def find_split_cut(df: DataFrame, key: str = KEY, test_size: float = 0.2, seed: int = 42):
    """Return ``(n, n_test, cut)`` where ``cut`` is the (hash, key) of the last test row.

    ``df`` must hold unique keys.  ``cut`` is ``None`` when no row is test.
    """
    keyed = df.select(F.col(key).alias("_k"), split_hash(key, seed).alias("_h")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prefix = ""
        need = None
        n = None
        while True:
            width = len(prefix) + HEX_PER_LEVEL
            scope = keyed if not prefix else keyed.where(F.col("_h").startswith(prefix))
            hist = sorted(
                (r["_p"], r["c"])
                for r in scope.groupBy(F.substring("_h", 1, width).alias("_p")).agg(F.count(F.lit(1)).alias("c")).collect()
            )
            if n is None:
                n = sum(c for _, c in hist)
                need = test_rows_for(n, test_size)
                if need <= 0:
                    return n, 0, None
            before = 0
            bucket, size = None, 0
            for p, c in hist:
                if before + c >= need:
                    bucket, size = p, c
                    break
                before += c
            need -= before
            prefix = bucket
            if size <= MAX_RANKED_ROWS or width >= 32:
                break
        # Rank only the rows of the bucket that holds the cut.
        ranked = (
            keyed.where(F.col("_h").startswith(prefix))
            .withColumn("_rn", F.row_number().over(Window.orderBy("_h", "_k")))
            .where(F.col("_rn") == need)
            .first()
        )
        return n, test_rows_for(n, test_size), (ranked["_h"], ranked["_k"])
    finally:
        keyed.unpersist()


def split_label(cut, key: str = KEY, seed: int = 42) -> Column:
    """'test' for rows at or before the cut in (hash, key) order, else 'train'."""
    if cut is None:
        return F.lit("train")
    h = split_hash(key, seed)
    cut_h, cut_k = cut
    is_test = (h < F.lit(cut_h)) | ((h == F.lit(cut_h)) & (F.col(key) <= F.lit(cut_k)))
    return F.when(is_test, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str = KEY, test_size: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train'/'test'): exactly ``ceil(test_size * n)`` test rows.  Keys must be unique."""
    _, _, cut = find_split_cut(df, key, test_size, seed)
    return df.withColumn(split_col, split_label(cut, key, seed))


def dense_row_numbers(df: DataFrame, key: str = KEY, rows_per_bucket: int = 1_000_000) -> tuple[DataFrame, int]:
    """Number rows 0..n-1 in (bucket, key) order without a global window.

    Rows are hashed into buckets sized by ``rows_per_bucket``; bucket counts (a small
    aggregate) give each bucket's offset, and rows are numbered within their bucket.
    Keys must be unique.  Returns the numbered frame (column ``_pos``) and ``n``.
    """
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
    counts = sorted((r["_b"], r["c"]) for r in bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("c")).collect())
    offsets, run = [], 0
    for b, c in counts:
        offsets.append((b, run))
        run += c
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_b int, _off long")
    numbered = (
        bucketed.join(F.broadcast(offset_df), "_b")  # one row per bucket: bounded by n / rows_per_bucket
        .withColumn("_pos", F.col("_off") + F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1)
        .drop("_b", "_off")
    )
    return numbered, n


def sample_with_replacement(df: DataFrame, n_draws: int, key: str = KEY, seed: int = 0) -> DataFrame:
    """Exactly ``n_draws`` rows drawn uniformly with replacement; column ``draw`` is 0..n_draws-1.

    Draw ``i`` takes row position ``hash(seed, i) mod n`` of a dense numbering of the rows.
    """
    numbered, n = dense_row_numbers(df, key)
    spark = df.sparkSession
    if n == 0:
        return numbered.drop("_pos").withColumn("draw", F.lit(None).cast("int")).limit(0)
    draws = spark.range(n_draws).select(
        F.col("id").cast("int").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(n)).alias("_pos"),
    )
    # The draws side holds n_draws rows, a parameter, so it is broadcast.
    return numbered.join(F.broadcast(draws), "_pos").drop("_pos")
