"""Hard negatives by exact whole-number scores from a residue number system.

Components become whole numbers.  A matrix of inner products is then computed modulo a few primes,
each small enough that float32 multiplication never rounds, and the signed products are put together again by
the Chinese remainder theorem.  Scores are therefore exact, equal on every machine, and ties are real ties.

A negative is hard if its score lies in a window below the score of one of the anchor's positives.
Anchors meet all rows in blocks of bounded size on both sides.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.llm.common import staged

BLOCK = 1 << 20          # components of the rows, or of the anchors, in a block
TILE = 1 << 21           # scores held at once
EXACT = 1 << 24          # float32 holds every whole number up to here


def prime_moduli(dimension: int, bound: int) -> list[int]:
    """The largest primes with exact float32 products of ``dimension`` terms, enough to tell -bound to bound apart."""
    candidate = 2 * math.isqrt(EXACT // max(dimension, 1)) + 1     # balanced residues reach half of the prime
    primes, product = [], 1
    while product <= 2 * bound:
        candidate = min(candidate, ((1 << 62) - 1) // product)
        while candidate > 2 and any(candidate % d == 0 for d in range(2, math.isqrt(candidate) + 1)):
            candidate -= 1
        if candidate < 3:
            raise ValueError(f"inner products up to {bound} over {dimension} components need more than 62 bits")
        primes.append(candidate)
        product *= candidate
        candidate -= 1
    return primes


def residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between minus and plus half of the prime, as float32."""
    r = matrix % prime
    return np.where(r > prime // 2, r - prime, r).astype(np.float32)


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of the rows behind two lists of residue matrices, one matrix per prime."""
    value, product = None, 1
    for a, b, prime in zip(left, right, primes):
        rest = (a @ b.T).astype(np.int64) % prime
        if value is None:
            value = rest
        else:       # the next digit in the mixed radix system of the primes
            value += product * ((rest - value) % prime * pow(product, -1, prime) % prime)
        product *= prime
    value[value > product // 2] -= product
    return value


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores in order, ties to the smaller id."""
    if len(scores) > 4 * k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _in_tiles(primes: list[int], choose):
    """Score a block of anchors against a block of rows and let ``choose`` pick rows for each anchor."""

    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            matrix, asked = (np.stack(side.to_numpy()).astype(np.int64) for side in (rows["vector"], anchors["asked"]))
            right = [residues(matrix, p) for p in primes]
            step = max(1, TILE // len(ids))
            for at in range(0, len(asked), step):
                scores = exact_products([residues(asked[at:at + step], p) for p in primes], right, primes)
                for anchor, row in zip(anchors.iloc[at:at + step].itertuples(), scores):
                    found += choose(anchor, row, ids, labels)
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "row_id", "score"])
    return run


def _positives(k: int):
    def choose(anchor, scores, ids, labels):
        same = np.flatnonzero((labels == anchor.anchor_label) & (ids != anchor.anchor_id))
        return [(anchor.anchor_id, ids[i], scores[i], ids[i], scores[i]) for i in same[_first(scores[same], ids[same], k)]]
    return choose


def _negatives(k: int, low: int, high: int):
    def choose(anchor, scores, ids, labels):
        other = np.flatnonzero(labels != anchor.anchor_label)
        scores, ids = scores[other], ids[other]
        found = []
        for positive in anchor.positives:
            least, most = low * positive["score"], high * positive["score"]
            window = np.flatnonzero((100 * scores >= least) & (100 * scores <= most))
            found += [(anchor.anchor_id, positive["id"], positive["score"], ids[i], scores[i])
                      for i in window[_first(scores[window], ids[window], k)]]
        return found
    return choose


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a score window.

    Anchors are the rows that satisfy the SQL condition ``is_anchor``.  Each component x counts as ``floor(scale * x)`` and a
    score is the inner product.  A negative's score is ``window[0]`` to ``window[1]`` per cent of the positive's.
    Higher scores come first, ties go to the smaller id.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; fewer rows than asked for give fewer results, none gives none.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part; nor do empty vectors.  Only
    vectors of equal length are compared.  Ids should differ; rows that share one are different candidates, but no
    row is a positive of an anchor with its id.  Scores that need more than 62 bits are an error.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"),
        F.expr(is_anchor).alias("asks")).where(
            "id IS NOT NULL AND label IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    # Stored row numbers deal the rows out evenly, also where many share an id.
    whole = staged(usable.select("id", "label", "asks", F.monotonically_increasing_id().alias("number"),
                                 F.size("v").alias("dimension"), F.transform("v", lambda x: F.floor(x * float(scale))).alias("vector")), "hard-negatives")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, asked, longest, dimension = whole.agg(F.count("*"), F.count_if("asks"), F.max(squares), F.max("dimension")).first()
    primes = prime_moduli(dimension or 1, math.ceil(longest or 0) + 1)    # no product exceeds the longest vector's square

    per_block = max(1, BLOCK // (dimension or 1))
    row_blocks = max(math.ceil(n / per_block), vectors.sparkSession.sparkContext.defaultParallelism)
    anchor_blocks = max(1, math.ceil(asked / per_block))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = lambda blocks: F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int")
    keys = ["dimension", "row_block", "anchor_block"]
    rows = whole.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    anchors = whole.where("asks").select(
        F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("asked"),
        F.col("dimension").alias("dimension"),
        block(anchor_blocks).alias("anchor_block"))

    def chosen(anchors: DataFrame, choose) -> DataFrame:
        """What ``choose`` takes from each block of rows."""
        dealt = anchors.withColumn("row_block", every(row_blocks))
        return rows.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(
            _in_tiles(primes, choose), "anchor_id long, positive_id long, positive_score long, row_id long, score long")

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")
    best = chosen(anchors, _positives(positives)).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= positives)
    best = staged(best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("row_id").alias("id"), "score")).alias("positives")),
                  "hard-negatives")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    met = chosen(anchors.join(best, "anchor_id"), _negatives(negatives, *window))
    return met.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
