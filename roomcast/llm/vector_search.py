"""Nearest neighbours by randomly rotated one-bit codes.

Each vector is normalised, rotated and kept as one sign bit per dimension, with
one correction scalar: how well the signs point along the vector.  Packed bits and
scalar give an unbiased estimate of any inner product and a bound on its error.
Only vectors whose upper bound reaches the best exact scores are reranked.
Queries meet all rows in blocks of bounded size on both sides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.llm.common import read_input, staged

BLOCK_ROWS = 8192       # indexed vectors per block
BLOCK_QUERIES = 4096    # queries per block
ERROR_SCALE = 3.0       # standard errors in a bound; the estimate's error is close to normal


def rotation(dimension: int) -> np.ndarray:
    """The same random orthogonal matrix wherever it is needed."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated unit vectors, and the inner product of each with its own code."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])


def estimate(codes: np.ndarray, aligned: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (queries x codes) and the error bound of each code's estimates."""
    dimension = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    turned = (unit @ rotation(dimension)).astype(np.float32)
    error = ERROR_SCALE * np.sqrt(np.maximum(1 - aligned ** 2, 0)) / aligned / math.sqrt(max(dimension - 1, 1))
    return turned @ signs.T / math.sqrt(dimension) / aligned.astype(np.float32), error


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact cosines in double precision; equal vectors get equal values wherever they stand."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def _encode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for dimension, rows in batch.groupby("dimension"):
            codes, aligned = encode(np.stack(rows["vector"].to_numpy()).astype(np.float64))
            yield rows.assign(code=[c.tobytes() for c in codes], aligned=aligned)


def _search_block(k: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
            codes = np.stack([np.frombuffer(c, dtype=np.uint8) for c in rows["code"]])
            asked = np.stack(queries["asked"].to_numpy()).astype(np.float64)
            for start in range(0, len(asked), 256):
                guess, error = estimate(codes, rows["aligned"].to_numpy(), asked[start:start + 256])
                for query, query_id, near in zip(asked[start:], queries["asker"].to_numpy()[start:], guess):
                    near[ids == query_id] = -np.inf
                    others = int((near > -np.inf).sum())
                    if not others:
                        continue
                    first = np.argpartition(-near, min(k, others) - 1)[:min(k, others)]
                    worst = cosines(vectors[first], query).min()
                    rerank = np.flatnonzero(near + error >= worst - 1e-6)
                    rerank = np.union1d(rerank, first)
                    score = cosines(vectors[rerank], query)
                    best = np.lexsort((ids[rerank], -score))[:k]
                    found += zip([query_id] * len(best), ids[rerank][best], score[best], [len(rerank)] * len(best))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score", "reranked"])
    return search


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest cosine for every row that satisfies the SQL condition ``is_query``.

    Returns ``query_id, rank, vec_id, score, reranked``, nearest first and ties to the smaller id; ``reranked``
    is the number of vectors of the block that were compared exactly.  A query is not its own neighbour.  Rows
    with a null id take no part, nor do vectors that are null, empty, zero or hold a null or non-finite value.
    Only vectors of equal length are compared.  Fewer than ``k`` candidates give fewer rows.
    """
    usable = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.expr(is_query).alias("asks"))
    usable = usable.where(F.expr(
        "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x != 0)"))
    usable = usable.withColumn("dimension", F.size("vector"))
    index = staged(usable.mapInPandas(
        _encode_batches, "id long, vector array<double>, asks boolean, dimension int, code binary, aligned double"), "vector-search")
    n, asked = index.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, math.ceil(n / BLOCK_ROWS)), max(1, math.ceil(asked / BLOCK_QUERIES))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    rows = index.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    queries = index.where("asks").select(
        F.col("id").alias("asker"), F.col("vector").alias("asked"), F.col("dimension").alias("dimension"),
        block(query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
    keys = ["dimension", "row_block", "query_block"]
    found = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        _search_block(k), "query_id long, vec_id long, score double, reranked long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score", "reranked")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which five embeddings are nearest to each one whose id is divisible by 50?"""
    return nearest_neighbours(read_input(spark, data_dir, "embeddings"), "vec_id % 50 = 0")
