"""Helpers that several text operators share: reading inputs, cutting lineage and hashing words."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.session import new_run_dir

WORD = re.compile(r"\w+")
BROADCAST_ROWS = 1_000_000
FACTOR = 0x9E3779B97F4A7C15     # odd, so it has an inverse modulo 2**64


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table stored as ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage like ``checkpoint()``, but columnar and compressed, so a
    lost executor costs no recomputation and later steps read only the columns they use.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a stored table of at most ``rows`` narrow rows; Spark shuffles a larger one."""
    return F.broadcast(stored) if stored.count() <= rows else stored


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fold that no other column influences."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs ``values[start:end]``, equal for equal runs wherever they stand.

    A polynomial over the values: the difference of two running sums, shifted back to the run's start.
    """
    powers = lambda factor: np.cumprod(np.r_[np.uint64(1), np.full(len(values), factor, dtype=np.uint64)])
    total = np.r_[np.uint64(0), np.cumsum(values * powers(FACTOR)[:-1], dtype=np.uint64)]
    return mix((total[end] - total[start]) * powers(pow(FACTOR, -1, 1 << 64))[start] + (end - start).astype(np.uint64))


class WordHashes(dict):
    """64-bit hash of each word, remembered; forgets everything beyond ``limit`` words to bound memory."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the lower-cased words of a text, in order."""
        words = WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))
