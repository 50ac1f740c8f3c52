"""Whitening of embeddings from singular values that are accurate however small they are.

The covariance is never formed, since squaring loses the small directions.  Tasks reduce
their centred rows to triangular factors block by block; factors are merged in groups until one is left, whose
singular values are those of all rows.  That small matrix is made bidiagonal by reflections, its
singular values come from the differential qd algorithm with shifts, and a twisted factorisation
at each of them gives the direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.llm.common import staged

MERGED = 1 << 22        # numbers in the factors that one task merges
EPS = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """What the rows of a table have in common: their count, sums and principal directions, the strongest first."""

    n: int
    sums: list[float]          # per dimension; exact for whole numbers
    directions: np.ndarray     # one unit vector per column
    variances: np.ndarray      # along the directions
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums], dtype=float)


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections from both sides: ``r = U B V'``; returns B's diagonal, its superdiagonal and V."""
    a, n = r.astype(float), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else None

    for k in range(n):
        if (w := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2 and (w := reflector(a[k, k + 1:])) is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def qd_step(q: list[float], e: list[float], shift: float, floor: float) -> tuple[list[float], list[float], float]:
    """One differential qd transform with a shift; also returns a lower bound of the least eigenvalue that is left.

    ``q`` and ``e`` are squares of a bidiagonal matrix.  The bound is the inverse of the trace of the inverse.
    """
    d, new_q, new_e = q[0] - shift, [], []
    least = d
    for i, coupling in enumerate(e):
        new_q.append(max(d + coupling, floor))
        ratio = q[i + 1] / new_q[-1]
        new_e.append(coupling * ratio)
        d = d * ratio - shift
        least = min(least, d)
    new_q.append(d)
    return new_q, new_e, least


def least_eigenvalue_bound(q: list[float], e: list[float]) -> float:
    """A lower bound of the least eigenvalue, at most ``len(q)`` times too small: one over the inverse's trace."""
    inverse = total = 1 / q[0]
    for i, coupling in enumerate(e):
        inverse = (1 + coupling * inverse) / q[i + 1]
        total += inverse
    return 1 / total


def singular_values(diagonal: np.ndarray, superdiagonal: np.ndarray) -> np.ndarray:
    """Singular values of a bidiagonal matrix to high relative accuracy, the largest first."""
    largest = max(np.abs(diagonal).max(initial=0), np.abs(superdiagonal).max(initial=0))
    if not largest:
        return np.zeros(len(diagonal))
    q, e = ((x / largest) ** 2 for x in (diagonal, superdiagonal))
    floor = EPS ** 4
    q, e, moved, found = np.maximum(q, floor).tolist(), e.tolist(), 0.0, []
    while q:
        while len(q) > 1 and e[-1] > EPS ** 2 * (q[-1] + moved):
            # Rounding may push the bound past the eigenvalue; the unshifted transform never fails.
            for shift in (least_eigenvalue_bound(q, e) * (1 - 4 * EPS * len(q)), 0.0):
                new_q, new_e, least = qd_step(q, e, shift, floor)
                if least >= 0:
                    break
            q, e, moved = [max(x, floor) for x in new_q], new_e, moved + shift
        found.append(q.pop() + moved)
        e = e[:-1]
    return np.sqrt(np.sort(found)[::-1]) * largest


def twisted_vectors(diagonal: np.ndarray, superdiagonal: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix, one column per singular value.

    Factorising from the top and from the bottom and joining both where the remainder is least
    gives an eigenvector by multiplication alone.  Values too close to tell apart take joints whose
    vectors are independent, and are made orthogonal.
    """
    n = len(diagonal)
    q, e, mixed = diagonal ** 2, superdiagonal ** 2, diagonal[:-1] * superdiagonal
    tiny = EPS ** 4 * (max(q.max(initial=0), e.max(initial=0)) or 1.0)
    nudge = lambda x: x if abs(x) > tiny else tiny
    out = np.zeros((n, len(values)))
    for j, square in enumerate(values ** 2):
        down, up, top, bottom = np.zeros(n - 1), np.zeros(n - 1), np.full(n, -square), np.full(n, q[-1] - square)
        for i in range(n - 1):
            pivot = nudge(top[i] + q[i])
            down[i], top[i + 1] = mixed[i] / pivot, e[i] * top[i] / pivot - square
        for i in range(n - 2, -1, -1):
            pivot = nudge(bottom[i + 1] + e[i])
            up[i], bottom[i] = mixed[i] / pivot, q[i] * bottom[i + 1] / pivot - square
        remainder = np.abs(top + bottom + square)
        near = out[:, :j][:, np.abs(values[:j] ** 2 - square) <= 1e-3 * square + tiny]
        best = 0.0
        for joint in np.argsort(remainder, kind="stable"):
            z = np.zeros(n)
            z[joint] = 1
            for i in range(joint - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(joint + 1, n):
                z[i] = -up[i - 1] * z[i - 1]
            z /= np.linalg.norm(z)
            left = z - near @ (near.T @ z)
            left -= near @ (near.T @ left)
            if (size := np.linalg.norm(left)) > best:
                best, out[:, j] = size, left / size
            if best > 0.1:
                break
    return out


def _padded(r: np.ndarray, dimension: int) -> list[list[float]]:
    return np.r_[r, np.zeros((dimension - len(r), dimension))].tolist()


def _factor_batches(mean: np.ndarray):
    """One triangular factor for all rows of a task, whatever their number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, len(mean)))
        for batch in batches:
            if len(batch):
                r = np.linalg.qr(np.r_[r, np.stack(batch["vector"].to_numpy()).astype(float) - mean], mode="r")
        if len(r):
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "r": [_padded(r, len(mean))]})
    return run


def _merge_factors(group: tuple, factors: pd.DataFrame) -> pd.DataFrame:
    r = np.linalg.qr(np.concatenate([np.stack(x) for x in factors["r"]]), mode="r")
    return pd.DataFrame({"part": [group[0]], "r": [_padded(r, r.shape[1])]})


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null or empty, and without null or non-finite entries."""
    ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector.cast("array<double>"), ok), F.lit(False))


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding") -> Whitening:
    """Count, sums and principal directions of all usable vectors.

    Directions without variance are left out; equal variances give any orthogonal directions.  Sums of whole
    numbers are exact.  Vectors of different lengths are an error.  A table without usable vectors gives ``n = 0`` and no
    directions.  The driver receives one number per dimension and one square matrix.
    """
    rows = staged(vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).alias("vector")), "whitening")
    n, shortest, dimension = rows.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    if shortest != dimension:
        raise ValueError(f"vectors have between {shortest} and {dimension} entries")
    sums = [r["sum"] for r in rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).orderBy("at").collect()]
    mean = np.array([s / n for s in sums], dtype=float)
    kinds = "part int, r array<array<double>>"
    factors = staged(rows.mapInPandas(_factor_batches(mean), kinds), "whitening")
    merged = max(2, MERGED // dimension ** 2)
    while (left := factors.count()) > 1:
        groups = -(-left // merged)
        factors = staged(factors.groupBy(F.pmod("part", F.lit(groups)).alias("group")).applyInPandas(_merge_factors, kinds), "whitening")
    diagonal, superdiagonal, turned = bidiagonalise(np.array(factors.first()["r"]))
    values = singular_values(diagonal, superdiagonal)
    directions = turned @ twisted_vectors(diagonal, superdiagonal, values)
    kept = values > values.max() * dimension * EPS
    return Whitening(n, sums, directions[:, kept], values[kept] ** 2 / n, float((values ** 2).sum() / n))


def whiten(vectors: DataFrame, model: Whitening, components: int | None = None, vector_col: str = "embedding",
           out: str = "whitened") -> DataFrame:
    """Add ``out``: each vector's coordinates along the strongest directions, with mean 0, variance 1 and no correlation.

    Unusable vectors get null.  A column named ``out`` is replaced.
    """
    scaled = model.directions[:, :components] / np.sqrt(model.variances[:components])
    mean = model.mean

    @F.pandas_udf("array<double>")
    def project(vector: pd.Series) -> pd.Series:
        known = vector.dropna()
        rows = iter((np.stack(known.to_numpy()).astype(float) - mean) @ scaled if len(known) else [])
        return pd.Series([next(rows) if there else None for there in vector.notna()], dtype=object)
    return vectors.withColumn(out, project(F.when(usable(F.col(vector_col)), F.col(vector_col))))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest entry, without sign, of the covariance of a column of vectors minus the identity matrix; 0 for no rows."""
    width = whitened.agg(F.max(F.size(column))).first()[0] or 0
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    means = whitened.where(F.col(column).isNotNull()).agg(
        F.count("*"), *[F.avg(F.col(column)[i]) for i in range(width)], *[F.avg(F.col(column)[i] * F.col(column)[j]) for i, j in pairs]).first()
    if not means[0]:
        return 0.0
    mean, products = means[1:width + 1], means[width + 1:]
    return max(abs(x - mean[i] * mean[j] - (i == j)) for (i, j), x in zip(pairs, products))
