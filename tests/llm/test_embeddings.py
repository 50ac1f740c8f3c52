"""Hard negatives and whitening against plain numpy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roomcast.llm import hard_negatives, whitening

ROWS = "vec_id long, embedding array<double>, label int, id string"     # "id" clashes with a name used inside


def plain_negatives(rows, anchors, low, high, k):
    found = []
    score = lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a[1], b[1]))
    for a in anchors:
        ranked = sorted(rows, key=lambda r: (-score(a, r), r[0]))
        for p in [r for r in ranked if r[2] == a[2] and r[0] != a[0]][:k]:
            window = [r for r in ranked if r[2] != a[2] and low * score(a, p) <= 100 * score(a, r) <= high * score(a, p)]
            found += [(a[0], p[0], i + 1, r[0], score(a, p), score(a, r)) for i, r in enumerate(window[:k])]
    return sorted(found)


def test_hard_negatives(spark):
    r = np.random.default_rng(4)
    rows = [(i, (r.normal(size=12) * 0.3 + 1).round(2).tolist(), i % 3, "x") for i in range(120)]
    rows += [(200 + i, rows[6][1], i % 2, "x") for i in range(30)]       # ties
    odd = [(300, None, 1, "x"), (301, [None] * 12, 1, "x"), (302, [math.nan] * 12, 1, "x"), (303, rows[0][1], None, "x"),
           (None, rows[0][1], 1, "x"), (304, [], 1, "x")]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows + odd, ROWS), "vec_id % 6 = 0", 3, 3, (90, 99))
    want = plain_negatives(rows, [x for x in rows if x[0] % 6 == 0], 90, 99, 3)
    assert want and sorted(map(tuple, got.collect())) == want
    for empty in (spark.createDataFrame(odd[:3], ROWS), spark.createDataFrame(rows[:1], ROWS), spark.createDataFrame([], ROWS)):
        assert hard_negatives.hard_negatives(empty, "vec_id % 6 = 0").count() == 0


@pytest.mark.parametrize("dimension, size", [(1, 10**8), (64, 300), (5000, 2000)])
def test_products_are_exact(dimension, size):
    r = np.random.default_rng(dimension)
    a, b = (r.integers(-size, size + 1, (7, dimension)) for _ in "ab")
    primes = hard_negatives.prime_moduli(dimension, dimension * size * size)
    got = hard_negatives.exact_products([hard_negatives.residues(a, p) for p in primes], [hard_negatives.residues(b, p) for p in primes], primes)
    assert got.tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    with pytest.raises(ValueError):
        hard_negatives.prime_moduli(dimension, 1 << 62)


def squares():
    r = np.random.default_rng(1)
    turned = np.linalg.qr(r.normal(size=(30, 30)))[0]
    yield r.normal(size=(40, 40))
    yield np.diag(np.repeat([5.0, 3.0, 1.0], 10)) @ turned               # repeated values
    yield np.r_[r.normal(size=(5, 30)), np.zeros((25, 30))]              # rank 5
    yield np.diag(10.0 ** (-np.arange(30) / 2)) @ turned                 # from 1 down to 3e-15
    yield np.zeros((4, 4))
    yield np.array([[2.0]])


@pytest.mark.parametrize("r", list(squares()))
def test_singular_values_and_vectors(r):
    diagonal, superdiagonal, v = whitening.bidiagonalise(r)
    values = whitening.singular_values(diagonal, superdiagonal)
    vectors = v @ whitening.twisted_vectors(diagonal, superdiagonal, values)
    assert np.allclose(values, np.linalg.svd(r, compute_uv=False), rtol=1e-12, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(r)), atol=1e-11)
    assert np.allclose(r.T @ r @ vectors, vectors * values ** 2, atol=1e-11 * max(1, values[0] ** 2))


def test_whitening(spark):
    r = np.random.default_rng(2)
    mixed = r.normal(size=(500, 5)) @ r.normal(size=(5, 5))
    numbers = np.c_[np.floor(1000 * mixed) + 10**8, np.full(500, 7)]     # far from 0, and one direction without variance
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(numbers)]
    odd = [(900, None, 0, "x"), (901, [math.nan] * 6, 0, "x"), (902, [None] * 6, 0, "x"), (903, [], 0, "x")]
    vectors = spark.createDataFrame(rows + odd, ROWS).repartition(7)
    model = whitening.fit_whitening(vectors)
    assert model.n == 500 and model.sums == numbers.sum(axis=0).tolist() and model.directions.shape == (6, 5)
    centred = numbers - numbers.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 500)
    assert np.allclose(model.variances, variances[:0:-1]) and math.isclose(model.total_variance, variances.sum())
    white = whitening.whiten(vectors, model, 3)
    got = {x["vec_id"]: x["whitened"] for x in white.collect()}
    assert [got[i] for i in range(900, 904)] == [None] * 4
    ours, plain = np.array([got[i] for i in range(500)]), centred @ directions[:, :2:-1] / np.sqrt(variances[:2:-1])
    assert np.allclose(ours * np.sign((ours * plain).sum(axis=0)), plain, atol=1e-6)
    assert whitening.identity_error(white) < 1e-6
    with pytest.raises(ValueError, match="between 2 and 6"):
        whitening.fit_whitening(vectors.union(spark.createDataFrame([(950, [1.0, 2.0], 0, "x")], ROWS)))
    assert whitening.fit_whitening(vectors.limit(0)).n == 0


def test_factors_are_merged_in_groups(spark, monkeypatch):
    r = np.random.default_rng(3).normal(size=(200, 4))
    vectors = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(r)], ROWS).repartition(9)
    whole = whitening.fit_whitening(vectors)
    monkeypatch.setattr(whitening, "MERGED", 32)      # two factors at a time
    assert np.allclose(whitening.fit_whitening(vectors).variances, whole.variances)
