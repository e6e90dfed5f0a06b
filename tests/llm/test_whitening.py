"""Whitening against plain eigenvectors, exact counts, and odd vectors."""

import math

import numpy as np
import pytest

from lotwise.llm import whitening


@pytest.mark.parametrize("matrix", [np.eye(20), np.zeros((4, 4)), np.diag([3.0, 3, 3, 2, 2, 1, 0, 0, 0, 0]), np.diag([5.0] * 9 + [1.0] * 5), np.ones((6, 6)),
                                    np.cov(np.random.default_rng(1).standard_normal((40, 300)), bias=True, rowvar=False), np.array([[7.0]])])
def test_leading_eigenpairs(matrix):
    values, axes = whitening.leading_eigenpairs(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][:8]
    want = want[want > 1e-9]
    assert len(values) == len(want)
    assert np.allclose(values, want, rtol=1e-10)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-9 * max(1, values.max(initial=0)))


def test_inertia_counts_eigenvalues():
    values = np.array([9.0, 4, 4, 1, 0.5])
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((5, 5)))
    form = whitening.tridiagonal(turn @ np.diag(values) @ turn.T)
    assert [whitening.eigenvalues_above(*form, s) for s in (-1, 0.7, 2, 5, 10)] == [5, 4, 3, 1, 0]


def odd_vectors():
    rng = np.random.default_rng(3)
    rows = [(i, [float(v) for v in rng.standard_normal(12) * np.arange(1, 13)], "x") for i in range(300)]
    odd = [(900, None, "x"), (901, [1.0] * 11 + [None], "x"), (902, [1.0] * 11 + [math.inf], None), (903, [math.nan] * 12, "x"), (904, [], "x"), (905, [1.0] * 3, "x")]
    return [*rows, rows[0], (None, rows[1][1], "x"), *odd]


def test_whitened_vectors_match_plain_computation(spark):
    rows = odd_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation string")
    model = whitening.fit_whitening(df)
    got = whitening.whiten(df, model).orderBy("vec_id").collect()
    usable = sorted((r for r in rows if r[1] and len(r[1]) == 12 and all(v is not None and math.isfinite(v) for v in r[1])), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.vec_id for r in got] == [r[0] for r in usable]
    x = np.array([[math.floor(1024 * v) + 100_000 for v in r[1]] for r in usable], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    assert [int(r.deviation) for r in got] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    y = np.array(n * x - sums, dtype=float) / n
    values, axes = np.linalg.eigh(y.T @ y / n)
    want = (y @ axes[:, ::-1][:, :8]) / np.sqrt(values[::-1][:8])
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(want), atol=1e-8)
    assert model.identity_error < 1e-10
    assert np.allclose(model.variances / model.total_variance, values[::-1][:8] / values.sum())


@pytest.mark.parametrize("vectors, components", [([], 0), ([None, []], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 1), ([[1e15, 0.0], [-1e15, 1.0], [0.0, 1e300]], 1)])
def test_tables_without_variance(spark, vectors, components):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(df)
    rows = whitening.whiten(df, model).collect()
    assert len(rows) == model.n
    assert all(len(r.whitened) == components for r in rows)
