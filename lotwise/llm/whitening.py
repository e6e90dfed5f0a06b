"""Whitening of embedding vectors by their leading principal components.

Entries are fixed-point numbers, so counts, sums and distances are exact at any
size.  Spark adds up one covariance matrix in three narrow passes; only that
matrix, as large as the square of the dimension, reaches the driver.

Its leading eigenpairs come from contour integration: solves with complex
shifts on a circle around an interval project a few random vectors onto the
eigenvectors inside, and a Rayleigh-Ritz step extracts them.  The inertia of
shifted matrices places the interval and tells how many eigenvalues it holds,
so none can be missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
QUADRATURE_NODES = 16
# Eigenvalues closer than this share of the largest count as equal; components below it have no variance to divide by.
RESOLUTION = 1e-11


@dataclass(frozen=True)
class Whitening:
    """Fitted state: ``n`` vectors with fixed-point ``sums``, and unit ``components`` in columns with their ``variances``."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Fixed-point vectors minus their mean; the large whole part is taken off before rounding to double."""
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over dimensions of ``(n * x - sum) ** 2`` per vector, exact."""
        y = x - np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums])
        largest = int(np.abs(y).max(initial=0))
        if max(largest, self.n) ** 2 * x.shape[1] >= 1 << 62:
            y, rest = y.astype(object), rest.astype(object)
        last = int((rest * rest).sum())
        return [self.n ** 2 * int(a) - 2 * self.n * int(b) + last for a, b in zip((y * y).sum(axis=1), (y * rest).sum(axis=1))]

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances))


def fixed_point(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and these as rows of whole numbers."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), dimension), False).to_numpy(zero_copy_only=False)
    values = np.asarray(vectors.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False), np.float64)
    scaled = np.floor(values.reshape(-1, dimension) * SCALE)
    whole = (np.abs(scaled) < 2.0 ** 61).all(axis=1)  # false for NaN and infinity, too
    usable[usable] = whole
    return usable, scaled[whole].astype(np.int64) + SHIFT


def _sums(vectors: DataFrame, dimension: int) -> tuple[int, list[int]]:
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, [0] * dimension
        for batch in batches:
            _, x = fixed_point(batch.column(0), dimension)
            n += len(x)
            wide = int(np.abs(x).max(initial=0)) * len(x) >= 1 << 62
            sums = [a + int(b) for a, b in zip(sums, (x.astype(object) if wide else x).sum(axis=0))]
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, dimension), pa.int32()),
                                          pa.array([Decimal(v) for v in (n, *sums)], pa.decimal128(28, 0))], ["i", "part"])

    parts = vectors.mapInArrow(of_task, "i int, part decimal(28,0)").groupBy("i").agg(F.sum("part").alias("s"))
    total = {i: int(s) for i, s in parts.collect()}
    return total.get(-1, 0), [total.get(i, 0) for i in range(dimension)]


def _covariance(vectors: DataFrame, dimension: int, n: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Mean product of each two of ``size`` centred values; every task adds up its own vectors first."""
    rows, columns = np.triu_indices(size)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            y = centred(fixed_point(batch.column(0), dimension)[1])
            products += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), pa.array(products[rows, columns])], ["i", "j", "part"])

    total = vectors.mapInArrow(of_task, "i int, j int, part double").groupBy("i", "j").agg(F.sum("part").alias("s")).toArrow()
    out = np.zeros((size, size))
    i, j = total["i"].to_numpy(), total["j"].to_numpy()
    out[i, j] = out[j, i] = total["s"].to_numpy() / n
    return out


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (norm := np.linalg.norm(v)) == 0:
            continue
        v /= norm
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) or np.finfo(float).tiny
    above, pivot = 0, 1.0
    for d, b in zip(diagonal, np.concatenate(([0.0], beside))):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors in columns.

    Fewer come back where the others are zero.  The matrix has no negative eigenvalues.
    """
    size = len(matrix)
    diagonal, beside = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(axis=1).max())
    count = min(count, eigenvalues_above(diagonal, beside, RESOLUTION * top)) if top else 0
    if not count:
        return np.empty(0), np.empty((size, 0))

    def nth(k: int) -> float:
        """The k-th largest eigenvalue, by halving an interval."""
        low, high = -RESOLUTION * top, top * (1 + RESOLUTION)
        while high - low > RESOLUTION * top / 4:
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(diagonal, beside, middle) >= k else (low, middle)
        return (low + high) / 2

    inside, last = count, nth(count)
    while inside < size and last - (following := nth(inside + 1)) <= RESOLUTION * top:
        inside, last = inside + 1, following  # equal eigenvalues stay together
    if inside == size:
        low, high = last - top / 2, top * 1.5
    else:
        gap = (last - following) / 2
        low, high = last - gap, nth(1) + gap
    return tuple(a[..., :count] for a in _eigenpairs_between(matrix, low, high, inside, RESOLUTION * top / 10))


def _eigenpairs_between(matrix: np.ndarray, low: float, high: float, inside: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """All ``inside`` eigenpairs between two bounds, largest first."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    turns = np.exp(0.5j * np.pi * (1 + nodes))  # the lower half of the circle mirrors the upper one
    width = min(size, inside + max(4, inside // 2))
    basis = np.random.default_rng(0).standard_normal((size, width))
    for _ in range(200):
        projected = sum(w / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)).real
                        for turn, w in zip(turns, weights))
        axes, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(axes.T @ matrix @ axes)
        basis = axes @ mix
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.linalg.norm(matrix @ basis[:, found] - basis[:, found] * values[found], axis=0).max(initial=0)
        if len(found) == inside and error <= tolerance:
            return values[found], basis[:, found]
    raise ArithmeticError(f"{len(found)} of {inside} eigenvalues found between {low} and {high}, error {error}")


def fit_whitening(df: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Leading components of all usable vectors of ``column``.

    The table's dimension is its most frequent vector length (the larger on a
    tie).  Vectors of another length, null ones and those with a null, NaN,
    infinite or, times 1024, not countable entry (2 ** 61 or more) are unusable and take no part.
    Without any usable vector, ``n`` is 0.
    """
    vectors = df.select(F.col(column).alias("v"))
    lengths = vectors.where(F.size("v") > 0).groupBy(F.size("v").alias("d")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("d")).first()
    d = common["d"] if common else 0
    n, sums = _sums(vectors, d) if d else (0, [])
    if not n:
        return Whitening(0, [0] * d, np.empty((d, 0)), np.empty(0), 0.0)
    mean = Whitening(n, sums, np.empty((d, 0)), np.empty(0), 0.0)
    covariance = _covariance(vectors, d, n, mean.centred, d)
    variances, axes = leading_eigenpairs(covariance, components)
    fitted = Whitening(n, sums, axes, variances, float(np.trace(covariance)))
    k = len(variances)
    error = np.abs(_covariance(vectors, d, n, fitted.project, k) - np.eye(k)).max() if k else 0.0
    return Whitening(n, sums, axes, variances, fitted.total_variance, float(error))


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The rows of ``df`` with a usable vector, plus two columns.

    ``deviation`` (a whole number: summed squares of ``n`` times each entry minus the
    column's sum; null beyond 38 digits) and ``whitened`` (one double per component; fewer than asked
    for where the vectors vary in fewer directions).  Columns of these names are
    replaced; repeated rows stay.
    """
    kept = [c for c in df.columns if c.lower() not in ("deviation", "whitened")]
    d = len(model.sums)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = fixed_point(batch.column(len(kept)), d)
            if not len(x):
                continue
            scores = model.project(x)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scores.shape[1], pa.array(scores.ravel()))
            deviations = pa.array([Decimal(v) if v < 10 ** 38 else None for v in model.deviations(x)], pa.decimal128(38, 0))
            rest = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([*rest.columns[:len(kept)], deviations, lists], [*kept, "deviation", "whitened"])

    given = df.select(*kept, F.col(column).alias("_vector"))
    schema = given.drop("_vector").withColumns({"deviation": F.lit(None).cast("decimal(38,0)"), "whitened": F.lit(None).cast("array<double>")}).schema
    return given.where(F.lit(model.n > 0)).mapInArrow(of_task, schema)
