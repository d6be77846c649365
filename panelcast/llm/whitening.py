"""Whitening of embeddings: decorrelated components of unit variance.

Spark adds up the mean and the centred covariance of all vectors. What then remains is one
matrix as wide as a vector, however many vectors there are, and its leading eigenvectors are
found on it directly: Householder reflections make it tridiagonal, Sturm counts bisect for
the largest eigenvalues, and inverse iteration gives their vectors. The projection travels
to the vectors, not the other way round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Partial sums are first added in this many groups for each row of the matrix.
LANES = 256

EPS = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """A fitted projection. ``mean + mean_rest`` is the mean to twice the precision."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    mean_rest: np.ndarray
    covariance: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.values / np.trace(self.covariance)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The whitened components of vectors given as rows."""
        return (rows - self.mean - self.mean_rest) @ self.vectors.T / np.sqrt(self.values)


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & good, F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _add_up(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the matrix that ``part`` makes of one batch.

    Each task sends its matrix row by row. A row's partial sums meet in two steps, so no
    task sees more than about the square root of their number at once.
    """
    name = vectors.columns[0]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(_matrix(batch[name], width))
                total = one if total is None else total + one
        if total is not None:
            lane = TaskContext.get().partitionId() % LANES
            yield pa.RecordBatch.from_pydict({
                "lane": [lane] * len(total), "row": list(range(len(total))), "sums": list(total)})

    def merge(table: pa.Table) -> pa.Table:
        # sorted, so that the sum doesn't depend on the order in which parts arrive
        sums = np.sort(_matrix(table["sums"].combine_chunks(), len(table["sums"][0])), axis=0).sum(axis=0)
        return pa.table({"lane": table["lane"][:1], "row": table["row"][:1], "sums": [sums]})

    schema = "lane long, row long, sums array<double>"
    lanes = vectors.mapInArrow(partial, schema).groupBy("lane", "row").applyInArrow(merge, schema)
    rows = lanes.groupBy("row").applyInArrow(merge, schema).orderBy("row").collect()
    return np.array([r["sums"] for r in rows])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``q.T @ matrix @ q`` tridiagonal,
    by one Householder reflection for each column."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_above(diagonal: np.ndarray, off: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie above each level (Sturm count)."""
    tiny = EPS * EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-200)
    above, pivot = np.zeros(len(levels), dtype=int), np.ones(len(levels))
    for d, e in zip(diagonal, [0.0, *off]):
        pivot = d - levels - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each bisected until its bounds meet."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    rank = np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_above(diagonal, off, middle) > rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray, steps: int = 4) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, as rows, by inverse iteration.

    Vectors of values that lie close together are made orthogonal to each other in every
    step, as their iterations would else run into the same vector.
    """
    full = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale = np.abs(full).sum(axis=0).max()
    random, found = np.random.default_rng(0), np.zeros((len(values), len(diagonal)))
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * scale:
            first = i
        # a little off the value, so that the matrix can be solved; more for each one in a cluster
        shifted = full - (value + (1 + i - first) * 4 * EPS * scale) * np.eye(len(diagonal))
        v = random.standard_normal(len(diagonal))
        for _ in range(steps):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= found[first:i].T @ (found[first:i] @ v)
        found[i] = v / np.linalg.norm(v)
    return found


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues of a symmetric matrix and their unit vectors as rows.

    Values that are zero but for rounding are left out: nothing varies along them.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_values(diagonal, off, min(k, len(diagonal)))
    values = values[values > len(diagonal) * EPS * max(np.trace(covariance), 0)]
    return values, leading_vectors(diagonal, off, values) @ q.T


def fit_whitening(vectors: DataFrame, vector_col: str, components: int) -> Whitening | None:
    """Fit the leading components to all vectors; None when there are no vectors.

    ``vector_col`` holds arrays of doubles of one length, all :func:`usable`. Covariances
    have divisor ``n``. The vectors are read twice: for the mean, then for the covariance,
    which multiplies only centred numbers. Memory grows with the square of a vector's
    length and not with the number of vectors.
    """
    vectors = vectors.select(vector_col)
    lengths = vectors.agg(F.min(F.size(vector_col)), F.max(F.size(vector_col)), F.count("*")).first()
    width, longest, n = lengths
    if not n:
        return None
    if width != longest:
        raise ValueError(f"vectors have different lengths, from {width} to {longest}")
    sums = _add_up(vectors, width, lambda rows: rows.sum(axis=0)[None, :])[0]
    mean = sums / n
    rest = np.array([float(Fraction(s) / n - Fraction(m)) for s, m in zip(sums.tolist(), mean.tolist())])

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean - rest
        return centred.T @ centred

    covariance = _add_up(vectors, width, products) / n
    return Whitening(n, sums, mean, rest, covariance, *leading_components(covariance, components))


def identity_error(vectors: DataFrame, vector_col: str, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    k = len(fitted.values)
    if not k:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        white = fitted.apply(rows)
        return white.T @ white

    whitened = _add_up(vectors.select(vector_col), len(fitted.mean), products) / fitted.n
    return float(np.abs(whitened - np.eye(k)).max())


def whiten(vectors: DataFrame, vector_col: str, fitted: Whitening, output_col: str = "whitened") -> DataFrame:
    """``vectors`` with their whitened components as an array in ``output_col``."""
    kept = [c for c in vectors.columns if c != output_col]
    schema = vectors.select(*kept, F.array(F.lit(0.0)).alias(output_col)).schema

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = fitted.apply(_matrix(batch[vector_col], len(fitted.mean)))
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * white.shape[1]
            lists = pa.ListArray.from_arrays(ends, white.ravel())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), lists], names=[*kept, output_col])

    return vectors.mapInArrow(project, schema)
