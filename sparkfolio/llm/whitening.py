"""Whitening of vectors: uncorrelated components of unit variance, strongest first.

Entries become whole numbers, so counts and sums are exact. One pass over the vectors adds them
up, a second one adds up products of centred vectors. The covariance matrix, which is as wide as
one vector, is then brought to tridiagonal form by Householder reflections. Bisection with Sturm
counts finds its largest eigenvalues, inverse iteration their directions. Every task gets these few
numbers and projects its own vectors, so no vector is ever moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import ship_package
from sparkfolio.sources.tables import read_table

SCALE, OFFSET = 64, 1_000_000
#: Larger entries count as non-finite: sums of them would leave the whole numbers.
LARGEST = 2.0 ** 30
_BLOCK_CELLS = 1 << 20
WHITENED = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
            "identity_error double")


def whole_vectors(column: pa.Array, width: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number entries, ``floor(64 * c) + 1000000``, of the usable vectors.

    Yields blocks of rows of one length each; ``width`` keeps vectors of that length alone. Null and empty
    vectors and those with a null, non-finite or very large entry are left out.
    """
    column = column.cast(pa.list_(pa.float64()))
    sizes = np.diff(column.offsets.to_numpy())
    sizes[column.is_null().to_numpy(zero_copy_only=False)] = 0
    starts = column.offsets.to_numpy()[:-1]
    values = column.values.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]) if width is None else [width]:
        of_size = np.flatnonzero(sizes == size)
        step = max(1, _BLOCK_CELLS // int(size))
        for at in range(0, len(of_size), step):
            rows = of_size[at:at + step]
            block = values[starts[rows][:, None] + np.arange(size)]
            good = (np.abs(block) < LARGEST).all(axis=1)
            yield rows[good], np.floor(SCALE * block[good]).astype(np.int64) + OFFSET


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and unit Householder vectors (as rows) of a symmetric matrix."""
    a = np.array(matrix, dtype=np.float64)
    size = len(a)
    mirrors = np.zeros((max(size - 2, 0), size))
    for k in range(size - 2):
        below = a[k + 1:, k].copy()
        below[0] += np.copysign(np.linalg.norm(below), below[0])
        length = np.linalg.norm(below)
        if length == 0:
            continue
        v = below / length
        mirrors[k, k + 1:] = v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point, how many eigenvalues of the tridiagonal matrix lie below it (Sturm's count)."""
    tiny = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    squares = np.concatenate([[0.0], off ** 2])
    pivot, count = np.ones(len(points)), np.zeros(len(points), dtype=np.int64)
    for d, square in zip(diagonal, squares, strict=True):
        pivot = d - points - square / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of the tridiagonal matrix, falling, to the last bits."""
    size = len(diagonal)
    reach = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    slack = 1e-12 * max(np.abs(diagonal).max() + reach.max(), 1e-300)
    low = np.full(count, (diagonal - reach).min() - slack)
    high = np.full(count, (diagonal + reach).max() + slack)
    wanted = size - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        under = eigenvalues_below(diagonal, off, middle) <= wanted
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges."""
    size, small = len(diagonal), np.finfo(np.float64).eps * (np.abs(diagonal).max() + np.abs(off).max(initial=0) + 1e-300)
    x = right.tolist()
    main, upper, second = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * size
    for k, below in enumerate(off.tolist()):
        if abs(below) > abs(main[k]):
            main[k], upper[k], second[k], low, low_upper = below, main[k + 1], upper[k + 1], main[k], upper[k]
            x[k], x[k + 1] = x[k + 1], x[k]
        else:
            low, low_upper = below, main[k + 1]
            main[k] = main[k] or small
            factor = low / main[k]
            main[k + 1], x[k + 1] = low_upper - factor * upper[k], x[k + 1] - factor * x[k]
            continue
        factor = low / main[k]
        main[k + 1], upper[k + 1] = low_upper - factor * upper[k], -factor * second[k]
        x[k + 1] -= factor * x[k]
    for k in range(size - 1, -1, -1):
        x[k] -= (upper[k] * x[k + 1] if k + 1 < size else 0.0) + (second[k] * x[k + 2] if k + 2 < size else 0.0)
        x[k] /= main[k] if abs(main[k]) > small else small
    return np.array(x)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns.

    Inverse iteration from fixed starting vectors; those of eigenvalues close to each other are kept at right
    angles in every step, so equal eigenvalues get independent directions.
    """
    diagonal, off, mirrors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, min(count, len(diagonal)))
    norm = np.abs(values).max(initial=0) + np.abs(off).max(initial=0)
    vectors, first, random = np.zeros((len(diagonal), len(values))), 0, np.random.default_rng(0)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            first = k
        near = vectors[:, first:k]
        x = random.normal(size=len(diagonal))
        for _ in range(5):
            x = _solve(diagonal, off, value - (k - first) * 4 * np.finfo(np.float64).eps * norm, x / np.linalg.norm(x))
            x /= np.abs(x).max()
            for _ in range(2):
                x -= near @ (near.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for v in mirrors[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """What every task needs: exact counts and sums of the fitted vectors, and their components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    trace: float

    def deviations(self, whole: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact."""
        centre = self.sums // self.n
        return self.n * (whole - centre) - (self.sums - self.n * centre)

    def project(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n) @ self.axes / np.sqrt(self.values)


def _product_sums(vectors: DataFrame, width: int, size: int, rows_of: Callable) -> np.ndarray:
    """The sum over all vectors of the products of every two entries of ``rows_of(whole entries)``.

    Each task sends one half of a ``size`` x ``size`` matrix, however many vectors it reads.
    """
    half = np.triu_indices(size)

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            for _rows, whole in whole_vectors(batch.column(0), width):
                z = rows_of(whole)
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(half[0]))), pa.array(total[half])], names=["cell", "total"])

    cells = vectors.mapInArrow(products, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    matrix = np.zeros((size, size))
    at = cells["cell"].to_numpy()
    matrix[half[0][at], half[1][at]] = matrix[half[1][at], half[0][at]] = cells["total"].to_numpy()
    return matrix


def fit_whitening(vectors: DataFrame, components: int = 32, least: float = 1e-12) -> Whitening | None:
    """Learn the leading components of the ``embedding`` column from all its usable vectors.

    Of vectors of several lengths, those of the most frequent one count (the longer one of equally
    frequent). Directions with less than the share ``least`` of all variance are no components.
    None if no vector is usable.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("embedding")

    def sums(batches):
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for _rows, whole in whole_vectors(batch.column(0)):
                n, total = totals.get(whole.shape[1], (0, 0))
                totals[whole.shape[1]] = n + len(whole), total + whole.sum(axis=0)
        for size, (n, total) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, n)),
                                              pa.array(total)], names=["size", "place", "n", "total"])

    found = (vectors.mapInArrow(sums, "size bigint, place bigint, n bigint, total bigint")
             .groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    most = found.where("place = 0 and n > 0").agg(F.max(F.struct("n", "size"))).first()[0]
    if most is None:
        return None
    n, width = most
    own = found.where(F.col("size") == width).toArrow().sort_by("place")
    fit = Whitening(n, own["total"].to_numpy(), np.ones(0), np.zeros((width, 0)), 0.0)
    covariance = _product_sums(vectors, width, width, lambda whole: fit.deviations(whole) / n) / n
    trace = float(np.trace(covariance))
    if not trace:
        return fit
    values, axes = leading_components(covariance, components)
    real = values > least * trace
    return Whitening(n, fit.sums, values[real], axes[:, real], trace)


def whiten_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per usable vector and component, strongest component first.

    Needs ``vec_id`` and ``embedding`` (an array of numbers). ``whitened`` is the centred vector along
    the component over its standard deviation, ``explained`` the component's share of all variance.
    ``deviation`` is the exact squared distance from the mean times ``n`` squared, null where 64 bits
    cannot hold it. ``identity_error`` says how far the covariance of ``whitened``, measured over all
    vectors, is from the identity. Vectors that ``fit_whitening`` leaves out get no rows, nor does
    any vector if all are equal. Rows that repeat an id are vectors of their own.
    """
    spark = vectors.sparkSession
    fit = fit_whitening(vectors, components)
    if fit is None or not len(fit.values):
        return spark.createDataFrame([], WHITENED)
    count, width = len(fit.values), len(fit.sums)
    covariance = _product_sums(vectors.select("embedding"), width, count, lambda whole: fit.project(fit.deviations(whole))) / fit.n
    error = float(np.abs(covariance - np.eye(count)).max())

    def rows(batches):
        for batch in batches:
            for at, whole in whole_vectors(batch.column(1), width):
                deviations = fit.deviations(whole)
                fits = (deviations.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                squares = pa.array((deviations ** 2).sum(axis=1), mask=~fits)
                each = pa.array(np.repeat(np.arange(len(at)), count))
                size = len(at) * count
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(at)).take(each).cast(pa.int64()), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(size, fit.n)), squares.take(each), pa.array(fit.project(deviations).ravel()),
                    pa.array(np.tile(fit.values / fit.trace, len(at))), pa.array(np.full(size, error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "embedding").mapInArrow(rows, WHITENED)


def whitened_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The leading 32 whitened components of every vector of ``embeddings``."""
    return whiten_vectors(read_table(spark, folder, "embeddings"))
