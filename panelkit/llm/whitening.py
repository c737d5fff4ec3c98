"""Whitening of embeddings through a Cholesky factor of their scatter.

Two passes over the vectors give their sums and their centred scatter, as exact
whole numbers and merged by Spark. The scatter has one row per dimension, so the
rest of the fit is small: a Cholesky factor with pivoting, which also finds the
rank, and one-sided Jacobi rotations on that factor. They make its columns
orthogonal without forming a product that would lose digits; the squares of the
columns' lengths are the eigenvalues and their directions the components. The
vectors are projected where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.vectors import blocks, finite, matrix

#: Sums of products are exact in doubles up to here.
_EXACT = 2.0**53


class Whitening(NamedTuple):
    n: int
    #: The whole numbers nearest to the mean, and what the sums differ from theirs.
    centre: np.ndarray
    off: list[int]
    #: One unit vector per column, by falling eigenvalue.
    components: np.ndarray
    eigenvalues: np.ndarray
    #: Sum of all eigenvalues, kept or not.
    trace: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Vectors about the mean, along the components, with variance 1."""
        return (x - self.centre - np.array(self.off) / self.n) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Per vector, the squared distance from the mean, times n * n: exact."""
        y = (x - self.centre).astype(np.int64)
        square, product = (y * y).sum(1).tolist(), (y @ np.array(self.off, np.int64)).tolist()
        rest = sum(o * o for o in self.off)
        return [Decimal(self.n * self.n * s - 2 * self.n * p + rest) for s, p in zip(square, product)]


def _totals(vectors: DataFrame, measures: Callable[[np.ndarray], np.ndarray], dimensions: int, scale: int) -> list[int]:
    """Sums of whole-number measures over all vectors. A task sends one row per
    measure."""
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            x = matrix(pa.chunked_array([batch.column(0)]), dimensions, scale)
            step = max(1, min(4096, int(_EXACT / max(1.0, 2 * np.abs(x).max(initial=0)) ** 2)))
            for part in blocks(len(x), step):
                total = total + np.array([int(v) for v in measures(x[part]).ravel()], dtype=object)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([str(v) for v in total])], names=["place", "total"])

    sums = vectors.select("vector").mapInArrow(partial, "place int, total string")
    rows = sums.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return [int(r.total) for r in sorted(rows)]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to the positive semidefinite ``matrix`` and
    as many columns as its rank. The largest remaining diagonal entry comes next."""
    rest = np.array(matrix, dtype=np.longdouble)
    columns: list[np.ndarray] = []
    least = rest.diagonal().max(initial=0) * len(rest) * np.finfo(np.float64).eps
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest = rest - np.outer(columns[-1], columns[-1])
        rest[pivot, :] = rest[:, pivot] = 0
    return np.array(columns, dtype=np.longdouble).reshape(len(columns), len(rest)).T


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation, so that its columns are orthogonal. Each
    round turns pairs of columns that have none in common; a sweep meets all."""
    a = np.array(factor)
    n = a.shape[1] + a.shape[1] % 2
    a = np.pad(a, ((0, 0), (0, n - a.shape[1])))
    seats = np.arange(n)
    least = 16 * np.finfo(a.dtype).eps
    for _ in range(60):
        turned = False
        for _ in range(n - 1):
            p, q = seats[:n // 2], seats[n // 2:][::-1]
            seats = np.r_[seats[:1], np.roll(seats[1:], 1)]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            skew = np.abs(xy) > least * np.sqrt(xx * yy)
            if not skew.any():
                continue
            turned = True
            slope = (yy - xx)[skew] / (2 * xy[skew])
            tan = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            cos = 1 / np.hypot(1, tan)
            a[:, p[skew]], a[:, q[skew]] = cos * (x[:, skew] - tan * y[:, skew]), cos * (tan * x[:, skew] + y[:, skew])
        if not turned:
            break
    return a[:, :factor.shape[1]]


def fit_whitening(vectors: DataFrame, scale: int) -> Whitening | None:
    """The mean and the components of all ``vectors``, or None without any."""
    found = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    n, d = found[0], found[1]
    if not n:
        return None
    sums = _totals(vectors, lambda x: x.sum(0), d, scale)
    centre = np.array([round(s / n) for s in sums], dtype=np.float64)
    products = _totals(vectors, lambda x: (x - centre).T @ (x - centre), d, scale)
    # Exactly n * n times the covariance about the mean itself.
    off = [s - n * int(c) for s, c in zip(sums, centre)]
    scatter = [[n * products[i * d + j] - off[i] * off[j] for j in range(d)] for i in range(d)]
    covariance = np.array(scatter, dtype=np.longdouble).reshape(d, d) / np.longdouble(n) / np.longdouble(n)
    columns = one_sided_jacobi(pivoted_cholesky(covariance))
    eigenvalues = (columns * columns).sum(0)
    order = np.argsort(-eigenvalues)
    return Whitening(n, centre, off, (columns / np.sqrt(eigenvalues))[:, order].astype(np.float64),
                     eigenvalues[order].astype(np.float64), float(covariance.trace()))


def _identity_error(vectors: DataFrame, fit: Whitening, scale: int) -> float:
    """How far the covariance of all whitened vectors is from the identity. Sums
    are in fixed point, so that their order doesn't matter."""
    def moments(x: np.ndarray) -> np.ndarray:
        w = fit.project(x)
        return np.rint(np.ldexp(np.vstack([w.sum(0), w.T @ w]), 40))

    k = len(fit.eigenvalues)
    means = np.ldexp(np.array(_totals(vectors, moments, len(fit.centre), scale), dtype=np.float64), -40).reshape(-1, k) / fit.n
    return float(np.abs(means[1:] - np.outer(means[0], means[0]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, components: int = 32, scale: int = 1) -> DataFrame:
    """The whitened vectors, one row per vector and component: vec_id, component
    (from 1, by falling eigenvalue), n (the vectors of the fit), deviation (the
    exact squared distance from the mean, times n * n), whitened, explained (the
    component's part of all variance) and identity_error (how far the covariance of
    the whitened vectors is from the identity).

    ``vectors`` has vec_id and vector, whose components are scaled and rounded
    down. Vectors that are null or hold a null or a number that is not finite take no
    part; components that a shorter vector lacks count as 0. Repeated rows count as
    often as they stand there. Directions in which the vectors do not vary have no
    component, so equal vectors, a single one or an empty table give no rows."""
    rows = vectors.where(finite(F.col("vector"))).select("vec_id", "vector")
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    fit = fit_whitening(rows, scale)
    if fit is None or not len(fit.eigenvalues):
        return rows.sparkSession.createDataFrame([], schema)
    fit = fit._replace(components=fit.components[:, :components], eigenvalues=fit.eigenvalues[:components])
    error, k = _identity_error(rows, fit, scale), len(fit.eigenvalues)

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(pa.chunked_array([batch.column(1)]), len(fit.centre), scale)
            n, each = len(x), np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                pa.array(np.full(n * k, fit.n)),
                pa.array(fit.deviations(x), pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(fit.project(x).ravel()),
                pa.array(np.tile(fit.eigenvalues / fit.trace, n)),
                pa.array(np.full(n * k, error)),
            ], names=[c.split()[0] for c in schema.split(", ")])

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(projected, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, whitened, in 64ths about a high base. A deviation that
    does not fit in 64 bits is null."""
    vector = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + F.lit(1_000_000))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id", F.when(finite(F.col("embedding")), vector).alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
