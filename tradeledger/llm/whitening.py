"""Whitening vectors: uncorrelated components of unit variance, strongest first.

The covariance is never decomposed as such. Pivoted Cholesky turns the centred scatter into a triangular
factor, and one-sided Jacobi rotates the factor's columns until they are orthogonal: their squared norms
are then the eigenvalues, and the columns at unit length the components. Small eigenvalues keep their digits
that way.

Only sums over all vectors leave the tasks. What reaches the driver has the size of the covariance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.sources import stage

#: Entries further from zero than this, in steps, count as this far.
_FARTHEST = 2.0 ** 52
_EPS = float(np.finfo(np.float64).eps)


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor`` (lower triangular, a column for each rank) and ``order``, such that factor @ factor.T is
    the positive semidefinite ``matrix`` with rows and columns in that order."""
    rest = np.array(matrix, dtype=np.float64)
    size = len(rest)
    order = np.arange(size)
    factor = np.zeros((size, size))
    negligible = size * _EPS * max(rest.diagonal().max(initial=0.0), 0.0)
    for k in range(size):
        pivot = k + int(rest.diagonal()[k:].argmax())
        if rest[pivot, pivot] <= negligible:
            return factor[:, :k], order
        for rows in (rest, rest.T, factor, order):
            rows[[k, pivot]] = rows[[pivot, k]]
        factor[k, k] = np.sqrt(rest[k, k])
        factor[k + 1:, k] = rest[k + 1:, k] / factor[k, k]
        rest[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal (one-sided Jacobi). Each step rotates
    disjoint pairs of columns at once; a sweep meets every pair."""
    columns = np.array(factor, dtype=np.float64)
    if columns.shape[1] % 2:
        columns = np.hstack([columns, np.zeros((len(columns), 1))])
    number = columns.shape[1]
    table = np.arange(number)
    for _ in range(sweeps):
        turned = False
        for _ in range(max(number - 1, 0)):
            p, q = table[:number // 2], table[:number // 2 - 1:-1]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > 4 * _EPS * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                zeta = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
                cosine = 1 / np.hypot(1.0, tangent)
                sine = cosine * tangent
                a, b = a[:, turn], b[:, turn]
                columns[:, p[turn]], columns[:, q[turn]] = cosine * a - sine * b, sine * a + cosine * b
            table[1:] = np.roll(table[1:], 1)
        if not turned:
            break
    return columns[:, :factor.shape[1]] if not columns[:, factor.shape[1]:].any() else columns


def eigen(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    factor, order = pivoted_cholesky(covariance)
    columns = orthogonal_columns(factor)
    norms = np.sqrt((columns * columns).sum(axis=0))
    best = np.argsort(-norms, kind="stable")[:factor.shape[1]]
    vectors = np.zeros((len(order), len(best)))
    vectors[order] = columns[:, best] / norms[best]
    return norms[best] ** 2, vectors


@dataclass
class Whitening:
    """``n`` vectors with these exact ``sums`` were fitted; ``trace`` is their whole variance. The columns
    of ``components`` are unit vectors with the variances ``values``."""
    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Points minus the mean. Its whole part goes first, in integers, so that no digit is lost."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        part = np.array([s % self.n / self.n for s in self.sums])
        return (points - whole).astype(np.float64) - part

    def deviations(self, points: np.ndarray) -> list[int]:
        """The sum of (n * point - sums) squared for each point, exactly."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        part = np.array([s % self.n for s in self.sums], dtype=np.int64)
        near = points - whole
        most = int(np.abs(near).max(initial=0))
        if len(part) * most * max(most, self.n) >= 1 << 62:
            near, part = near.astype(object), part.astype(object)
        squares, products = (near * near).sum(axis=1).tolist(), (near * part).sum(axis=1).tolist()
        rest = sum(int(p) ** 2 for p in part)
        return [self.n ** 2 * s - 2 * self.n * p + rest for s, p in zip(squares, products)]

    def whitened(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ (self.components / np.sqrt(self.values))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(points: DataFrame, width: int) -> tuple[int, list[int]]:
    """How many points there are, and their exact sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = [0] * width, 0
        for rows in _matrices(batches, width):
            high, low = (rows >> 20).sum(axis=0).tolist(), (rows & (1 << 20) - 1).sum(axis=0).tolist()
            sums = [s + (h << 20) + l for s, h, l in zip(sums, high, low)]
            n += len(rows)
        yield pa.RecordBatch.from_pydict({"at": list(range(-1, width)), "total": [str(n), *map(str, sums)]})

    found = (points.mapInArrow(add, "at long, total string")
             .groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    totals = {row["at"]: int(row["total"]) for row in found}
    return totals.get(-1, 0), [totals.get(k, 0) for k in range(width)]


def _covariance(points: DataFrame, width: int, mapped: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance (divisor n) of the mapped points. They should be centred; what is left of a mean is
    taken out too. Each task adds up its own points, and the sums are added entry by entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products: np.ndarray | None = None
        for rows in _matrices(batches, width):
            # A column of ones adds up the count and the sums along with the products.
            rows = np.column_stack([np.ones(len(rows)), mapped(rows)])
            products = rows.T @ rows if products is None else products + rows.T @ rows
        if products is not None:
            yield pa.RecordBatch.from_pydict({"row": list(range(len(products))), "entries": products.tolist()})

    found = (points.mapInArrow(add, "row long, entries array<double>")
             .select("row", F.posexplode("entries").alias("column", "entry"))
             .groupBy("row", "column").agg(F.sum("entry").alias("entry")).toPandas())
    size = int(found["row"].max()) + 1
    sums = np.zeros((size, size))
    sums[found["row"], found["column"]] = found["entry"]
    sums = (sums + sums.T) / 2
    mean = sums[0, 1:] / sums[0, 0]
    return sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)


def in_steps(vectors: DataFrame, vector: str = "embedding", steps: int = 256) -> DataFrame:
    """``vectors`` with a column _point: the entries in whole steps of 1 / ``steps``, rounded down. Rows
    whose vector is null, empty or holds null or non-finite entries are left out."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    odd = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd)
            .withColumn("_point", F.transform(entries, lambda c: F.floor(F.greatest(
                F.least(c * steps, F.lit(_FARTHEST)), F.lit(-_FARTHEST))).cast("long"))))


def fit(points: DataFrame, width: int, components: int) -> Whitening | None:
    """Fits the whitening to a stored table of different points (one column, arrays of ``width``)."""
    n, sums = _totals(points, width)
    if not n:
        return None
    model = Whitening(n, sums, 0.0, np.empty(0), np.empty((width, 0)))
    covariance = _covariance(points, width, model.centred)
    values, vectors = eigen(covariance)
    model.trace, model.values, model.components = float(covariance.trace()), values[:components], vectors[:, :components]
    if len(model.values):
        spread = _covariance(points, width, model.whitened)
        model.identity_error = float(np.abs(spread - np.eye(len(spread))).max())
    return model


def whiten(vectors: DataFrame, vector: str = "embedding", id: str = "vec_id", *,
           components: int = 4, steps: int = 256) -> DataFrame:
    """One row for each vector and component: id, component (from 1), n, deviation (decimal), whitened,
    explained and identity_error.

    Entries are taken in whole steps (``in_steps``), and equal vectors count once in the fit. ``deviation`` is n
    squared times the squared distance from the mean, exactly (null beyond 38 digits). ``explained`` is the
    component's share of the variance; ``identity_error`` tells how far the fitted vectors' covariance is
    from the identity after whitening.

    Repeated rows all come back. Where vectors differ in length, only those of the most common length count (the
    longer at a tie). Vectors that vary in fewer than ``components`` directions have only so many; without
    any variance, or without vectors, the result is empty.
    """
    rows = in_steps(vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector")), "vector", steps)
    length = (rows.groupBy(F.size("_point").alias("width")).count()
              .orderBy(F.desc("count"), F.desc("width")).first())
    width = length["width"] if length else 0
    rows = rows.where(F.size("_point") == width).select("id", "_point")
    model = fit(stage(rows.select("_point").distinct(), "points"), width, components) if length else None

    @F.pandas_udf("deviation string, whitened array<double>")
    def scored(points: pd.Series) -> pd.DataFrame:
        matrix = np.stack(points.to_list()) if len(points) else np.empty((0, width), np.int64)
        return pd.DataFrame({"deviation": list(map(str, model.deviations(matrix))),
                             "whitened": list(model.whitened(matrix))})

    names = ("id", "component", "n", "deviation", "whitened", "explained", "identity_error")
    if model is None or not len(model.values):
        kinds = ("int", "long", "decimal(38,0)", "double", "double", "double")
        return rows.where(F.lit(False)).select("id", *[F.lit(None).cast(k).alias(c) for c, k in zip(names[1:], kinds)])
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    return (rows.select("id", scored("_point").alias("found"))
            .select("id", F.col("found.deviation").try_cast("decimal(38,0)").alias("deviation"),
                    F.posexplode("found.whitened").alias("place", "whitened"))
            .select("id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
