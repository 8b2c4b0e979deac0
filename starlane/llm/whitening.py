"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors form a tall matrix that never leaves the cluster. Each
pass multiplies its rows by their own transpose into one small square matrix
(the Gram matrix), whose Cholesky factor turns the next pass's rows, through a
triangular solve, into ever closer to orthogonal ones. The product of the
factors has the matrix's singular values and right singular vectors, and those
are the whitening components. The first factor is shifted by a tiny multiple
of the identity, so that it exists for dependent columns too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.session import materialize

PASSES = 3


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned; its size depends on the vectors' length alone."""

    rows: int                # distinct vectors
    sums: list[int]          # their exact sum in each dimension
    directions: np.ndarray   # one column for each component
    variances: np.ndarray    # along each component, falling
    total_variance: float
    identity_error: float    # largest entry of the whitened covariance minus the identity

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return grid - np.array([s / self.rows for s in self.sums])

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.directions / np.sqrt(self.variances)

    def deviation(self, grid: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times rows squared, exact; None beyond 64 bits."""
        largest = float(np.abs(grid).max(initial=0)) * self.rows + max(map(abs, self.sums), default=0)
        exact = np.int64 if largest ** 2 * len(self.sums) < 2 ** 62 else object
        apart = grid.astype(exact) * self.rows - np.array(self.sums, exact)
        return [int(d) if d < 2 ** 63 else None for d in (apart * apart).sum(axis=1)]


def on_grid(vectors: DataFrame, column: str, steps: int = 256) -> DataFrame:
    """Replace ``column`` by whole numbers of 1/``steps``, rounded down, and drop rows that have none.

    Rows whose vector is null or holds a null, NaN or infinite entry go. A
    vector shorter than the longest one is filled up with zeros.
    """
    usable = vectors.where(F.col(column).isNotNull() & F.forall(column, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")), F.lit(False))))
    width = usable.agg(F.max(F.size(column))).first()[0] or 0
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * steps))
    return usable.withColumn(column, F.concat(whole, F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(column))))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _exact_sums(grid: DataFrame, width: int) -> list[int]:
    """The sum of each dimension, from upper and lower halves that cannot overflow 64 bits."""
    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0))
            total += (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"at": range(width), "upper": total[0], "lower": total[1]})

    parts = grid.mapInArrow(halves, "at bigint, upper bigint, lower bigint").groupBy("at").agg(F.sum("upper"), F.sum("lower"))
    return [(upper << 32) + lower for _, upper, lower in sorted(parts.collect())]


def _gram(grid: DataFrame, width: int, rows_from) -> np.ndarray:
    """Sum over all vectors of each row ``rows_from(vectors)`` times itself, ``width`` squared numbers."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = rows_from(_matrix(batch.column(0)))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"at": range(width), "line": list(total)})

    lines = grid.mapInArrow(products, "at bigint, line array<double>").groupBy("at").agg(
        F.array(*[F.sum(F.col("line")[i]) for i in range(width)]).alias("line"))
    return np.array([line for _, line in sorted(lines.collect())])


def fit_whitening(grid: DataFrame, column: str, components: int) -> Whitening | None:
    """Learn up to ``components`` whitening components from the distinct vectors of ``on_grid`` rows.

    Directions in which the vectors do not vary have no component, so there
    can be fewer. None for a table without rows or with vectors of no length.
    """
    distinct = materialize(grid.select(column).distinct(), "distinct-vectors")
    rows, width = distinct.agg(F.count("*"), F.max(F.size(column))).first()
    if not width:
        return None
    sums = _exact_sums(distinct, width)
    mean = np.array([s / rows for s in sums])
    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        columns = (x - mean).T
        for factor in factors:
            columns = np.linalg.solve(factor.T, columns)
        return columns.T

    total = 0.0
    for turn in range(PASSES):
        gram = _gram(distinct, width, orthogonalised)
        total = total or float(np.trace(gram))
        shift = np.finfo(float).eps * max(float(np.trace(gram)), np.finfo(float).tiny) * (11 * width if turn == 0 else 1)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
    composed = np.linalg.multi_dot([np.eye(width), *reversed(factors)])
    _, singular, right = np.linalg.svd(composed)
    varying = int((singular ** 2 > total * width * 1e-14).sum())
    kept = min(components, varying)
    model = Whitening(rows, sums, right[:kept].T, singular[:kept] ** 2 / rows, total / rows, 0.0)
    if not kept:
        return model
    error = np.abs(_gram(distinct, kept, model.whiten) / rows - np.eye(kept)).max()
    return Whitening(rows, sums, model.directions, model.variances, model.total_variance, float(error))


def whiten_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 4,
                   steps: int = 256) -> DataFrame:
    """Whitened coordinates of every vector: uncorrelated, with variance 1 over the distinct vectors.

    Returns ``key`` and, per component from 1, the model's number of distinct
    vectors ``n``, the vector's ``deviation`` (see ``Whitening.deviation``),
    ``whitened``, the share of variance ``explained`` and ``identity_error``.
    Null, NaN and infinite entries drop a row (``on_grid``); repeated vectors
    count once in the fit and are all returned; other columns are ignored; an
    empty table, or one whose vectors are all equal, gives no rows.
    """
    schema = (f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, "
              "whitened double, explained double, identity_error double")
    grid = on_grid(vectors.select(key, column), column, steps)
    model = fit_whitening(grid, column, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    kept = len(model.variances)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            x = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype="int32"), len(x))),
                pa.array(np.full(len(each), fitted.rows)),
                pa.array(fitted.deviation(x), pa.int64()).take(pa.array(each)),
                pa.array(fitted.whiten(x).ravel()),
                pa.array(np.tile(fitted.variances / fitted.total_variance, len(x))),
                pa.array(np.full(len(each), fitted.identity_error)),
            ], names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(coordinates, schema)
