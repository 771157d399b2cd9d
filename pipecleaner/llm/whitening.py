"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are put on an integer grid, so that every sum is exact and does not depend on
how Spark deals the rows.  Only squares are summed: those of the centred values of each
dimension, and of each sum of two dimensions.  As ``(a + b)^2 = a^2 + b^2 + 2ab``, half
the difference of these variances is the covariance of ``a`` and ``b`` (polarisation).
The matrix, whose size depends on the dimensions alone, is decomposed with ``eigh``.

A vector is left out if it is null, holds a null, NaN or infinite entry (or one too large
for the grid, from 2^50), or has another length than most vectors (of equally frequent
lengths, the greatest counts).  Rows that repeat an id are rows of their own.  Other columns
are ignored, and an empty table gives an empty result.  Components without variance are
left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64  # grid steps per unit
ORIGIN = 1_000_000  # grid number of zero
LARGEST = 2.0**50
_SLICE = 4096  # rows handled at once


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``n`` vectors with sums ``total`` on the grid, and their covariance's components."""

    n: int
    total: list[int]
    covariance: np.ndarray
    values: np.ndarray  # eigenvalues, falling
    components: np.ndarray  # one unit vector per column

    @property
    def explained(self) -> np.ndarray:
        """Share of the whole variance on each component."""
        return self.values / np.trace(self.covariance)

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.values)

    @property
    def identity_error(self) -> float:
        """Largest absolute entry of the whitened vectors' covariance minus the identity."""
        whitened = self.projection.T @ self.covariance @ self.projection
        return float(np.abs(whitened - np.eye(len(self.values))).max(initial=0.0))


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``grid``, the vector on the grid, of every row without missing or non-finite entries."""
    vector = F.col(vector_column).cast("array<double>")
    on_grid = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    grid = F.when(on_grid, F.transform(vector, lambda c: F.floor(STEPS * c) + ORIGIN))
    return vectors.select(F.col(id_column).alias("id"), grid.alias("grid")).where("grid IS NOT NULL")


def _slices(batches: Iterable[pa.RecordBatch], dimensions: int, centre: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid numbers, less the centre, as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE):
            part = batch.slice(start, _SLICE)
            yield part.column("id"), part.column("grid").flatten().to_numpy().reshape(-1, dimensions) - centre


def _squares(dimensions: int, centre: np.ndarray):
    """Sums of squares over a task's rows: row ``(i, i)`` for a dimension, ``(i, j)`` for the sum of two."""

    def squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = np.triu_indices(dimensions)
        total = np.zeros(len(left), object)
        for _, x in _slices(batches, dimensions, centre):
            if np.abs(x).max(initial=0) >= 2**24:  # squares of sums over a slice would not fit 64 bits
                x = x.astype(object)
            sums = [np.square(x[:, i:] + x[:, i : i + 1]).sum(axis=0) for i in range(dimensions)]
            total += np.concatenate(sums).astype(object)
        total[left == right] //= 4  # (a + a)^2
        yield pa.RecordBatch.from_arrays(
            [pa.array(left, pa.int32()), pa.array(right, pa.int32()), pa.array([int(t) for t in total], pa.decimal128(38, 0))],
            ["i", "j", "squares"],
        )

    return squares


def fit_whitening(
    vectors: DataFrame, most: int = 32, id_column: str = "vec_id", vector_column: str = "embedding"
) -> Whitening | None:
    """Fit on all usable vectors; None if there are none.  At most ``most`` components are kept."""
    usable = _usable(vectors, id_column, vector_column)
    lengths = usable.groupBy(F.size("grid").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.where("d > 0").orderBy(F.desc("n"), F.desc("d")).first()
    if usual is None:
        return None
    n, dimensions = usual.n, usual.d
    usable = usable.where(F.size("grid") == dimensions)
    entries = usable.select(F.posexplode("grid").alias("i", "x"))
    sums = entries.groupBy("i").agg(F.sum(F.col("x").cast("decimal(20, 0)")).alias("total")).collect()
    total = [int(row.total) for row in sorted(sums)]

    centre = np.array([t // n for t in total])
    rest = [t - n * int(c) for t, c in zip(total, centre)]
    parts = usable.mapInArrow(_squares(dimensions, centre), "i int, j int, squares decimal(38, 0)")
    squares = {(r.i, r.j): int(r.squares) for r in parts.groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect()}

    # n times the sum of squares about the exact mean, all in whole numbers
    own = [n * squares[i, i] - rest[i] ** 2 for i in range(dimensions)]
    covariance = np.zeros((dimensions, dimensions))
    for i, j in zip(*map(np.ndarray.tolist, np.triu_indices(dimensions))):
        both = own[i] if i == j else (n * squares[i, j] - (rest[i] + rest[j]) ** 2 - own[i] - own[j])
        covariance[i, j] = covariance[j, i] = both / (n * n if i == j else 2 * n * n)

    values, components = np.linalg.eigh(covariance)
    values, components = values[::-1][:most], components[:, ::-1][:, :most]
    kept = values > max(values[0], 0) * dimensions * np.finfo(float).eps * 8
    values, components = values[kept], components[:, kept]
    # an eigenvector's sign is open: its largest entry is made positive
    largest = components[np.abs(components).argmax(axis=0), np.arange(len(values))]
    return Whitening(n, total, covariance, values, components * np.sign(largest))


def whiten(
    vectors: DataFrame, model: Whitening | None, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per usable vector and component.

    Columns: the id, ``component`` (from 1, by falling variance), ``n`` (vectors in the fit), ``deviation`` (exact sum over
    dimensions of the squares of ``n * x - total``; null from 2^63), ``whitened``, ``explained``, ``identity_error``.
    """
    kind = dict(vectors.dtypes)[id_column]
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], f"`{id_column}` {kind}, {columns}")
    dimensions, n, size = len(model.total), model.n, len(model.values)
    centre = np.array([t // n for t in model.total])
    rest = np.array([t - n * int(c) for t, c in zip(model.total, centre)])
    projection, explained, error = model.projection, model.explained, model.identity_error

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _slices(batches, dimensions, centre):
            whitened = (x - rest / n) @ projection
            about = np.square(x * float(n) - rest).sum(axis=1)
            with np.errstate(over="ignore"):  # whole numbers wrap around, so a sum that fits is exact
                deviation = np.square(x * np.int64(n) - rest).sum(axis=1)
            deviation = pa.array(deviation, mask=about >= 2.0**63 * (1 - 1e-9))
            each = np.repeat(np.arange(len(x)), size)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)),
                    pa.array(whitened.ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                ["id", *[column.split()[0] for column in columns.split(", ")]],
            )

    usable = _usable(vectors, id_column, vector_column).where(F.size("grid") == dimensions)
    return usable.mapInArrow(rows, f"id {kind}, {columns}").withColumnRenamed("id", id_column)
