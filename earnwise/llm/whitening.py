"""Whitening of embeddings by shifted CholeskyQR.

The centred rows are made orthogonal in a few passes. Each pass sums the products of all columns (the Gram
matrix), takes its Cholesky factor R and multiplies the rows by R's inverse. A small shift keeps the first
factor defined however unlike the columns' scales are; later passes remove what the shift and rounding left. The
product of all factors is a small triangular matrix with the singular values of the whole table. Only Gram
matrices leave the tasks, and they are added up in steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.llm.vectors import whole_numbers
from earnwise.session import cut_lineage, release

COMPONENTS = 16
PASSES = 6
# Matrices that one task adds up.
FAN_IN = 16
SCALE, OFFSET = 64, 1_000_000
NAMES = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


@dataclass
class Whitening:
    """Means, unit components (one a column) with their eigenvalues, by falling eigenvalue, and the trace.

    ``identity_error`` is the largest entry by which the covariance of the whitened rows misses the identity.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components / np.sqrt(self.eigenvalues))


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` numbers, one row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def added_up(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(rows)`` over all blocks of rows of the column ``vector``."""

    def as_row(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, total.size], pa.int32()), pa.array(total.ravel()))], ["sums"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (of(as_matrix(b.column(0), width).astype(np.float64)) for b in batches if len(b))
        if (total := next(parts, None)) is not None:
            yield as_row(sum(parts, total))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (as_matrix(b.column(0).slice(i, 1), size).sum(axis=0) for b in batches for i in range(len(b)))
        if (total := next(parts, None)) is not None:
            yield as_row(sum(parts, total))

    shape = of(np.zeros((1, width))).shape
    size = int(np.prod(shape))
    sums, tasks = vectors.select("vector").mapInArrow(summed, "sums array<double>"), vectors.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        sums = sums.repartition(tasks).mapInArrow(merged, "sums array<double>")
    return np.array(sums.first()["sums"]).reshape(shape)


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of ``gram`` with ``shift`` on its diagonal, or more where it has none."""
    least = np.finfo(float).eps * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the column ``vector``: lists of finite numbers, all of one length.

    Repeated rows count as often as they occur. Directions in which the rows don't differ have no component.
    None if no two rows differ. The table is read about six times, so it should be a stored one.
    """
    if (first := vectors.first()) is None or not first["vector"]:
        return None
    # Sums are taken around one of the rows, so that large means don't cost precision.
    origin = np.array(first["vector"], float)
    width = len(origin)
    sums = added_up(vectors, width, lambda x: np.append((x - origin).sum(axis=0), len(x)))
    rows = int(sums[-1])
    mean = origin + sums[:-1] / rows
    factor = inverse = np.eye(width)
    trace = 0.0
    for turn in range(PASSES):
        gram = added_up(vectors, width, lambda x, by=inverse: (q := (x - mean) @ by).T @ q)
        if turn == 0:
            trace = np.trace(gram) / rows
            if trace <= 0:
                return None
        elif np.abs(gram - np.eye(width)).max() < 1e-13 * width:
            break
        # The usual bound for the shift, which is far too careful for long tables.
        shift = min(11 * width * (rows + width + 1) * np.finfo(float).eps, 1e-8) * np.linalg.norm(gram, 2)
        r = cholesky(gram, 0.0 if turn else shift)
        factor, inverse = r @ factor, inverse @ np.linalg.inv(r)
    _, singular, right = np.linalg.svd(factor)
    values, unit = singular**2 / rows, right.T
    scale = unit / np.sqrt(values)
    # Where the rows don't differ, only rounding is left, and its variance isn't that of the component.
    rounding = (8 * np.finfo(float).eps * (np.abs(mean).max() + np.sqrt(trace))) ** 2
    spread = added_up(vectors, width, lambda x: (y := (x - mean) @ scale).T @ y) / rows
    kept = np.flatnonzero((values > rounding) & (np.abs(np.diag(spread) - 1) < 0.5))[:components]
    error = np.abs(spread[np.ix_(kept, kept)] - np.eye(len(kept))).max(initial=0)
    return Whitening(rows, mean, unit[:, kept], values[kept], float(trace), float(error))


def whole_vector(vector: str) -> Column:
    """A float vector on a grid of 1/64, as positive whole numbers; null if a component is null or not finite."""
    return F.transform(whole_numbers(vector, SCALE), lambda x: x + OFFSET)


def squared_deviations(vectors: np.ndarray, rows: int, sums: list[int]) -> list[int | None]:
    """Exactly, for each vector x, the sum of (rows * x - sums)^2 over its components; null beyond 64 bits."""
    whole = np.array([s // rows for s in sums])
    gaps, rest = vectors - whole, np.array([s % rows for s in sums])
    # Python's own integers take over where 64 bits could overflow.
    if vectors.shape[1] * (rows * (int(np.abs(gaps).max(initial=0)) + 1)) ** 2 >= 1 << 63:
        gaps, rest = gaps.astype(object), rest.astype(object)
    return [x if x < 1 << 63 else None for x in ((gaps * rows - rest) ** 2).sum(axis=1).tolist()]


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 strongest components, one row for each; the distinct vectors are fitted.

    Embeddings that are null or hold null or infinite numbers are left out.
    """
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_vector("embedding").alias("vector"))
    stored = stored.filter(F.size("vector") > 0)
    distinct = cut_lineage(stored.select("vector").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct)
    totals = distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    sums = [r["total"] for r in totals]
    release(distinct)

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if fit and len(batch):
                vectors = as_matrix(batch.column(1), len(sums))
                values = fit.apply(vectors)
                n, k = values.shape
                row = pa.array(np.repeat(np.arange(n), k))
                columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), n), np.full(n * k, fit.rows)]
                more = [values.ravel(), np.tile(fit.eigenvalues / fit.trace, n), np.full(n * k, fit.identity_error)]
                deviation = pa.array(squared_deviations(vectors, fit.rows, sums), pa.int64()).take(row)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *map(pa.array, columns), deviation, *map(pa.array, more)], NAMES)

    return stored.mapInArrow(along, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
