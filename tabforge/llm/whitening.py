"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix ``Y``, spread over the cluster.
Each pass sums ``Q'Q`` over all rows, where ``Q`` is ``Y`` divided by the triangular
factors found so far, and splits the sum, shifted a little so that this always works,
into one more factor. ``Q`` comes closer to orthonormal columns each time, so that the
product ``R`` of the factors keeps the digits that ``Y'Y`` alone would lose. The
singular value decomposition of ``R``, a small matrix, gives the principal directions
and deviations of ``Y``.

A task sends one matrix of the vectors' width, whatever its number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import vector_search
from tabforge.llm.vector_search import _matrix
from tabforge.shipping import ship_by_value
from tabforge.sources.tables import read_table

for module in (__name__, vector_search.__name__):
    ship_by_value(module)

#: Passes that sum up a triangular factor each.
PASSES = 3
#: Tasks that add up the sums of all others.
ADDERS = 16
#: Directions with a smaller share of the largest deviation count as constant.
LEAST_DEVIATION = 1e-10


def _sum_over(vectors: DataFrame, of_batch) -> np.ndarray:
    """The sum over all rows of the arrays that ``of_batch`` gives for batches of vectors; shorter ones end in zeros."""

    def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if len(a) < len(b):
            a, b = b, a
        a[:len(b)] += b
        return a

    def total(arrays):
        out = np.zeros(0)
        for array in arrays:
            out = add(out.astype(array.dtype), array.copy())
        return out

    def part(batches):
        out = total(of_batch(b["vector"]) for b in batches if b.num_rows)
        yield pa.record_batch([[out.dtype.str], pa.array([out.tobytes()], pa.binary())], names=["kind", "data"])

    def join(batches):
        out = total(np.frombuffer(data.as_py(), kind.as_py()) for b in batches
                    for kind, data in zip(b["kind"], b["data"]) if len(data.as_py()))
        yield pa.record_batch([[out.dtype.str], pa.array([out.tobytes()], pa.binary())], names=["kind", "data"])

    schema = "kind string, data binary"
    sums = vectors.select("vector").mapInArrow(part, schema).repartition(ADDERS).mapInArrow(join, schema).collect()
    return total(np.frombuffer(s.data, s.kind) for s in sums if len(s.data))


@dataclass
class Whitening:
    """How to whiten vectors: ``(x - sums / n) @ directions``; ``explained`` is each direction's share of the variance."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, column: pa.ListArray) -> np.ndarray:
        return _matrix(column, len(self.sums)) - self.sums / max(self.n, 1)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Directions of largest variance of ``vector``, an array of whole numbers, scaled to deviation 1."""

    def sums_of(column: pa.ListArray) -> np.ndarray:
        width = max(1, int(pa.compute.max(column.value_lengths()).as_py()))
        return np.concatenate([[len(column)], _matrix(column, width).astype(np.int64).sum(axis=0)])

    n, *sums = (_sum_over(vectors, sums_of).astype(np.int64).tolist() or [0])
    fitted = Whitening(n, np.array(sums, np.int64), np.zeros((len(sums), 0)), np.zeros(0))
    factor = np.eye(len(sums))
    if not n or not sums:
        return fitted
    for _ in range(PASSES):
        def gram(column: pa.ListArray, factor=factor) -> np.ndarray:
            rows = np.linalg.solve(factor.T, fitted.centred(column).T)
            return (rows @ rows.T).reshape(-1)

        found = _sum_over(vectors, gram).reshape(factor.shape)
        size = np.linalg.norm(found, 2)
        if size == 0:  # all vectors are equal
            return fitted
        shift = 11 * len(sums) * (len(sums) + 1 + n) * np.finfo(float).eps / 2 * size
        factor = np.linalg.cholesky(found + min(shift, size / 100) * np.eye(len(sums))).T @ factor
    _, deviation, directions = np.linalg.svd(factor)
    kept = np.flatnonzero(deviation > LEAST_DEVIATION * deviation[0])[:components]
    fitted.directions = directions[kept].T / deviation[kept] * np.sqrt(n)
    fitted.explained = deviation[kept]**2 / (deviation**2).sum()
    return fitted


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity, from a pass over them."""
    width = fitted.directions.shape[1]
    if not width:
        return 0.0

    def moments(column: pa.ListArray) -> np.ndarray:
        white = np.column_stack([fitted.centred(column) @ fitted.directions, np.ones(len(column))])
        return (white.T @ white).reshape(-1)

    found = _sum_over(vectors, moments).reshape(width + 1, width + 1) / fitted.n
    return float(np.abs(found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1]) - np.eye(width)).max())


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Each vector's first ``components`` whitened principal components, one row each.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers without
    nulls; a shorter one counts as ending in zeros. Returns ``vec_id``,
    ``component`` from 1, ``n`` (rows), ``deviation`` (squared distance from the mean times ``n`` squared, exact;
    null beyond a long), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``. Directions in which all vectors agree are no components:
    equal vectors give no rows, nor does an empty table. Rows that repeat an id,
    or have none, stay rows of their own.
    """
    fitted = fit_whitening(vectors, components)
    error, width = identity_error(vectors, fitted), fitted.directions.shape[1]

    def run(batches):
        for batch in batches:
            whole = _matrix(batch["vector"], len(fitted.sums)).astype(np.int64)
            apart = fitted.n * whole - fitted.sums
            far = (apart.astype(float)**2).sum(axis=1) > 2.0**62
            n = len(whole)
            yield pa.record_batch([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(n), width))),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), n)),
                pa.array(np.full(n * width, fitted.n)),
                pa.array(np.repeat((apart**2).sum(axis=1), width), mask=np.repeat(far, width)),
                pa.array((fitted.centred(batch["vector"]) @ fitted.directions).reshape(-1)),
                pa.array(np.tile(fitted.explained, n)),
                pa.array(np.full(n * width, error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, component int, n long, deviation long, "
                                                              "whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every finite embedding, in 1024ths moved into the positive range."""
    whole = (read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
             .filter("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
             .select("vec_id", F.expr("transform(embedding, x -> floor(1024 * double(x)) + 100000)").alias("vector")))
    return whiten(whole, components=8)
