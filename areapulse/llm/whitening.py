"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X.  From a random direction, the
method alternates between X times a right vector and X transposed times a left
vector, and makes each new vector orthogonal to all before it.  In these bases X
is a small bidiagonal matrix, whose singular values and vectors give the
components and their deviations.

A left vector has an entry for each row of X.  It is a combination of X's
columns, so only the combination's factors are kept: tasks work its entries out
from their rows when they multiply, and one pass over the rows does both
products of a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from areapulse.llm.common import map_batches
from areapulse.llm.vectors import matrix, whole_vectors
from areapulse.session import state_dir

SEED = 11
#: Vectors in a stored block.
BLOCK_ROWS = 1_024
#: Squared lengths and lengths below these shares of the largest are rounding errors.
NO_SQUARE, NO_LENGTH = 1e-13, 1e-12


class Whitening(NamedTuple):
    count: int  # of distinct vectors
    sums: np.ndarray  # per dimension, exact
    components: np.ndarray  # one unit vector per row, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # each variance as a share of all
    identity_error: float  # largest entry by which the whitened vectors' covariance differs from the identity


def largest_components(
    product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors and singular values of X, the ``wanted`` largest.

    ``product(w)`` is X transposed times (X times w).  There are fewer results
    if X has a lower rank.  The steps end when the wanted vectors have converged, at the latest
    when there is one for each dimension.
    """
    draw = np.random.default_rng(SEED)
    right, left, images = (np.empty((0, size)) for _ in range(3))  # images: X transposed times the left vectors
    diagonal, above = [], []
    following = draw.standard_normal(size)
    following /= np.linalg.norm(following)
    while True:
        v = following
        right = np.vstack([right, v])
        factors, image = v, product(v)
        for _ in range(2):  # a second time for what rounding leaves
            along = images @ factors
            factors, image = factors - along @ left, image - along @ images
        square, longest = factors @ image, max([*diagonal, *above, 0.0])
        length = np.sqrt(square) if square > NO_SQUARE * longest**2 and square > 0 else 0.0
        diagonal.append(length)
        left = np.vstack([left, factors / length if length else 0 * v])
        images = np.vstack([images, image / length if length else 0 * v])

        small_left, values, small_right = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        following = images[-1] - length * v
        for _ in range(2):
            following = following - (right @ following) @ right
        length = np.linalg.norm(following)
        closed = length <= NO_LENGTH * values[0]  # nothing leads out of the directions seen so far
        missed = length * np.abs(small_left[-1, :wanted]).max()
        if len(right) == size or not closed and len(right) >= wanted and missed <= np.finfo(float).eps * values[0]:
            found = values[:wanted] > NO_LENGTH**0.5 * values[0]
            return (small_right[:wanted] @ right)[found], values[:wanted][found]
        if closed:
            following, length = draw.standard_normal(size), 0.0
            for _ in range(2):
                following = following - (right @ following) @ right
        above.append(length)
        following = following / np.linalg.norm(following)


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors of a one-column table as stored blocks of bytes, which many passes can read."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(0), size)
            blocks = [rows[i : i + BLOCK_ROWS].tobytes() for i in range(0, len(rows), BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["block"])

    path = state_dir(vectors.sparkSession, "whitening")
    map_batches(vectors, pack, "block binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _total(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks, added up in the tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    return sum(np.frombuffer(r["total"], kind) for r in map_batches(blocks, add, "total binary").collect())


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening | None:
    """Fit on a table with one column of distinct whole vectors; None if there is no variance."""
    blocks = _packed(vectors, size)
    *sums, count = np.atleast_1d(_total(blocks, size, lambda x: np.append(x.sum(axis=0), len(x)), np.int64)).tolist()
    if count < 2:
        return None
    mean = np.array(sums) / count

    def product(factors: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred @ factors) @ centred

        return _total(blocks, size, part)

    found, deviations = largest_components(product, size, min(components, size))
    variances = deviations**2 / count

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        whitened = centred @ (found.T / np.sqrt(variances))
        return np.append(whitened.T @ whitened, np.square(centred).sum())

    *covariance, trace = _total(blocks, size, spread) / count
    error = np.abs(np.reshape(covariance, (len(found), -1)) - np.eye(len(found))).max()
    return Whitening(count, np.array(sums), found, variances, variances / trace, float(error))


def squared_deviations(x: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """Per row, the exact sum of (count * entry - sum of its dimension) squared; None if a long can't hold it."""
    largest = count * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
    fits = x.shape[1] * largest**2 < 1 << 63
    found = np.square(count * (x if fits else x.astype(object)) - sums).sum(axis=1).tolist()
    return [s if s < 1 << 63 else None for s in found]


def whiten(rows: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each row's coordinates on the largest components, scaled to variance 1.

    Returns the key, ``component`` (from 1), ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error`` for every row and component.  The fit
    takes each distinct vector once, so copies don't pull the components towards
    them, but every row comes back, those with repeated or null keys too.
    Vectors that can't be used (see ``whole_vectors``) have no result.  There are
    fewer components if the vectors have fewer dimensions or vary in fewer
    directions, and no rows if they don't vary at all.  ``deviation`` is null where
    it is too large for a long.
    """
    fields = [
        StructField("component", IntegerType()), StructField("n", LongType()), StructField("deviation", LongType()),
        *(StructField(name, DoubleType()) for name in ("whitened", "explained", "identity_error")),
    ]
    schema = StructType([rows.schema[key], *fields])
    usable, size = whole_vectors(rows.select(key, vector), vector)
    fitted = fit_whitening(usable.select(vector).distinct(), size, components) if size else None
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, found, variances, explained, error = shared.value
        k = len(found)
        for batch in batches:
            x = matrix(batch.column(1), size)
            n = len(x)
            columns = [
                np.tile(np.arange(1, k + 1, dtype=np.int32), n),
                np.full(n * k, count),
                pa.array([s for s in squared_deviations(x, count, sums) for _ in range(k)], pa.int64()),
                ((x - sums / count) @ (found.T / np.sqrt(variances))).ravel(),
                np.tile(explained, n),
                np.full(n * k, error),
            ]
            keys = batch.column(0).take(pa.array(np.repeat(np.arange(n), k)))
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns)], names=schema.names)

    return map_batches(usable, project, schema)
