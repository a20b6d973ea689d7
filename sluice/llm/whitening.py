"""Whiten embeddings: centred, projected on their leading principal components, with unit variance.

The covariance matrix is never formed. Its products with a few vectors at a time
are summed over all rows by Spark, each row centred before it is multiplied, and
the Jacobi-Davidson method finds the components from such products alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.eigen import EPS, leading_eigenpairs
from sluice.llm.store import stored, with_fields

BLOCK_BYTES = 2 << 20
# Tasks' sums are added in this many tasks before they reach the caller.
_SUMMING_TASKS = 8


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. The mean is ``reference + offset``, kept apart for precision."""

    count: int
    reference: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    # Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.reference) - self.offset

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened rows; their covariance over the fitted vectors is the identity."""
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is neither null nor empty and holds only finite numbers."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(finite & (F.size(column) > 0))


def _matrices(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    rows = max(1, BLOCK_BYTES // (8 * size))
    for start in range(0, len(column), rows):
        yield column.slice(start, rows).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _first_sums(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    sums, count = np.zeros(size), 0
    for batch in batches:
        for rows in _matrices(batch.column(0), size):
            sums, count = sums + rows.sum(axis=0), count + len(rows)
    yield pa.record_batch({"sums": [sums.tobytes()], "n": [count]})


def _shifted(batches: Iterator[pa.RecordBatch], reference: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _matrices(batch.column(0), len(reference)):
            yield pa.record_batch({"block": [(rows - reference).tobytes()]})


def _add(batches: Iterator[pa.RecordBatch], summed: Callable[[np.ndarray], np.ndarray] | None,
         size: int) -> Iterator[pa.RecordBatch]:
    """One row with the sum of ``summed`` over all blocks of a task, or of the blocks themselves."""
    total = None
    for batch in batches:
        for block in batch.column(0):
            rows = np.frombuffer(block.as_buffer())
            part = rows if summed is None else summed(rows.reshape(-1, size)).ravel()
            total = part if total is None else total + part
    if total is not None:
        yield pa.record_batch({"block": [total.tobytes()]})


def _sum_over(blocks: DataFrame, size: int, summed: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    parts = blocks.mapInArrow(partial(_add, summed=summed, size=size), "block binary")
    parts = parts.repartition(_SUMMING_TASKS).mapInArrow(partial(_add, summed=None, size=size), "block binary")
    return sum(np.frombuffer(row.block) for row in parts.collect())


def _product(rows: np.ndarray, offset: np.ndarray, right: np.ndarray) -> np.ndarray:
    rows = rows - offset
    return rows.T @ (rows @ right)


def _squares(rows: np.ndarray, offset: np.ndarray) -> np.ndarray:
    return np.square(rows - offset).sum(axis=0)


def _white_moments(rows: np.ndarray, offset: np.ndarray, scaled: np.ndarray) -> np.ndarray:
    white = (rows - offset) @ scaled
    return np.vstack([white.T @ white, white.sum(axis=0)])


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit on all :func:`usable` vectors, which must have one length; None if there are none.

    There are at most ``components`` components, and fewer if the vectors span
    fewer dimensions: one without variance cannot be scaled to unit variance.
    """
    found = usable(vectors, column).select(F.col(column).cast("array<double>").alias("vector"))
    first = found.first()
    if first is None:
        return None
    size = len(first.vector)
    parts = found.mapInArrow(partial(_first_sums, size=size), "sums binary, n bigint").collect()
    count = sum(part.n for part in parts)
    # Few digits, so that differences to it are exact for whole numbers.
    reference = (sum(np.frombuffer(part.sums) for part in parts) / count).astype(np.float32).astype(float)
    blocks = stored(found.mapInArrow(partial(_shifted, reference=reference), "block binary"), "centred-vectors")
    offset = _sum_over(blocks, size, partial(np.sum, axis=0)) / count
    total = float(_sum_over(blocks, size, partial(_squares, offset=offset)).sum()) / count

    def covariance_times(right: np.ndarray) -> np.ndarray:
        return _sum_over(blocks, size, partial(_product, offset=offset, right=right)).reshape(size, -1) / count

    values, directions = leading_eigenpairs(covariance_times, size, components)
    spread = values > size * EPS * max(total, 0.0)
    values, directions = values[spread], directions[:, spread]
    error = 0.0
    if len(values):
        moments = _sum_over(blocks, size, partial(_white_moments, offset=offset, scaled=directions / np.sqrt(values)))
        moments = moments.reshape(-1, len(values)) / count
        error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())
    return Whitening(count, reference, offset, directions, values, total, error)


def _whitened(batches: Iterator[pa.RecordBatch], column: str, model: Whitening) -> Iterator[pa.RecordBatch]:
    size, width = len(model.reference), len(model.variances)
    for batch in batches:
        rows = [model.apply(part) for part in _matrices(batch.column(column), size)]
        values = np.concatenate(rows).ravel() if rows else np.empty(0)
        white = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * width, pa.int32()), pa.array(values))
        kept = [name for name in batch.schema.names if name != "whitened"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), white], [*kept, "whitened"])


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """Add ``whitened``, an array with one number per component, to all :func:`usable` rows.

    Other rows are left out. A column named ``whitened`` is replaced. Repeated rows
    get equal results. Without a model, which means without a usable vector, no row is left.
    """
    found = usable(vectors, column).drop("whitened")
    if model is None:
        return found.limit(0).withColumn("whitened", F.array().cast("array<double>"))
    return found.mapInArrow(partial(_whitened, column=column, model=model), with_fields(found, "whitened array<double>"))
