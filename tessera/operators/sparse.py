"""Principal components of very wide rows, most of whose features are zero.

A row is two columns: ``values``, an array of numbers, and ``indices``, their 0-based features.
Where ``indices`` is null the row is dense and its values are those of features 0, 1, ...; both
kinds may be mixed. No square matrix of features is ever built: each step sends a few vectors to
the rows and adds up what comes back, so memory grows with the number of features alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.linalg import sign_fixed

#: Vectors held at once on the driver; beyond that the search starts again from the best of them.
MOST_VECTORS = 48


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of each number in a batch."""
    indices, values = batch.column("indices"), batch.column("values")
    lengths = pc.fill_null(pc.list_value_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    feature = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sparse = np.repeat(indices.is_valid().to_numpy(zero_copy_only=False), lengths)
    feature[sparse] = indices.flatten().to_numpy(zero_copy_only=False)
    return row, feature, values.flatten().to_numpy(zero_copy_only=False)


def _dots(batch: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
    """The dot product of each row with each column of ``vectors``."""
    row, feature, value = _entries(batch)
    return np.column_stack([np.bincount(row, value * v[feature], batch.num_rows) for v in vectors.T])


def _plain(rows: DataFrame, *keep: str) -> DataFrame:
    return rows.select(*keep, F.col("indices").cast("array<bigint>").alias("indices"), F.col("values").cast("array<double>").alias("values"))


def _transposed_product(rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """X'X times ``vectors``, with the sum of all rows as a last column."""
    width, count = vectors.shape
    sent = rows.sparkSession.sparkContext.broadcast(vectors)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, width))
        for batch in batches:
            row, feature, value = _entries(batch)
            weights = np.column_stack([_dots(batch, sent.value), np.ones(batch.num_rows)])
            for sums, weight in zip(total, weights.T, strict=True):
                sums += np.bincount(feature, value * weight[row], width)
        met = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(met), *map(pa.array, total[:, met])], ["feature", *(f"s{i}" for i in range(count + 1))])

    names = [f"s{i}" for i in range(count + 1)]
    parts = _plain(rows).mapInArrow(fold, "feature long, " + ", ".join(f"{n} double" for n in names))
    found = parts.groupBy("feature").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    sent.destroy()
    out = np.zeros((width, count + 1))
    out[found["feature"].to_numpy()] = np.column_stack([found[n].to_numpy() for n in names])
    return out


def principal_axes(rows: DataFrame, width: int, k: int = 3, precision: float = 1e-9, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The unit eigenvectors of the rows' sample covariance with the ``k`` largest eigenvalues, as
    columns, and these eigenvalues.

    Block Lanczos: each pass over the rows multiplies a block of vectors by the covariance and adds
    it to the space in which the eigenvectors are sought, until they are off by no more than about
    ``precision``. The entry of largest magnitude of each is positive. Write ``rows`` to a table
    first, as they are read in every pass.
    """
    n, k = rows.count(), min(k, width)
    if n == 0 or k == 0:
        return np.zeros((width, 0)), np.zeros(0)

    def covariance_times(block: np.ndarray) -> np.ndarray:
        product = _transposed_product(rows, block)
        total = product[:, -1]
        return (product[:, :-1] - np.outer(total, total @ block / n)) / max(n - 1, 1)

    size = min(width, k + 5)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, size)))[0]
    space = image = np.zeros((width, 0))
    while True:
        product = covariance_times(block)
        space, image = np.hstack([space, block]), np.hstack([image, product])
        inner = space.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        largest = max(values[0], np.finfo(float).tiny)
        off = np.linalg.norm(image @ turn[:, :k] - (space @ turn[:, :k]) * values[:k], axis=0)
        # An eigenvector is off by its residual over the distance to the next eigenvalue.
        apart = values[:k] - np.append(values[1:], -np.inf)[:k]
        apart = np.minimum(apart, np.append(np.inf, apart[:-1]))
        for _ in range(2):  # once more against rounding
            product = product - space @ (space.T @ product)
        left, strength, _ = np.linalg.svd(product, full_matrices=False)
        block = left[:, strength > 1e-13 * largest][:, : width - space.shape[1]]
        if not block.shape[1] or np.all(off <= np.maximum(precision * apart, 1e-12 * largest)):
            return sign_fixed(space @ turn[:, :k]), np.clip(values[:k], 0.0, None)
        if space.shape[1] + size > MOST_VECTORS:
            space, image = space @ turn[:, : 3 * size], image @ turn[:, : 3 * size]
        block = np.linalg.qr(block - space @ (space.T @ block))[0]


def project_rows(rows: DataFrame, axes: np.ndarray, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``projected``, the dot products of each uncentred row with the axes."""
    sent = rows.sparkSession.sparkContext.broadcast(axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dots = _dots(batch, sent.value) if sent.value.shape[1] else np.zeros((batch.num_rows, 0))
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * dots.shape[1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.ListArray.from_arrays(ends, dots.ravel())], [*keep, "projected"])

    plain = _plain(rows, *keep)
    kept = ", ".join(f"`{c}` {plain.schema[c].dataType.simpleString()}" for c in keep)
    return plain.mapInArrow(project, f"{kept}{', ' * bool(keep)}projected array<double>")
