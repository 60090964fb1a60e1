"""PCA whitening of embeddings: centre them, project onto the principal components, and scale to unit variance.

Each partition maintains the eigendecomposition of its vectors with rank-one updates, and a tree aggregation merges
those spectra in the same way. A second pass refines the result with the Rayleigh-Ritz method: it computes the
covariance of all vectors in the leading subspace and solves that small eigenproblem. The vectors are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    lit,
    mode,
    size,
    when,
)

from tabloom.functions.arrow import to_list_array, to_matrix
from tabloom.llm.spectrum import EPSILON, Spectrum
from tabloom.session import partition_count

# Maximum number of summaries merged in one task or collected to the driver.
FAN_IN = 8

# Extra directions included in the refinement, in case their eigenvalues are close to those of the requested ones.
GUARD_DIRECTIONS = 8

SUMMARY = "part long, cells array<double>"


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and contains only finite numbers."""
    is_bounded = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    # array_contains returns null if there is no NaN but an element is null.
    return coalesce(is_bounded & ~array_contains(vector, math.nan), lit(False))


def _to_summary_batch(part: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": [part], "cells": to_list_array(cells.reshape(1, -1))}
    )


def _tree_aggregate(
    vectors_df: DataFrame,
    summarize_partition: Callable[[Iterable[np.ndarray]], np.ndarray | None],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each partition's blocks to a flat array, then combine the arrays level by level in partition order."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (
            summary := summarize_partition(
                to_matrix(batch[0]) for batch in batches if len(batch)
            )
        ) is not None:
            yield _to_summary_batch(TaskContext.get().partitionId(), summary)

    def merge_summaries(summaries: pa.Table) -> np.ndarray:
        return reduce(combine, to_matrix(summaries.sort_by("part")["cells"]))

    def merge_group(key: tuple, children: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_summary_batch(key[0].as_py(), merge_summaries(children))]
        )

    summaries_df = vectors_df.mapInArrow(summarize_batches, SUMMARY)
    num_partitions = partition_count(vectors_df)
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        children_df = summaries_df.selectExpr(
            "*", f"part DIV {FAN_IN} AS parent"
        ).repartition(num_partitions, "parent")
        summaries_df = children_df.groupBy("parent").applyInArrow(
            lambda key, rows: merge_group(key, rows), SUMMARY
        )
    return merge_summaries(summaries_df.toArrow())


def _incremental_spectrum(vectors_df: DataFrame, dimensions: int) -> Spectrum:
    def pack(spectrum: Spectrum) -> np.ndarray:
        return np.concatenate(
            [[spectrum.count], spectrum.mean, spectrum.values, spectrum.vectors.ravel()]
        )

    def unpack(cells: np.ndarray) -> Spectrum:
        rows = cells[1:].reshape(-1, dimensions)
        return Spectrum(int(cells[0]), rows[0], rows[1], rows[2:])

    def summarize_partition(blocks: Iterable[np.ndarray]) -> np.ndarray | None:
        spectrum = reduce(Spectrum.with_points, blocks, Spectrum.empty(dimensions))
        return pack(spectrum) if spectrum.count else None

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pack(unpack(left).merge(unpack(right)))

    return unpack(_tree_aggregate(vectors_df, summarize_partition, merge))


def _ritz_pairs(
    vectors_df: DataFrame, mean: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and eigenvectors of the scatter matrix in the span of orthonormal ``basis``."""
    rank = basis.shape[1]

    def summarize_partition(blocks: Iterable[np.ndarray]) -> np.ndarray:
        projected = ((block - mean) @ basis for block in blocks)
        return sum((block.T @ block for block in projected), np.zeros((rank, rank)))

    eigenvalues, rotation = np.linalg.eigh(
        _tree_aggregate(vectors_df, summarize_partition, np.add).reshape(rank, rank)
    )
    return eigenvalues[::-1], basis @ rotation[:, ::-1]


@dataclass(frozen=True)
class WhiteningModel:
    """The training vectors' count and mean, their principal directions as columns, and the variance along each.

    Variances are population variances (divided by ``count``). Those within rounding error of zero are stored as 0.
    """

    count: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to the total variance in all dimensions."""
        return self.variances / (self.total_variance or 1)

    def accepts(self, vector: Column) -> Column:
        """Check that a vector is valid and has the same dimension as the training vectors."""
        return is_valid_vector(vector) & (size(vector) == len(self.mean))

    def apply(self, vector: Column) -> Column:
        """Return the whitened vector, with 0 for zero-variance components, or null if the vector is not accepted."""
        mean = self.mean
        projection = self.directions / np.sqrt(
            np.where(self.variances > 0, self.variances, np.inf)
        )

        @arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            if vectors.null_count == len(vectors):
                return vectors
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            results = to_list_array(
                (to_matrix(vectors.drop_null()) - mean) @ projection
            )
            return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

        return whitened(when(self.accepts(vector), vector.cast("array<double>")))


def fit_whitening(
    rows: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit the top ``components`` (default: all) of an array column without sampling. Scans the input three times.

    Skips null and empty vectors, vectors with a null or non-finite element, and vectors of any length other than the
    most common one (the shortest on a tie). Duplicate rows each count, and other columns are not read.
    Each direction's largest-magnitude element is positive; tied eigenvalues get an arbitrary orthonormal basis of
    their eigenspace. Input without valid vectors gives a model that rejects every vector.
    """
    if components is not None and components < 1:
        raise ValueError(f"components must be at least 1, not {components}")
    valid_df = rows.select(col(column).cast("array<double>").alias("vector")).where(
        is_valid_vector(col("vector"))
    )
    dimensions = valid_df.agg(mode(size("vector"), deterministic=True)).first()[0]
    if dimensions is None:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors_df = valid_df.where(size("vector") == dimensions)
    num_components = min(components or dimensions, dimensions)
    spectrum = _incremental_spectrum(vectors_df, dimensions)
    basis = np.linalg.qr(
        spectrum.vectors[:, ::-1][:, : num_components + GUARD_DIRECTIONS]
    ).Q
    eigenvalues, directions = _ritz_pairs(vectors_df, spectrum.mean, basis)
    variances = eigenvalues[:num_components] / spectrum.count
    directions = directions[:, :num_components]
    signs = np.sign(
        directions[np.abs(directions).argmax(axis=0), range(num_components)]
    )
    noise_floor = (
        dimensions * EPSILON * variances[0]
        + (64 * EPSILON * np.linalg.norm(spectrum.mean)) ** 2
    )
    variances = np.where(variances > noise_floor, variances, 0)
    total_variance = float(spectrum.values.sum() / spectrum.count)
    return WhiteningModel(
        spectrum.count, spectrum.mean, directions * signs, variances, total_variance
    )


def whiten(
    rows: DataFrame, column: str = "embedding", components: int | None = None
) -> DataFrame:
    """Add or overwrite the ``whitened`` column. It is null for rows that were excluded from the fit."""
    return rows.withColumn(
        "whitened", fit_whitening(rows, column, components).apply(col(column))
    )


def identity_error(
    model: WhiteningModel, rows: DataFrame, column: str = "embedding"
) -> float:
    """Return the maximum absolute deviation of the whitened covariance from the identity, or 0 if no row is accepted.

    Zero-variance components are ignored. On rows other than the training data, this measures drift.
    """
    rank = int(np.count_nonzero(model.variances))
    if not rank:
        return 0.0

    def summarize_partition(blocks: Iterable[np.ndarray]) -> np.ndarray:
        augmented = (
            np.column_stack([np.ones(len(block)), block[:, :rank]]) for block in blocks
        )
        return sum(
            (block.T @ block for block in augmented), np.zeros((rank + 1, rank + 1))
        )

    accepted_df = rows.where(model.accepts(col(column)))
    if accepted_df.isEmpty():
        return 0.0
    sums = _tree_aggregate(
        accepted_df.select(model.apply(col(column))), summarize_partition, np.add
    ).reshape(rank + 1, -1)
    moments = sums / sums[0, 0]
    return float(
        np.abs(
            moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(rank)
        ).max()
    )
