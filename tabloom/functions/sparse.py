"""Sparse feature representations whose compute and memory costs scale with stored entries rather than width."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, transform, unwrap_udt, zip_with

from tabloom.functions.arrow import to_matrix

# A dense matrix is faster up to this ratio of total cells to stored entries.
SPARSE_MIN_CELLS_PER_ENTRY = 8


def is_vector_column(rows: DataFrame, column: str) -> bool:
    """Return whether a column holds MLlib vectors rather than arrays."""
    return isinstance(rows.schema[column].dataType, VectorUDT)


def to_sparse_struct(rows: DataFrame, column: str) -> Column:
    """Convert an array or MLlib vector column to a struct of ``size``, ascending ``indices`` and ``values``."""
    vector = unwrap_udt(column)
    values = vector["values"] if is_vector_column(rows, column) else col(column)
    size = F.size(values)
    indices = transform(values, lambda _, i: i)
    if is_vector_column(rows, column):
        size = coalesce(vector["size"], size)
        indices = coalesce(vector["indices"], indices)
    return struct(size.alias("size"), indices.alias("indices"), values.alias("values"))


def to_arrow_features(rows: DataFrame, column: str) -> Column:
    """Convert an array or vector column to the format expected by ``to_feature_matrix``."""
    return (
        to_sparse_struct(rows, column)
        if is_vector_column(rows, column)
        else col(column)
    )


def non_zero_entries(sparse_struct: Column) -> Column:
    """Return the non-zero, non-null entries of a ``to_sparse_struct`` column as an array of (``index``, ``value``)."""
    pairs = zip_with(
        sparse_struct["indices"],
        sparse_struct["values"],
        lambda i, x: struct(i.alias("index"), x.alias("value")),
    )
    return F.filter(pairs, lambda pair: pair["value"] != 0)


def flatten_lists(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a 1-D NumPy array."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class SparseRows:
    """Executor-side CSR-style matrix with ``width`` columns: per-row entry counts, and flat indices and values."""

    width: int
    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, struct_array: pa.Array | pa.ChunkedArray) -> SparseRows:
        """Build from an Arrow column in the ``to_sparse_struct`` format."""
        size, indices, values = (
            pc.struct_field(struct_array, name)
            for name in ("size", "indices", "values")
        )
        lengths = pc.list_value_length(indices).to_numpy()
        return cls(
            pc.max(size).as_py() or 0,
            lengths,
            flatten_lists(indices),
            flatten_lists(values),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, rows: np.ndarray | slice) -> SparseRows:
        lengths = self.lengths[rows]
        positions = np.arange(lengths.sum()) + np.repeat(
            self._ends[rows] - lengths.cumsum(), lengths
        )
        return SparseRows(
            self.width, lengths, self.indices[positions], self.values[positions]
        )

    @property
    def shape(self) -> tuple[int, int]:
        return len(self), self.width

    @property
    def owners(self) -> np.ndarray:
        """Row index of each stored entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def _ends(self) -> np.ndarray:
        return self.lengths.cumsum()

    @cached_property
    def _cells(self) -> np.ndarray:
        return self.owners * self.width + self.indices

    def where(self, mask: np.ndarray) -> SparseRows:
        """Return the same rows with only the entries selected by ``mask``."""
        lengths = np.bincount(self.owners[mask], minlength=len(self))
        return SparseRows(self.width, lengths, self.indices[mask], self.values[mask])

    def at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the value at each (row, column) index pair."""
        if not len(self.values):
            return np.zeros(len(rows))
        flat_indices = rows * self.width + columns
        positions = np.searchsorted(self._cells[:-1], flat_indices)
        return np.where(
            self._cells[positions] == flat_indices, self.values[positions], 0
        )

    def dense(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a dense matrix of ``columns`` (ascending) and each row's sum of squares over the other columns."""
        mask = np.isin(self.indices, columns)
        row_indices = self.owners
        matrix = np.zeros((len(self), len(columns)))
        matrix[row_indices[mask], np.searchsorted(columns, self.indices[mask])] = (
            self.values[mask]
        )
        return matrix, np.bincount(
            row_indices[~mask], self.values[~mask] ** 2, len(self)
        )


@dataclass(frozen=True)
class DenseRows:
    """Executor-side column-major matrix for narrow data, with the same indexing interface as ``SparseRows``."""

    columns: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows, width: int) -> DenseRows:
        """Densify the first ``width`` columns of a sparse matrix."""
        columns = np.zeros((max(width, rows.width), len(rows)), rows.values.dtype)
        columns[rows.indices, rows.owners] = rows.values
        return cls(columns[:width])

    def __len__(self) -> int:
        return self.columns.shape[1]

    def __getitem__(self, rows: np.ndarray) -> DenseRows:
        return DenseRows(self.columns.take(rows, axis=1))

    def at(self, rows: np.ndarray, columns: np.ndarray | int) -> np.ndarray:
        """Return the value at each (row, column) index pair."""
        return (
            self.columns.take(columns * len(self) + rows)
            if np.ndim(columns)
            else self.columns[columns].take(rows)
        )


def to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray | SparseRows:
    """Convert a non-empty array or ``to_sparse_struct`` column to a matrix, which is sparse only at low density."""
    if not pa.types.is_struct(features.type):
        return to_matrix(features)
    rows = SparseRows.of(features)
    return (
        rows
        if len(rows.values) * SPARSE_MIN_CELLS_PER_ENTRY < len(rows) * rows.width
        else rows.dense(np.arange(rows.width))[0]
    )
