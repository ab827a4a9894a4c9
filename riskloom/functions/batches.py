"""Conversions between Arrow batches and NumPy arrays inside Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MAX_DENSE_CELLS = 1 << 21

Batches = Iterator[pa.RecordBatch]


def iter_slices(count: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of up to `size` items over `count` items, treating size 0 as 1."""
    step = max(size, 1)
    return (slice(start, min(start + step, count)) for start in range(0, count, step))


def split_batches(batches: Iterable[pa.RecordBatch], target_entries: int) -> Batches:
    """Split batches evenly into slices of about `target_entries` ``features`` values or fewer."""
    for batch in batches:
        features = batch["features"]
        values = (
            features.field("values") if pa.types.is_struct(features.type) else features
        )
        n_slices = math.ceil(len(values.flatten()) / target_entries) or 1
        yield from (
            batch[rows]
            for rows in iter_slices(len(batch), math.ceil(len(batch) / n_slices))
        )


@dataclass(frozen=True, eq=False)
class SparseRows:
    """Compressed sparse row (CSR) matrix. The non-zero entries of row r start at ``offsets[r]``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, features: pa.StructArray) -> SparseRows:
        indices = features.field("indices")
        values = features.field("values").flatten().to_numpy()
        nonzero = np.flatnonzero(values)
        offsets = np.searchsorted(
            nonzero, indices.offsets.to_numpy() - indices.offsets[0].as_py()
        )
        return cls(offsets, indices.flatten().to_numpy()[nonzero], values[nonzero])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> SparseRows:
        offsets = self.offsets[rows.start : rows.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.indices[entries], self.values[entries]
        )

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each non-zero entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def dense(self, n_features: int, columns: np.ndarray) -> np.ndarray:
        """Return the selected `columns`, out of `n_features` in total, as a dense matrix."""
        column_map = np.full(n_features, -1)
        column_map[columns] = np.arange(len(columns))
        matrix = np.zeros((len(self), len(columns)))
        mask = column_map[self.indices] >= 0
        matrix[self.row_numbers()[mask], column_map[self.indices[mask]]] = self.values[
            mask
        ]
        return matrix


def dense_batches(
    batches: Iterable[pa.RecordBatch], columns: np.ndarray | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-bounded batch slices, each paired with its ``features`` as a dense matrix.

    ``features`` is a sparse ``struct<size, indices, values>`` or an array, whose nulls become NaN.
    If `columns` is given, the matrix contains only those feature indices.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        first_row = batch["features"][0]
        n_features = (
            first_row["size"].as_py()
            if pa.types.is_struct(first_row.type)
            else len(first_row)
        )
        selected_columns = np.arange(n_features) if columns is None else columns
        for rows in iter_slices(
            batch.num_rows, MAX_DENSE_CELLS // max(len(selected_columns), 1)
        ):
            yield batch[rows], _dense(
                batch[rows]["features"], n_features, selected_columns
            )


def _dense(features: pa.Array, n_features: int, columns: np.ndarray) -> np.ndarray:
    if pa.types.is_struct(features.type):
        return SparseRows.of(features).dense(n_features, columns)
    values = features.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(features), n_features).take(columns, axis=1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the exponent to avoid overflow."""
    return 1.0 / (1.0 + np.exp(np.minimum(-log_odds, 700.0)))
