"""Array columns as matrices inside a task, and back."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa


def _single_chunk(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A plain column as a NumPy array."""
    return _single_chunk(column).to_numpy(zero_copy_only=False)


def dense_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix of the same element type."""
    return to_numpy(_single_chunk(column).flatten()).reshape(len(column), -1)


def downcast_matrix(matrix: Matrix) -> Matrix:
    """Dense 16-bit values in one byte each if all of them fit, as pixels do, which halves what a pass has to read."""
    is_short = isinstance(matrix, np.ndarray) and matrix.dtype == np.int16
    return matrix.astype(np.uint8) if is_short and not (matrix >> 8).any() else matrix


def padded_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of arrays as a matrix, the shorter ones followed by zeros."""
    lists = _single_chunk(column)
    values = to_numpy(lists.flatten())
    lengths = to_numpy(lists.value_lengths())
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def list_column(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def membership_mask(column: pa.Array | pa.ChunkedArray, numbers: range) -> np.ndarray:
    """For a column of integer arrays: which of ``numbers`` each row lists, as a boolean matrix."""
    lists = _single_chunk(column)
    rows = to_numpy(lists.value_parent_indices())
    listed = to_numpy(lists.flatten()) - numbers.start
    wanted = (listed >= 0) & (listed < len(numbers))
    matrix = np.zeros((len(lists), len(numbers)), bool)
    matrix[rows[wanted], listed[wanted]] = True
    return matrix


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


@dataclass(frozen=True)
class SparseRows:
    """A block of sparse vectors in compressed row form."""

    offsets: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_lengths(
        cls, lengths: np.ndarray, positions: np.ndarray, values: np.ndarray, width: int
    ) -> SparseRows:
        """From the number of entries in each row and the entries of all rows in order."""
        return cls(np.concatenate([[0], np.cumsum(lengths)]), positions, values, width)

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, width: int | None = None
    ) -> SparseRows:
        """From a column of ``(position, value)`` arrays. Without ``width``, the positions in use are renumbered."""
        lists = _single_chunk(column)
        positions, values = map(to_numpy, lists.flatten().flatten())
        if width is None:
            in_use, positions = np.unique(positions, return_inverse=True)
            width = len(in_use)
        return cls.from_lengths(
            to_numpy(lists.value_lengths()), positions, values, width
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: np.ndarray | slice) -> SparseRows:
        lengths = self.lengths[rows]
        entries = expand_ranges(self.offsets[:-1][rows], lengths)
        return self.from_lengths(
            lengths, self.positions[entries], self.values[entries], self.width
        )

    def __pow__(self, exponent: float) -> SparseRows:
        return replace(self, values=self.values**exponent)

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        """The product with a dense matrix. Rows of one length are multiplied together, a bounded number at a time."""
        matrix = np.ascontiguousarray(matrix)
        lengths = self.lengths
        values = self.values.astype(matrix.dtype, copy=False)
        product = np.zeros((len(self), matrix.shape[1]), matrix.dtype)
        for length in np.unique(lengths[lengths > 0]):
            alike = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                alike, 1 + len(alike) * length * matrix.shape[1] // 2**19
            ):
                entries = self.offsets[rows, None] + np.arange(length)
                product[rows] = (
                    values[entries][:, None, :] @ matrix[self.positions[entries]]
                )[:, 0]
        return product

    @property
    def lengths(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def T(self) -> SparseRows:
        """The transpose."""
        order = np.argsort(self.positions, kind="stable")
        lengths = np.bincount(self.positions, minlength=self.width)
        return self.from_lengths(
            lengths, self.rows[order], self.values[order], len(self)
        )

    def only(self, entries: np.ndarray) -> SparseRows:
        """The same rows with just the entries that are marked."""
        lengths = np.bincount(self.rows[entries], minlength=len(self))
        return self.from_lengths(
            lengths, self.positions[entries], self.values[entries], self.width
        )

    def to_dense(self, columns: np.ndarray) -> np.ndarray:
        """The given columns as a dense matrix."""
        place = np.full(self.width, -1)
        place[columns] = np.arange(len(columns))
        wanted = place[self.positions] >= 0
        dense = np.zeros((len(self), len(columns)), self.values.dtype)
        dense[self.rows[wanted], place[self.positions[wanted]]] = self.values[wanted]
        return dense


Matrix = np.ndarray | SparseRows


def stack_rows(parts: Sequence[Matrix]) -> Matrix:
    """The rows of several matrices, dense or sparse, one after another."""
    if isinstance(parts[0], np.ndarray):
        return np.concatenate(parts)
    joined = (
        np.concatenate([getattr(part, name) for part in parts])
        for name in ("lengths", "positions", "values")
    )
    return SparseRows.from_lengths(*joined, parts[0].width)
