"""Ragged arrays: variable-length sequences stored in one flat array for vectorized NumPy operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quern.models.matrices import expand_ranges


@dataclass(frozen=True)
class RaggedArray:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive sequences of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes in an Arrow string or binary array."""
        strings = strings.cast(pa.binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int32)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """Create a ragged array from numeric Arrow lists, treating NULL lists as empty."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each integer sequence."""
        return np.diff(
            np.concatenate([[0], np.cumsum(self.values, dtype=np.int64)])[self.offsets]
        )

    def part(self, rows: slice) -> RaggedArray:
        """Return a contiguous slice of sequences without copying their values."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Return the sequences at the given indices, in that order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray.of_lengths(
            self.values[expand_ranges(self.offsets[rows], lengths)], lengths
        )

    def substitute(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the sequence at that index in ``lookup``."""
        expanded = lookup.take(self.values)
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow array with one list per sequence."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array containing the raw bytes of each sequence."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def positions_in_runs(starts: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run, given a mask of run starts."""
    rows = np.arange(len(starts))
    return rows - np.maximum.accumulate(np.where(starts, rows, 0))
