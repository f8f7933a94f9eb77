"""NumPy utilities for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices. Each may exceed `limit` by less than its last item's size."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def concat(cls, parts: Iterable["Ragged"], dtype: type | str) -> "Ragged":
        parts = [cls(np.empty(0, dtype), np.zeros(1, np.int64)), *parts]
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Ragged":
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type | str
    ) -> "Ragged":
        rows = column.to_pylist()
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, rows), np.int64))
            // np.dtype(dtype).itemsize
        )
        return cls(np.frombuffer(b"".join(rows), dtype), offsets)

    def to_binary(self) -> pa.Array:
        """Serialize each row as binary, which Spark transfers much faster than a numeric array."""
        offsets = pa.array(self.bounds * self.values.itemsize).cast(pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds).cast(pa.int32()), self.values
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def __getitem__(self, rows: slice) -> "Ragged":
        offsets = self.bounds[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.bounds)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return Ragged(self.values[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values where `mask` is true."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def padded(self, value: int, count: int = 1) -> "Ragged":
        """Return the rows with `count` copies of `value` appended to each."""
        values = np.insert(self.values, np.repeat(self.bounds[1:], count), value)
        return Ragged(values, self.bounds + count * np.arange(len(self.bounds)))

    def sums(self) -> np.ndarray:
        is_nonempty = self.lengths > 0
        sums = np.zeros(len(self), self.values.dtype)
        sums[is_nonempty] = np.add.reduceat(self.values, self.bounds[:-1][is_nonempty])
        return sums
