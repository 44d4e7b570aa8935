"""Array data structures for vectorized processing of text batches within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row sizes to start offsets in a flat array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert a numeric Arrow list array. Null lists become empty rows and null elements -1."""
        list_array = (
            list_array.combine_chunks()
            if isinstance(list_array, pa.ChunkedArray)
            else list_array
        )
        sizes = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(
            list_array.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
        )

    @classmethod
    def from_owners(
        cls, values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
    ) -> RaggedArray:
        """Build an array from values and their row indices, which must be sorted by row."""
        return cls(values, row_indices.searchsorted(np.arange(num_rows + 1)))

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[row_indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values may be scalars or vectors."""
        totals = np.zeros((len(self), *self.values.shape[1:]))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for row in self.with_values(values):
            row.sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return self.with_values(values).where(is_first[:-1])


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted sets.

    ``right`` must be non-empty and, for best performance, should be the larger set.
    """
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


class HashIndex:
    """Static index of 64-bit hashes. A bitmap filter rejects most misses before binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        prefix_bits = min(len(keys).bit_length() + 5, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._flags = np.zeros(1 << prefix_bits, bool)
        self._flags[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as ascending indices into ``hashes`` and the matching key indices."""
        candidates = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        starts = self._keys.searchsorted(hashes[candidates], "left")
        counts = self._keys.searchsorted(hashes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]
