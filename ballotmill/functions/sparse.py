"""Sparse vectors, stored as key-sorted ``key``/``value`` lists in columns and as flat CSR arrays inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SPARSE_TYPE = "array<struct<key: bigint, value: double>>"

_KEYS_PER_PRODUCT = 256


@dataclass(frozen=True)
class Sparse:
    """A block of sparse vectors in CSR format. Memory scales with the number of entries, not of distinct keys."""

    offsets: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray) -> "Sparse":
        """Build a block from an Arrow column, which must not contain nulls."""
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        keys, values = (field.to_numpy() for field in vectors.flatten().flatten())
        return cls(
            np.append(0, np.cumsum(vectors.value_lengths().to_numpy())), keys, values
        )

    def to_arrow(self) -> pa.Array:
        """Convert the vectors to an Arrow list array."""
        entries = pa.StructArray.from_arrays([self.keys, self.values], ["key", "value"])
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), entries)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    @cached_property
    def distinct_keys(self) -> np.ndarray:
        """The distinct keys, in ascending order."""
        return np.unique(self.keys)

    @cached_property
    def squares(self) -> np.ndarray:
        """The squared L2 norm of each vector."""
        return np.bincount(self.rows, np.square(self.values), len(self))

    def take(self, indices: np.ndarray) -> "Sparse":
        """Select the vectors at the given row indices."""
        lengths = np.diff(self.offsets)[indices]
        offsets = np.append(0, np.cumsum(lengths))
        entry_indices = np.repeat(
            self.offsets[indices] - offsets[:-1], lengths
        ) + np.arange(offsets[-1])
        return Sparse(offsets, self.keys[entry_indices], self.values[entry_indices])

    def slabs(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of the sorted ``keys``, each with a dense matrix of the values for those keys."""
        for start in range(0, len(keys), _KEYS_PER_PRODUCT):
            key_chunk = keys[start : start + _KEYS_PER_PRODUCT]
            columns = np.searchsorted(key_chunk[:-1], self.keys)
            matrix = np.zeros((len(self), len(key_chunk)))
            in_chunk = key_chunk[columns] == self.keys
            matrix[self.rows[in_chunk], columns[in_chunk]] = self.values[in_chunk]
            yield key_chunk, matrix

    def squared_distances(self, other: "Sparse") -> np.ndarray:
        """Compute all-pairs squared Euclidean distances to ``other`` using matrix products over the shared keys."""
        distances = self.squares[:, None] + other.squares
        shared_keys = np.intersect1d(self.distinct_keys, other.distinct_keys)
        for (_, left), (_, right) in zip(
            self.slabs(shared_keys), other.slabs(shared_keys)
        ):
            distances -= 2 * left @ right.T
        return distances

    def pair_distances(self, other: "Sparse") -> np.ndarray:
        """Compute row-wise Euclidean distances to ``other`` by subtraction, which stays accurate for close vectors."""
        coordinates = np.append(self.rows, other.rows), np.append(self.keys, other.keys)
        return np.sqrt(
            _sum_duplicate_entries(
                *coordinates, np.append(self.values, -other.values), len(self)
            ).squares
        )

    def means(self, groups: np.ndarray) -> "Sparse":
        """Compute the mean vector of each non-empty group."""
        _, groups, sizes = np.unique(groups, return_inverse=True, return_counts=True)
        return _sum_duplicate_entries(
            groups[self.rows],
            self.keys,
            self.values / sizes[groups[self.rows]],
            len(sizes),
        )


def _sum_duplicate_entries(
    rows: np.ndarray, keys: np.ndarray, values: np.ndarray, n_rows: int
) -> Sparse:
    order = np.lexsort([keys, rows])
    rows, keys = rows[order], keys[order]
    run_starts = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(keys, prepend=0) != 0)
    )
    offsets = np.searchsorted(rows[run_starts], np.arange(n_rows + 1))
    return Sparse(offsets, keys[run_starts], np.add.reduceat(values[order], run_starts))
