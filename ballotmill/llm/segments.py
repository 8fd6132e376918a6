"""Executor-side shingle sets and candidate signatures for set similarity joins.

Sets are grouped into bands by size. Each band hash-partitions the shingle universe into more segments than the maximum
symmetric difference of two similar sets (Deng et al., "An Efficient Partition Based Method for Exact Set Similarity
Joins", 2015). A *subset* is the part of a set in one segment. Its signature is the sum of its shingle hashes, so the
signatures of its one-deletion neighbourhood can be computed by subtraction.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ballotmill.llm.blocks import (
    Words,
    flatten_bytes,
    byte_mask,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    mix64,
)
from ballotmill.llm.texts import WHITESPACE

# Signatures are even. With this bit set, a signature refers to the subsets that produce it after one deletion.
DELETED = 1

_BAND_UPPER_BOUNDS = np.ceil(1.5 ** np.arange(56)).astype(np.int64)


@dataclass(frozen=True)
class SegmentedSets:
    """Sets partitioned into subsets, once for each band that may contain a match of equal or smaller size."""

    # Per subset: the set's row index, the band, the subset's signature, and the set's counts in that band.
    row: np.ndarray
    band: np.ndarray
    subset: np.ndarray
    n_segments: np.ndarray
    n_needed: np.ndarray
    # Per shingle and band: the index of its subset, and that subset's signature with the shingle removed.
    parent: np.ndarray
    deletion: np.ndarray

    def describe(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return the band, count and signature columns for the subsets at ``indices``."""
        return {
            name: getattr(self, name)[indices]
            for name in ("band", "n_segments", "n_needed", "subset")
        }

    def cannot_spare(self, indices: np.ndarray) -> np.ndarray:
        """Flag each selected subset whose set has more selected subsets in that band than it is allowed to skip."""
        _, group_ids, group_sizes = np.unique(
            self.row[indices] << 8 | self.band[indices],
            return_inverse=True,
            return_counts=True,
        )
        return (
            group_sizes[group_ids] > self.n_segments[indices] - self.n_needed[indices]
        )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` between sets of ``n``-word shingles."""

    n: int
    threshold: Fraction

    def words(self, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split the texts on whitespace."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        return Words.runs(data, offsets, ~byte_mask(data, WHITESPACE.encode()))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, deduplicated shingle hashes of each text, and their offsets."""
        shingles, offsets = self.words(texts).shingle_hashes(self.n)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def segmented(self, shingles: np.ndarray, offsets: np.ndarray) -> SegmentedSets:
        """Partition sets into subsets. ``n_needed`` is 1 + the maximum symmetric difference from a match in the band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        set_sizes = np.diff(offsets)
        min_band, max_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, [-(-set_sizes * numerator // denominator), set_sizes]
        )
        band_offsets = lengths_to_offsets((max_band - min_band + 1) * (set_sizes > 0))
        row = parent_indices(band_offsets)
        band = min_band[row] + local_indices(band_offsets)
        size = set_sizes[row]
        n_needed = (size + np.minimum(size, _BAND_UPPER_BOUNDS[band])) * (
            denominator - numerator
        ) // (denominator + numerator) + 1
        max_differences = (
            _BAND_UPPER_BOUNDS[band] * (denominator - numerator) // numerator
        )
        # Extra segments let even the largest sets in a band skip their most expensive posting lists.
        n_segments = max_differences + 2 + max_differences // 16

        hashes = shingles[
            np.repeat(offsets[row], size) + local_indices(lengths_to_offsets(size))
        ]
        segment_offsets = lengths_to_offsets(n_segments)
        parent = np.repeat(segment_offsets[:-1], size) + (
            (hashes >> 32).view(np.int64) * np.repeat(n_segments, size) >> 32
        )
        group = parent_indices(segment_offsets)
        summands = hashes.view(np.int64) << 1
        signatures = (
            mix64(
                (band[group] + 1 << 40 | local_indices(segment_offsets)).view(np.uint64)
            ).view(np.int64)
            << 1
        )
        np.add.at(signatures, parent, summands)
        return SegmentedSets(
            row[group],
            band[group],
            signatures,
            n_segments[group],
            n_needed[group],
            parent,
            signatures[parent] - summands,
        )
