"""NumPy utilities for processing texts within a task, in blocks of a few megabytes.

A ragged array is stored as a flat array plus ``offsets``; row ``i`` is the slice ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

CACHE_MAX_BYTES = 1 << 27
CACHE_ENTRY_BYTES = 140


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily calls ``factory(*args)`` once per worker process and caches the result.

    Only the plain ``args`` are broadcast, so this package does not need to be installed on executors.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "made" not in broadcast_state.value:
            broadcast_state.value["made"] = factory(*broadcast_state.value["arguments"])
        return broadcast_state.value["made"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one binary value per row."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def byte_mask(data: np.ndarray, byte_values: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_values``."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_values)] = True
    return np.frombuffer(bytearray(data).translate(lookup_table.tobytes()), bool)


def shift_mask(mask: np.ndarray, distance: int = 1) -> np.ndarray:
    """Shift a mask right by ``distance`` positions, padding with False."""
    return np.concatenate([np.zeros(distance, bool), mask])[: len(mask)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a block of texts, where ``codes`` index into the ``distinct`` words."""

    codes: np.ndarray
    distinct: list[bytes]
    offsets: np.ndarray

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        keep_mask: np.ndarray,
        is_boundary: np.ndarray,
    ) -> "Words":
        """Tokenise the bytes selected by ``keep_mask``, splitting at boundaries and text starts. Drop empty words."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.add.reduceat(keep_mask, boundaries[:-1], dtype=np.int32)
        is_word = lengths > 0
        encoded = to_binary_array(
            data[keep_mask], lengths_to_offsets(lengths[is_word])
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            encoded.indices.to_numpy(),
            vocabulary,
            np.searchsorted(boundaries[:-1][is_word], offsets),
        )

    @classmethod
    def runs(
        cls, data: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
    ) -> "Words":
        """Tokenise by treating each contiguous run of bytes selected by ``keep_mask`` as a word."""
        return cls.cut(data, offsets, keep_mask, keep_mask & ~shift_mask(keep_mask))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64, len(self.distinct)
        )[self.codes]

    def shingles(
        self, n: int, values: np.ndarray
    ) -> tuple[Iterator[np.ndarray], np.ndarray]:
        """Return one array of word ``values`` for each of the ``n`` shingle positions, and per-text shingle offsets.

        A non-empty text with fewer than ``n`` words produces a single zero-padded shingle.
        """
        lengths = np.diff(self.offsets)
        pad_offsets = (n - 1) * np.arange(len(lengths))
        padded = np.zeros(len(values) + (n - 1) * len(lengths), values.dtype)
        padded[np.arange(len(values)) + np.repeat(pad_offsets, lengths)] = values
        counts = np.maximum(lengths - n + 1, lengths > 0)
        offsets = lengths_to_offsets(counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            self.offsets[:-1] + pad_offsets - offsets[:-1], counts
        )
        return (padded[position:][starts] for position in range(n)), offsets

    def shingle_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each shingle in text order, and per-text shingle offsets."""
        columns, offsets = self.shingles(n, self.hashes())
        combined = next(columns)
        for column in columns:
            combined = combined * np.uint64(0x9E3779B97F4A7C15) + column
        return mix64(combined), offsets


def lowercase_with_alnum_mask(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts and return their bytes, offsets and a mask of alphanumeric bytes.

    All non-ASCII characters count as letters, except for Latin-1 symbols and general punctuation.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_symbol = data == 0xC2
    is_punctuation = (data == 0xE2) & (np.roll(data, -1) == 0x80)
    is_excluded = (
        is_symbol
        | is_punctuation
        | shift_mask(is_symbol | is_punctuation)
        | shift_mask(is_punctuation, 2)
    )
    return (
        data,
        offsets,
        byte_mask(data, [*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)])
        & ~is_excluded,
    )


class WordCache:
    """Per-word cache of ``compute`` results, cleared when its estimated size exceeds ``CACHE_MAX_BYTES``."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable]):
        self._compute = compute
        self._known = {}
        self._size = 0

    def __call__(self, words: list[bytes]) -> list:
        if self._size > CACHE_MAX_BYTES:
            self._known, self._size = {}, 0
        values = list(map(self._known.get, words))
        missing_indices = [index for index, value in enumerate(values) if value is None]
        missing_words = [words[index] for index in missing_indices]
        for index, word, value in zip(
            missing_indices, missing_words, self._compute(missing_words)
        ):
            values[index] = self._known[word] = value
        self._size += 2 * sum(map(len, missing_words)) + CACHE_ENTRY_BYTES * len(
            missing_words
        )
        return values
