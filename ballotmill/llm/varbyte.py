"""Byte-aligned variable-length encoding with separate control bytes (Lemire et al., "Stream VByte", 2018).

Each value takes one to four little-endian data bytes. A control byte stores the byte length minus one of four
values, starting from its two lowest bits. Each sequence is zero-padded to a multiple of four values.
"""

import numpy as np
import pyarrow as pa

from ballotmill.llm.blocks import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    local_indices,
)

VALUE = np.dtype("<u4")

# Lookup tables by control byte: the lengths of its four values, and which of their sixteen bytes are stored.
_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1
_IS_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each sequence of a ragged array into control bytes and data bytes."""
    counts = np.diff(offsets)
    padded = np.insert(
        values.astype(VALUE, copy=False), np.repeat(offsets[1:], -counts % 4), 0
    )
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = padded.view(np.uint8)[_stored_byte_indices(control)]
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    data_offsets = lengths_to_offsets(_LENGTHS.sum(axis=1)[control])[control_offsets]
    return to_binary_array(control, control_offsets), to_binary_array(
        data, data_offsets
    )


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode sequences with the lengths in ``counts`` into one flat array."""
    control_bytes, control_offsets = flatten_bytes(control)
    padded = np.zeros(16 * len(control_bytes), np.uint8)
    padded[_stored_byte_indices(control_bytes)] = flatten_bytes(data)[0]
    pad_indices = np.repeat(
        4 * control_offsets[:-1] + counts, -counts % 4
    ) + local_indices(lengths_to_offsets(-counts % 4))
    return np.delete(padded.view(VALUE), pad_indices)


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_IS_STORED.take(control, axis=0))
