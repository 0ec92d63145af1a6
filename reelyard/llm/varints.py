"""Varint encoding for lists of unsigned integers, which stores small values compactly to reduce shuffle size.

Uses LEB128: seven bits per byte, least significant first, with the continuation bit set on all but the last byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelyard.llm.arrays import lengths_to_offsets

_MIN_VALUE_BY_WIDTH = np.array([0, *(2**bits for bits in range(7, 64, 7))], np.uint64)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` into lists at ``offsets`` and encode each list as one binary value."""
    values = values.astype(np.uint64, copy=False)
    byte_offsets = lengths_to_offsets(
        np.searchsorted(_MIN_VALUE_BY_WIDTH, values, "right")
    )
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(encoded),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed lists, returning the flattened values and the length of each list."""
    encoded = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    end_positions = np.flatnonzero(encoded < 128)
    lengths = np.diff(
        np.searchsorted(
            end_positions, lengths_to_offsets(pc.binary_length(packed).to_numpy())
        )
    )
    values = encoded[end_positions].astype(np.uint64)
    widths = np.diff(end_positions, prepend=-1).astype(np.uint8)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset_from_end)
        values[pending] = (
            values[pending] << 7
            | encoded[end_positions[pending] - offset_from_end] & 127
        )
    return values, lengths
