"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted hashes.

Values are delta-encoded. All fixed-width remainders are stored first, followed by all quotients in unary.
Uniformly distributed values take about log2(mean delta) + 1.5 bits each.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Compress non-negative integers sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    bit_width = max(int(deltas.mean()).bit_length() - 1, 0) if len(deltas) else 0
    remainders = ((deltas[:, None] >> np.arange(bit_width)) & 1).astype(np.uint8)
    unary_lengths = (deltas >> bit_width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    bits = np.packbits(np.concatenate([remainders.ravel(), quotients]))
    return struct.pack(HEADER_FORMAT, len(values), bit_width) + bits.tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decompress the output of ``encode`` into the original integers."""
    count, bit_width = struct.unpack_from(HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width) + remainders)
