"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) of sorted integers.

Each delta is written as a fixed-width remainder and a unary quotient. For uniformly distributed
values this takes about 1.5 bits more than log2 of the mean delta. All remainders are stored before
all quotients, so that both encoding and decoding can be vectorized.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Compress non-negative integers sorted in ascending order; duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    mean_delta = int(values[-1]) // len(values) if len(values) else 0
    width = max(mean_delta.bit_length() - 1, 0)
    remainders = np.unpackbits(deltas.astype(">u8").view(np.uint8)).reshape(-1, 64)[
        :, 64 - width :
    ]
    quotient_ends = np.cumsum((deltas >> width) + 1)
    quotients = np.zeros(quotient_ends.max(initial=0), np.uint8)
    quotients[quotient_ends - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(values), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decompress the output of ``encode`` into the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, 64 - width :] = bits[: count * width].reshape(count, width)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | np.packbits(remainders).view(">i8"))
