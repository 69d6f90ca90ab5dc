"""Whole numbers packed into few bytes, for large arrays that go through a shuffle.

The numbers' lowest bytes come first, then the next ones, and so on.  Small numbers leave the
upper bytes all zero, which compresses to next to nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Packs numbers of any sign and up to 64 bits."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).reshape(-1).view("<i8")


def pack_rising(values: np.ndarray) -> bytes:
    """Packs numbers in rising order by their distances."""
    return pack(np.diff(values, prepend=0))


def unpack_rising(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))
