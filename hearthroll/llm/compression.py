"""Compression for the large token id arrays that tasks store and shuffle."""

import numpy as np
import pyarrow as pa


def compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers with a byte-shuffle filter followed by zstd. This halves the size of token id arrays."""
    return pa.compress(
        values.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def decompress_ints(compressed: pa.Buffer, count: int) -> np.ndarray:
    """Decompress ``count`` integers from the output of `compress_ints`."""
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * int(count), "zstd"), np.uint8
    )
    return byte_planes.reshape(4, -1).T.copy().view(np.int32).ravel()
