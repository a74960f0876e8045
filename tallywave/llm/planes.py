"""Byte-plane shuffling for integer arrays. Bytes of equal significance tend to be similar, so they compress well."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard


def compress_planes(values: np.ndarray, level: int = 1) -> list[bytes]:
    """Compress integers into one Zstandard frame per byte plane, least significant first."""
    little_endian = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    planes = little_endian.view(np.uint8).reshape(len(values), values.itemsize).T
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decompress_planes(frames: Sequence[bytes]) -> np.ndarray:
    """Decompress the output of `compress_planes` into unsigned integers. A corrupt frame fails its checksum."""
    decompressor = zstandard.ZstdDecompressor()
    planes = [
        np.frombuffer(decompressor.decompress(frame), np.uint8) for frame in frames
    ]
    return np.stack(planes, axis=1).ravel().view(f"<u{len(frames)}")
