"""Serialise arrays of 64-bit integers into one compact binary value for bulk shuffling.

Non-decreasing arrays are delta-encoded. Values are then split into byte planes that are compressed
independently, so small counts and sorted hashes compress to nearly their entropy.
"""

import io
import struct

import numpy as np
import pyarrow as pa

_ARRAY_HEADER_FORMAT = "<QB?"
_PLANE_HEADER_FORMAT = "<Q"


def encode(*arrays: np.ndarray) -> bytes:
    """Encode the arrays as compressed bytes."""
    codec, parts = pa.Codec("zstd", 1), []
    for array in arrays:
        values = array.astype("<u8")
        is_sorted = bool((values[1:] >= values[:-1]).all())
        if is_sorted:
            values[1:] = values[1:] - values[:-1]
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        parts.append(
            struct.pack(_ARRAY_HEADER_FORMAT, len(values), byte_width, is_sorted)
        )
        for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            compressed = codec.compress(np.ascontiguousarray(plane), asbytes=True)
            parts += struct.pack(_PLANE_HEADER_FORMAT, len(compressed)), compressed
    return b"".join(parts)


def decode(data: bytes) -> list[np.ndarray]:
    """Decode the output of ``encode`` into arrays of signed 64-bit integers."""
    codec = pa.Codec("zstd")
    stream = io.BytesIO(data)
    arrays = []
    while header := stream.read(struct.calcsize(_ARRAY_HEADER_FORMAT)):
        length, byte_width, is_sorted = struct.unpack(_ARRAY_HEADER_FORMAT, header)
        values = np.zeros(length, "<i8")
        for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            (size,) = struct.unpack(
                _PLANE_HEADER_FORMAT, stream.read(struct.calcsize(_PLANE_HEADER_FORMAT))
            )
            plane[:] = np.frombuffer(
                codec.decompress(stream.read(size), length), np.uint8
            )
        arrays.append(np.cumsum(values, out=values) if is_sorted else values)
    return arrays
