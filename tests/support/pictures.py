"""Unoptimised reference implementations of BMP and PNG encoding and the convolutional network."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np


def random_pixels(seed: int, height: int = 7, width: int = 10) -> np.ndarray:
    """Generate an RGB image of random noise."""
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, 3), dtype=np.uint8
    )


def as_bmp(pixels: np.ndarray, top_down: bool = False) -> bytes:
    """Encode pixels as an uncompressed 24-bit BMP."""
    height, width, _ = pixels.shape
    rows = pixels if top_down else pixels[::-1]
    data = b"".join(row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in rows)
    signed_height = -height if top_down else height
    header = struct.pack(
        "<IIIIiiHH", 54 + len(data), 0, 54, 40, width, signed_height, 1, 24
    )
    return b"BM" + header + bytes(24) + data


def _png_filter_predictor(filter_type: int, left: int, up: int, up_left: int) -> int:
    dist_left = abs(up - up_left)
    dist_up = abs(left - up_left)
    dist_up_left = abs(left + up - 2 * up_left)
    if dist_left <= min(dist_up, dist_up_left):
        paeth = left
    else:
        paeth = up if dist_up <= dist_up_left else up_left
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def as_png(pixels: np.ndarray, filters: Sequence[int] = (4, 3, 2, 1, 0)) -> bytes:
    """Encode pixels as an RGB PNG with two IDAT chunks, cycling through the filters by scanline."""
    height, width, _ = pixels.shape
    padded = np.pad(pixels.reshape(height, -1), ((1, 0), (3, 0))).tolist()
    scanlines = bytearray()
    for row_index, (prev_row, row) in enumerate(zip(padded, padded[1:])):
        filter_type = filters[row_index % len(filters)]
        scanlines.append(filter_type)
        for i in range(3, len(row)):
            scanlines.append(
                (
                    row[i]
                    - _png_filter_predictor(
                        filter_type, row[i - 3], prev_row[i], prev_row[i - 3]
                    )
                )
                % 256
            )

    data = zlib.compress(scanlines)
    content = b"\x89PNG\r\n\x1a\n"
    header = struct.pack(">II5B", width, height, 8, 2, 0, 0, 0)
    for chunk in (b"IHDR" + header, b"IDAT" + data[:9], b"IDAT" + data[9:], b"IEND"):
        content += (
            struct.pack(">I", len(chunk) - 4)
            + chunk
            + struct.pack(">I", zlib.crc32(chunk))
        )
    return content


def reference_embedding(pixels: np.ndarray, filters: Sequence[Sequence]) -> list[float]:
    """Compute the image embedding patch by patch from (filter_id, bias, weights) rows."""
    height, width, _ = pixels.shape
    rows = [int((i + 0.5) * height / 16) for i in range(16)]
    columns = [int((i + 0.5) * width / 16) for i in range(16)]
    resized = pixels[rows][:, columns] / 255
    patches = [
        resized[i : i + 3, j : j + 3].ravel() for i in range(14) for j in range(14)
    ]
    return [
        float(np.mean([max(0.0, bias + patch @ weights) for patch in patches]))
        for _, bias, weights in sorted(filters)
    ]
