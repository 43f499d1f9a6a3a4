"""Decode individual PNG files inside a task.

Spark's image source only reads whole folders and cannot decode files stored in a binary column.
"""

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel by PNG color type: gray, RGB, gray with alpha, RGB with alpha.
CHANNELS_BY_COLOR_TYPE = {0: 1, 2: 3, 4: 2, 6: 4}
NO_FILTER, SUB, UP, AVERAGE, PAETH = range(5)


def _build_predictor_table() -> np.ndarray:
    """Build a lookup table of Sub, Up, Average and Paeth predictions by left and upper sample.

    Both samples and the prediction are relative to the upper-left sample, so they range from -255
    to 255. Predictions are stored modulo 256.
    """
    left, up = np.mgrid[-255:256, -255:256].astype(np.int16)
    neighbours = np.stack([left, up, np.zeros_like(up)])
    paeth = np.choose(np.abs(left + up - neighbours).argmin(axis=0), neighbours)
    return np.stack([left, up, (left + up) // 2, paeth]).astype(np.uint8)


PREDICTOR_TABLE = _build_predictor_table()


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to a (height, width, 3) uint8 RGB array, expanding gray and dropping alpha.

    Returns None unless the content is a complete, non-interlaced, 8-bit grayscale or color PNG.
    """
    try:
        samples = _decode_samples(content or b"")
    except (ValueError, OverflowError, struct.error, zlib.error):
        return None
    return (
        samples[:, :, :3]
        if samples.shape[2] >= 3
        else samples[:, :, :1].repeat(3, axis=2)
    )


def _parse_chunks(content: bytes) -> list[tuple[bytes, bytes]]:
    if not content.startswith(PNG_SIGNATURE):
        raise ValueError("not a PNG file")
    chunks = []
    start = len(PNG_SIGNATURE)
    chunk_type = b""
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("damaged chunk")
        chunks.append((chunk_type, content[start + 8 : end]))
        start = end + 4
    return chunks


def _decode_samples(content: bytes) -> np.ndarray:
    chunks = _parse_chunks(content)
    width, height, bit_depth, color_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[0][1]
    )
    if (
        bit_depth != 8
        or color_type not in CHANNELS_BY_COLOR_TYPE
        or interlaced
        or not width
        or not height
    ):
        raise ValueError("unsupported kind of PNG")
    expected_bytes = height * (1 + width * CHANNELS_BY_COLOR_TYPE[color_type])
    decompressor = zlib.decompressobj()
    compressed = b"".join(data for chunk_type, data in chunks if chunk_type == b"IDAT")
    raw = decompressor.decompress(compressed, expected_bytes + 1)
    if len(raw) != expected_bytes or not decompressor.eof:
        raise ValueError("the pixels do not match the declared size")
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    filters = scanlines[:, 0]
    residuals = scanlines[:, 1:].reshape(height, width, -1)
    return _unfilter(filters, residuals) if filters.any() else residuals


def _unfilter(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    if filters.max() > PAETH:
        raise ValueError("unknown row filter")
    return (_unfilter_by_diagonals if filters.max() > UP else _unfilter_by_rows)(
        filters, residuals
    )


def _unfilter_by_rows(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    pixels = residuals.copy()
    prev_row = np.zeros_like(pixels[0])
    for filter_type, row in zip(filters.tolist(), pixels):
        if filter_type == SUB:
            np.add.accumulate(row, axis=0, out=row)
        elif filter_type == UP:
            row += prev_row
        prev_row = row
    return pixels


def _unfilter_by_diagonals(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Unfilter a whole anti-diagonal per step, since pixels depend only on those left and above."""
    height, width, n_channels = residuals.shape
    padded = np.zeros((n_channels, height + 1, width + 1), np.int32)
    padded[:, 1:, 1:] = residuals.transpose(2, 0, 1)
    # Re-encode unfiltered rows with the Sub filter (differences from the left pixel).
    unfiltered_rows = 1 + np.flatnonzero(filters == NO_FILTER)
    padded[:, unfiltered_rows, 1:] = np.diff(padded[:, unfiltered_rows])
    table_offsets = np.ravel_multi_index(
        (np.maximum(filters, SUB) - SUB, 255, 255), PREDICTOR_TABLE.shape
    )
    flat = padded.reshape(n_channels, -1)
    table_stride = PREDICTOR_TABLE.shape[2]
    shifted_views = [flat[:, shift:] for shift in (0, 1, width + 1, width + 2)]
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height - 1, diagonal)
        diagonal_slice = slice(
            diagonal + top * width, diagonal + bottom * width + 1, width
        )
        up_left, up, left, current = [view[:, diagonal_slice] for view in shifted_views]
        prediction = PREDICTOR_TABLE.take(
            (left - up_left) * table_stride
            + (up - up_left)
            + table_offsets[top : bottom + 1]
        )
        np.bitwise_and(current + up_left + prediction, 255, out=current)
    return padded[:, 1:, 1:].transpose(1, 2, 0).astype(np.uint8)
