"""Image preprocessing for neural networks.

An image column holds either PNG bytes or structs from `read_images` or Spark's image data source.
Every transform replaces that column and preserves all rows: unreadable images produce nulls.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tablelearn.operators.mapping import expand_column
from tablelearn.sources.png import decode_png

# Side length, in pixels, of the square images that networks take as input.
PHOTO_SIDE = 128

# Normalization constants that map pixel values from [0, 1] to [-1, 1].
SAMPLE_MEAN = 0.5
SAMPLE_STD = 0.5

# Packed tensors are serialized as little-endian 32-bit floats.
PACKED_DTYPE = np.dtype("<f4")

Photo = bytes | dict | None


def _decode_rgb(image: Photo) -> np.ndarray | None:
    if not isinstance(image, dict):
        return decode_png(image)
    if image["nChannels"] == 0:
        return decode_png(image["data"])
    # Spark's image data source flags invalid files with a negative size and uses BGR order.
    if image["height"] < 0:
        return None
    pixels = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    return pixels[:, :, [2, 1, 0] if image["nChannels"] > 1 else [0, 0, 0]]


def _resampling_weights(in_size: int, out_size: int) -> np.ndarray:
    """Compute triangle filter weights per output pixel, widened to antialias when downsampling."""
    scale = in_size / out_size
    distances = np.abs(
        np.arange(in_size) + 0.5 - (np.arange(out_size)[:, None] + 0.5) * scale
    )
    weights = np.maximum(0, 1 - distances / max(1, scale))
    return weights / weights.sum(axis=1, keepdims=True)


def _to_channel_planes(rgb: np.ndarray, size: tuple[int, int] | None) -> np.ndarray:
    """Convert an RGB image to unrounded channels-first planes, resampled to `size` if given."""
    planes = rgb.transpose(2, 0, 1).astype(np.float64, order="C")
    if size is None:
        return planes
    height, width = rgb.shape[:2]
    return _resampling_weights(height, size[0]) @ (
        planes @ _resampling_weights(width, size[1]).T
    )


def _to_tensor(rgb: np.ndarray, size: tuple[int, int] | None) -> np.ndarray:
    planes = _to_channel_planes(rgb, size)
    planes /= 255 * SAMPLE_STD
    planes -= SAMPLE_MEAN / SAMPLE_STD
    return planes


def _round_to_uint8(planes: np.ndarray) -> np.ndarray:
    return np.rint(planes, out=planes).astype(np.uint8)


def photo_to_tensor(image: Photo, side: int) -> np.ndarray | None:
    """Convert an image to a (3, side, side) tensor in [-1, 1] within a task; None if unreadable."""
    rgb = _decode_rgb(image)
    return None if rgb is None else _to_tensor(rgb, (side, side))


def map_images(
    df: DataFrame, column: str, fn: Callable[[np.ndarray], tuple], schema: str
) -> DataFrame:
    """Replace each image with the result of applying `fn` to its (height, width, 3) RGB array."""
    nulls = (None,) * len(DataType.fromDDL(schema))

    def process_image(image: Photo) -> Iterator[list]:
        rgb = _decode_rgb(image)
        yield [[value] for value in (nulls if rgb is None else fn(rgb))]

    return expand_column(df, column, process_image, schema)


def decode_images(df: DataFrame, column: str = "content") -> DataFrame:
    """Decode images into `height`, `width` and `pixels` (row-major, interleaved RGB bytes)."""

    def to_row(rgb: np.ndarray) -> tuple:
        return *rgb.shape[:2], rgb.tobytes()

    return map_images(df, column, to_row, "height int, width int, pixels binary")


def filter_readable_images(df: DataFrame, column: str = "content") -> DataFrame:
    """Keep the rows whose image can be decoded, and drop the image column."""
    flagged_df = map_images(df, column, lambda rgb: (True,), "readable boolean")
    return flagged_df.where("readable").drop("readable")


def channel_sums(df: DataFrame, column: str = "content") -> DataFrame:
    """Compute each image's dimensions and per-channel pixel sums."""

    def sum_channels(rgb: np.ndarray) -> tuple:
        return *rgb.shape[:2], *rgb.sum(axis=0, dtype=np.int64).sum(axis=0)

    schema = "height int, width int, red_sum long, green_sum long, blue_sum long"
    return map_images(df, column, sum_channels, schema)


def resize_images(
    df: DataFrame,
    column: str = "content",
    height: int = PHOTO_SIDE,
    width: int = PHOTO_SIDE,
) -> DataFrame:
    """Resize images with bilinear interpolation, ignoring aspect ratio.

    Returns the source dimensions and the resized `pixels`, in the same layout as `decode_images`.
    """

    def resize(rgb: np.ndarray) -> tuple:
        return (
            *rgb.shape[:2],
            np.dstack(
                _round_to_uint8(_to_channel_planes(rgb, (height, width)))
            ).tobytes(),
        )

    return map_images(
        df, column, resize, "source_height int, source_width int, pixels binary"
    )


def to_image_tensors(
    df: DataFrame, column: str = "content", size: tuple[int, int] | None = None
) -> DataFrame:
    """Convert images to a channels-first `tensor` in [-1, 1], with its `height` and `width`.

    Images are resized to `size` if given.
    """

    def to_flat_tensor(rgb: np.ndarray) -> tuple:
        tensor = _to_tensor(rgb, size).astype(np.float32)
        return *tensor.shape[1:], tensor.ravel()

    return map_images(
        df, column, to_flat_tensor, "height int, width int, tensor array<float>"
    )


def to_packed_tensors(
    df: DataFrame, column: str = "content", side: int = PHOTO_SIDE
) -> DataFrame:
    """Convert images to a square `tensor` as in `to_image_tensors`, packed as binary for storage.

    Parquet encodes arrays element by element, which is several times slower.
    """

    def pack(rgb: np.ndarray) -> tuple:
        return (_to_tensor(rgb, (side, side)).astype(PACKED_DTYPE).tobytes(),)

    return map_images(df, column, pack, "tensor binary")


def unpack_tensor(packed: bytes, side: int = PHOTO_SIDE) -> np.ndarray:
    """Deserialize a `to_packed_tensors` value to a (3, side, side) array, for use in a task."""
    return np.frombuffer(packed, PACKED_DTYPE).reshape(3, side, side)


def tensor_means(
    df: DataFrame, column: str = "tensor", side: int = PHOTO_SIDE
) -> DataFrame:
    """Replace packed tensors with their channel, row and column means, propagating nulls."""

    def compute_means(packed: bytes | None) -> Iterator[list]:
        if packed is None:
            yield [[None]] * 3
            return
        tensor = unpack_tensor(packed, side).astype(np.float64)
        channel_row_means = tensor.mean(axis=2)
        yield [
            [channel_row_means.mean(axis=1)],
            [channel_row_means.mean(axis=0)],
            [tensor.mean(axis=(0, 1))],
        ]

    schema = "channel_means array<double>, row_means array<double>, column_means array<double>"
    return expand_column(df, column, compute_means, schema)


def _resize_to_square_bytes(rgb: np.ndarray, side: int) -> bytes:
    return _round_to_uint8(_to_channel_planes(rgb, (side, side))).tobytes()


def _get_png_bytes(image: Photo) -> bytes | None:
    if not isinstance(image, dict):
        return image
    return image["data"] if image["nChannels"] == 0 else None


def to_image_bytes(
    df: DataFrame,
    column: str = "content",
    side: int = PHOTO_SIDE,
    compact: bool = False,
) -> DataFrame:
    """Convert images to square, channels-first uint8 `features` for training.

    With `compact`, a readable PNG that is smaller than its features is stored in their place, which
    is cheaper to cache and shuffle. Use `expand_image_bytes` to decode it later.
    """

    def to_features(image: Photo) -> Iterator[list]:
        rgb = _decode_rgb(image)
        png_bytes = _get_png_bytes(image)
        if rgb is None:
            yield [[None]]
        elif compact and png_bytes and len(png_bytes) < 3 * side**2:
            yield [[png_bytes]]
        else:
            yield [[_resize_to_square_bytes(rgb, side)]]

    return expand_column(df, column, to_features, "features binary")


def expand_image_bytes(df: DataFrame, side: int = PHOTO_SIDE) -> DataFrame:
    """Decode and resize any `features` that `to_image_bytes` left as compact PNG bytes."""

    def expand_features(features: bytes | None) -> Iterator[list]:
        is_png = features is not None and len(features) < 3 * side**2
        yield [
            [
                (
                    _resize_to_square_bytes(decode_png(features), side)
                    if is_png
                    else features
                )
            ]
        ]

    return expand_column(df, "features", expand_features, "features binary")
