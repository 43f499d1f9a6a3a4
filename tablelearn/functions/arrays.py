"""Reshaping, scaling and encoding of feature arrays and labels."""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_repeat,
    expr,
    flatten,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    transform,
    when,
)

from tablelearn.functions.columns import (
    ColumnOrName,
    array_literal,
    as_column,
    bind_once,
    quoted,
    require_length,
)

MAX_PIXEL_VALUE = 255.0


def positive_mod(value: ColumnOrName, divisor: int = 2) -> Column:
    """Return the remainder in 0..divisor-1, even for negative values."""
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    return pmod(value, lit(divisor))


def columns_to_array(names: Sequence[str]) -> Column:
    """Combine scalar columns into one array, in the given order."""
    return expr(f"array({', '.join(map(quoted, names))})")


def flatten_image(image: ColumnOrName) -> Column:
    """Flatten an image in row-major order."""
    return flatten(image)


def reshape_image(
    pixels: ColumnOrName, height: int, width: int, dtype: str = "float"
) -> Column:
    """Reshape a flat array to `height` rows of `width` values. A length mismatch fails the query."""
    n_pixels = height * width

    def split_rows(flat: Column) -> Column:
        starts = sequence(lit(1), lit(n_pixels), lit(width))
        return when(
            flat.isNotNull(),
            transform(starts, lambda start: F.slice(flat, start, width)),
        )

    validated = require_length(pixels, n_pixels, f"expected {n_pixels} pixels")
    return bind_once(validated.cast(f"array<{dtype}>"), split_rows)


def rescale(values: ColumnOrName, divisor: float = MAX_PIXEL_VALUE) -> Column:
    """Divide each element by a constant, in double precision."""
    return transform(values, lambda value: value / float(divisor))


def to_channels_first(pixels: ColumnOrName, channels: int = 3) -> Column:
    """Convert interleaved 0..255 pixels to channels-first layout, scaled to [0, 1]."""

    def deinterleave(values: Column) -> Column:
        n_pixels = (size(values) / channels).cast("int")
        return transform(
            values,
            lambda _, i: values[i % n_pixels * channels + (i / n_pixels).cast("int")]
            / MAX_PIXEL_VALUE,
        )

    return bind_once(as_column(pixels), deinterleave)


def normalize(
    pixels: ColumnOrName, mean: Sequence[float] = (0.5,), std: Sequence[float] = (0.5,)
) -> Column:
    """Apply `(value - mean) / std` to a channels-first array, with per-channel or global stats."""
    if len(mean) != len(std) or not all(std):
        raise ValueError("give as many non-zero standard deviations as means")
    means = array_literal(list(mean), "double")
    stds = array_literal(list(std), "double")

    def normalize_array(values: Column) -> Column:
        def normalize_element(value: Column, i: Column) -> Column:
            channel = (i.cast("long") * len(mean) / size(values)).cast("int")
            return (value - means[channel]) / stds[channel]

        return transform(values, normalize_element)

    return bind_once(as_column(pixels), normalize_array)


def one_hot(
    label: ColumnOrName,
    depth: int = 10,
    outside: Literal["error", "null", "zeros"] = "error",
) -> Column:
    """One-hot encode a label as `depth` values. `outside` sets how out-of-range labels are handled."""
    label = as_column(label)
    zeros = array_repeat(lit(0.0), depth)
    fallbacks = {
        "error": raise_error(f"a label is outside 0..{depth - 1}"),
        "null": lit(None),
        "zeros": zeros,
    }
    encoded = transform(zeros, lambda _, i: (i == label).cast("double"))
    return when(label.between(0, depth - 1), encoded).when(
        label.isNotNull(), fallbacks[outside]
    )


def from_one_hot(values: ColumnOrName) -> Column:
    """Decode a one-hot array to its label, or null if the array is not one-hot."""
    values = as_column(values)
    position = array_position(values, 1)
    has_single_nonzero = size(array_remove(values, 0)) == 1
    return when(has_single_nonzero & (position > 0), position - 1).cast("int")


def to_vector(values: ColumnOrName) -> Column:
    """Convert an array to an MLlib vector."""
    return array_to_vector(as_column(values))
