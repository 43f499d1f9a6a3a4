"""Validation checks for arrays, images and labels. Predicates return true or false, never null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    exists,
    flatten,
    forall,
    isnull,
    lit,
    size,
    when,
)

from tablelearn.functions.columns import ColumnOrName, as_column


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def all_between(values: ColumnOrName, low: int, high: int) -> Column:
    """Check that an array is non-empty and all values are in `low..high`, with no null or NaN.

    Three codegen passes are faster than one `forall`, whose lambda Spark would interpret.
    """
    # For an absent value, array_contains returns null rather than false if the array has a null.
    has_no_nulls = ~array_contains(values, low - 1)
    return _null_to_false(
        (array_min(values) >= low) & (array_max(values) <= high) & has_no_nulls
    )


def all_finite(values: ColumnOrName) -> Column:
    """Check that an array is non-empty and contains no null, NaN or infinity."""
    has_no_nulls = ~array_contains(values, lit(math.inf).cast("float"))
    return _null_to_false(
        (array_min(values) > -math.inf) & (array_max(values) < math.inf) & has_no_nulls
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that a number is not null, NaN or infinite."""
    return _null_to_false(F.abs(value) < math.inf)


def is_valid_vector(values: ColumnOrName, length: int) -> Column:
    """Check that an array contains exactly `length` finite numbers."""
    return _null_to_false(size(values) == length) & all_finite(values)


def is_valid_pixel_vector(pixels: ColumnOrName, length: int) -> Column:
    """Check that an array contains exactly `length` pixels in 0..255."""
    return _null_to_false(size(pixels) == length) & all_between(pixels, 0, 255)


def has_shape(image: ColumnOrName, height: int, width: int) -> Column:
    """Check that an image has `height` non-null rows of `width` elements each."""
    return _null_to_false(
        (size(image) == height) & forall(image, lambda row: size(row) == width)
    )


def is_valid_image(image: ColumnOrName, height: int, width: int) -> Column:
    """Check that an image has the given shape and all pixels are in 0..255."""
    return has_shape(image, height, width) & all_between(flatten(image), 0, 255)


def is_valid_label(label: ColumnOrName, classes: int) -> Column:
    """Check that a label is in 0..classes-1. Supports Parquet predicate pushdown."""
    label = as_column(label)
    return label.isNotNull() & label.between(0, classes - 1)


def example_validation_error(
    image: ColumnOrName, label: ColumnOrName, height: int, width: int, classes: int
) -> Column:
    """Return the first validation error for a labelled image, or null if it is valid."""
    image, label = as_column(image), as_column(label)
    pixels = flatten(image)
    pixel_error = when(exists(pixels, isnull), "null_pixel").otherwise("pixel_range")
    return (
        when(image.isNull(), "no_image")
        .when(~has_shape(image, height, width), "bad_shape")
        .when(~all_between(pixels, 0, 255), pixel_error)
        .when(label.isNull(), "no_label")
        .when(~is_valid_label(label, classes), "label_range")
    )
