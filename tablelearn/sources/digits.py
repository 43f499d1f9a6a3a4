"""Handwritten digits in image, feed and wide formats, and a store partitioned by split."""

import hashlib
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, sha2, when

from tablelearn.functions.arrays import (
    MAX_PIXEL_VALUE,
    flatten_image,
    from_one_hot,
    columns_to_array,
)
from tablelearn.functions.validity import (
    all_between,
    example_validation_error,
    has_shape,
    is_valid_label,
    is_valid_image,
    is_valid_pixel_vector,
)
from tablelearn.operators.mapping import Record
from tablelearn.session import repartition_across_cores, temporary_defaults
from tablelearn.sources.tables import (
    SCHEMAS,
    WIDE_LABEL_COLUMNS,
    WIDE_PIXEL_COLUMNS,
    read_input,
    read_table,
    overwrite_table,
)

DIGIT_SIDE = 28
NUM_PIXELS = DIGIT_SIDE * DIGIT_SIDE
NUM_DIGIT_CLASSES = 10

PARSED_DIGIT_SCHEMA = "record_id long, image array<array<float>>, one_hot array<float>"

# Split names that are safe as folder names on every file system. Other names are hashed.
SAFE_SPLIT_NAME_PATTERN = "[a-z][a-z0-9_]{0,39}"

# Keeping one writer open per split avoids sorting each task's images before the write.
SPLIT_WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def read_digits(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the digit images for the given splits (exact match), or all if none are given."""
    images_df = read_input(spark, data_dir, "digit_images")
    return images_df.where(col("split").isin(*splits)) if splits else images_df


def repartition_digits(images_df: DataFrame) -> DataFrame:
    """Repartition digits only if cores would be idle; otherwise a shuffle is not worth its cost."""
    return repartition_across_cores(images_df, "image_id", splits_per_core=1)


def flatten_image_pixels() -> Column:
    """Flatten `image` to 784 pixels in row-major order, or null if it is malformed."""
    return when(is_valid_image("image", DIGIT_SIDE, DIGIT_SIDE), flatten_image("image"))


def digit_rejection_reason() -> Column:
    """Return the reason a row's `image` or `label` is invalid for training, or null if valid."""
    return example_validation_error(
        "image", "label", DIGIT_SIDE, DIGIT_SIDE, NUM_DIGIT_CLASSES
    )


def filter_well_formed_digits(images_df: DataFrame) -> DataFrame:
    """Keep rows with 28x28 pixels in 0..255, replacing `image` with the flat array `pixels`."""
    valid_shape_df = images_df.where(has_shape("image", DIGIT_SIDE, DIGIT_SIDE))
    # The explode makes Spark flatten each image once rather than once per pixel predicate.
    flat_df = valid_shape_df.withColumn(
        "pixels", explode(array(flatten_image("image")))
    )
    return flat_df.drop("image").where(all_between("pixels", 0, 255))


def filter_usable_digits(images_df: DataFrame) -> DataFrame:
    """Keep well-formed rows with a label in 0..9."""
    return filter_well_formed_digits(
        images_df.where(is_valid_label("label", NUM_DIGIT_CLASSES))
    )


def is_usable_record() -> Column:
    """Check that a feed record has 784 `pixels` in 0..255 and a `label` in 0..9."""
    return is_valid_label("label", NUM_DIGIT_CLASSES) & is_valid_pixel_vector(
        "pixels", NUM_PIXELS
    )


def parse_digit_records(records: Iterator[Record]) -> Iterator[Record]:
    """Parse feed records with 784 non-null pixels into scaled 28x28 images and one-hot labels."""
    classes = np.arange(NUM_DIGIT_CLASSES)
    for record in records:
        pixels, label = record["pixels"], record["label"]
        if isinstance(pixels, np.ndarray) and len(pixels) == NUM_PIXELS:
            yield {
                "record_id": record["record_id"],
                "image": (pixels / MAX_PIXEL_VALUE)
                .astype(np.float32)
                .reshape(DIGIT_SIDE, DIGIT_SIDE),
                "one_hot": (
                    None if label is None else (classes == label).astype(np.float32)
                ),
            }


def decode_wide_label() -> Column:
    """Decode a wide row's label columns to a digit, or null if they are not one-hot encoded."""
    return from_one_hot(columns_to_array(WIDE_LABEL_COLUMNS))


def filter_usable_wide_digits(wide_df: DataFrame) -> DataFrame:
    """Keep wide rows with a one-hot label and all pixels in [0, 1]."""
    return wide_df.where(
        decode_wide_label().isNotNull()
        & all_between(columns_to_array(WIDE_PIXEL_COLUMNS), 0, 1)
    )


def write_split_store(images_df: DataFrame, folder: str) -> None:
    """Write all rows unchanged, partitioned by split, overwriting any existing store.

    `split` is also kept in the data files because partition folder names cannot distinguish null
    from the empty string.
    """
    split = col("split")
    split_folder = when(
        split.rlike(rf"\A{SAFE_SPLIT_NAME_PATTERN}\z"), split
    ).otherwise(sha2(split, 256))
    with temporary_defaults(images_df.sparkSession, SPLIT_WRITE_DEFAULTS):
        overwrite_table(
            images_df.withColumn("split_folder", split_folder), folder, ["split_folder"]
        )


def read_split(
    spark: SparkSession, folder: str, split: str, schema: str = SCHEMAS["digit_images"]
) -> DataFrame:
    """Read one split from a store, using partition pruning to skip the other splits' files."""
    is_safe_name = re.fullmatch(SAFE_SPLIT_NAME_PATTERN, split)
    split_folder = split if is_safe_name else hashlib.sha256(split.encode()).hexdigest()
    store_df = read_table(spark, folder, f"{schema}, split_folder string")
    return store_df.where(col("split_folder") == split_folder).drop("split_folder")
