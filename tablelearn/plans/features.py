"""Feature engineering and label encoding jobs."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_remove, col, size

from tablelearn.functions.arrays import one_hot, rescale
from tablelearn.functions.draws import dropout
from tablelearn.networks.network import build_dense_network
from tablelearn.operators.batches import with_epochs
from tablelearn.operators.features import (
    assemble_features,
    profile_columns,
    encode_labels,
    to_wide,
)
from tablelearn.operators.mapping import Record, map_column, map_partitions
from tablelearn.operators.scoring import network_outputs
from tablelearn.plans.inputs import load_saved_network
from tablelearn.sources.digits import (
    NUM_DIGIT_CLASSES,
    PARSED_DIGIT_SCHEMA,
    NUM_PIXELS,
    parse_digit_records,
    read_digits,
    repartition_digits,
    filter_usable_digits,
    filter_well_formed_digits,
    decode_wide_label,
)
from tablelearn.sources.tables import (
    WIDE_LABEL_COLUMNS,
    WIDE_PIXEL_COLUMNS,
    read_input,
    overwrite_table,
)
from tablelearn.storage import resolve_output_folder


def digits_to_wide(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training digits as 794 scalar columns and profile the written table.

    The wide format is for tools without array support: c0..c9 hold the one-hot label and c10..c793
    the scaled pixels. The profile reports each column's sum and non-zero count.
    """
    examples = filter_usable_digits(
        repartition_digits(read_digits(spark, data_dir, "train"))
    ).select(
        "image_id",
        one_hot("label", NUM_DIGIT_CLASSES).alias("label"),
        rescale("pixels").alias("pixels"),
    )
    wide_df = to_wide(
        examples, {"label": WIDE_LABEL_COLUMNS, "pixels": WIDE_PIXEL_COLUMNS}
    )
    written_df = overwrite_table(
        wide_df, resolve_output_folder(spark, output, "digits_to_wide")
    )
    return profile_columns(written_df, WIDE_LABEL_COLUMNS + WIDE_PIXEL_COLUMNS)


def wide_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the wide table's pixel columns into a feature vector, excluding the label columns.

    Rows with a null or NaN pixel are dropped. `label` is null unless c0..c9 are one-hot.
    """
    assembled_df = assemble_features(
        read_input(spark, data_dir, "digit_wide"), WIDE_PIXEL_COLUMNS
    )
    examples = assembled_df.select(
        "row_id", "features", decode_wide_label().alias("label")
    )
    # array_contains returns null for an array with a null and no NaN, so this filter drops both.
    return examples.where(~array_contains("features", float("nan")))


def feed_parse_records(
    spark: SparkSession,
    data_dir: str,
    parser: Callable[[Iterator[Record]], Iterable[Record]] = parse_digit_records,
    schema: str = PARSED_DIGIT_SCHEMA,
) -> DataFrame:
    """Parse the raw feed with a user-supplied generator, by default into images and one-hot labels.

    The parser receives dicts of `record_id`, `pixels` and `label`, and yields dicts that match
    `schema`. It may drop or add records. See `operators.mapping.map_partitions`.
    """
    feed_df = read_input(spark, data_dir, "digit_feed").select(
        "record_id", "pixels", "label"
    )
    return map_partitions(feed_df, parser, schema)


def fitted_label_encoding(
    spark: SparkSession, data_dir: str, max_depth: int = 1000
) -> DataFrame:
    """One-hot encode all photo labels, with the depth fitted on the training split.

    No category is dropped. Labels outside the fitted range are encoded as null.
    Labels of `max_depth` or more are treated as invalid and excluded from the fit.
    """
    photos = read_input(spark, data_dir, "plant_photos")
    train_df = photos.where((col("split") == "train") & (col("label") < max_depth))
    encoded_df = encode_labels(photos, fit_on=train_df, max_depth=max_depth)
    return encoded_df.select("photo_id", "label", "depth", "encoded")


def _count_nonzero(values: str) -> Column:
    return size(array_remove(values, 0))


def hidden_activations(
    spark: SparkSession, data_dir: str, model: str = "digit_small"
) -> DataFrame:
    """Apply a saved network's first layer to every image to extract features for another model.

    Malformed images are dropped. `n_active` counts the units with a non-zero activation.
    """
    first_layer = build_dense_network(
        load_saved_network(spark, data_dir, model, NUM_PIXELS).weights()[:1]
    )
    activations = network_outputs(spark, first_layer.on_pixels(), "pixels")
    return (
        filter_well_formed_digits(read_digits(spark, data_dir))
        .select("image_id", activations.alias("activations"))
        .withColumn("n_active", _count_nonzero("activations"))
    )


def feature_dropout(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 2,
    rate: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Apply dropout at `rate` to each training image's features per epoch, rescaling the rest.

    The dropout mask depends only on the seed, epoch and image id. `n_nonzero` and `n_kept` count
    the non-zero pixels before and after dropout.
    """
    images = filter_well_formed_digits(
        repartition_digits(read_digits(spark, data_dir, "train"))
    )
    scaled_df = images.withColumns(
        {"features": rescale("pixels"), "n_nonzero": _count_nonzero("pixels")}
    )
    return (
        with_epochs(scaled_df, epochs)
        .withColumn(
            "dropped", dropout("features", "image_id", rate, seed, col("epoch"))
        )
        .select(
            "epoch",
            "image_id",
            "n_nonzero",
            _count_nonzero("dropped").alias("n_kept"),
            "dropped",
        )
    )


def _mod_two(values: np.ndarray) -> np.ndarray:
    return values % 2


def user_function_map(
    spark: SparkSession,
    data_dir: str,
    fn: Callable = _mod_two,
    return_type: str = "long",
    vectorized: bool = True,
) -> DataFrame:
    """Apply a user-defined function, by default modulo 2, to every image id in the score log.

    `fn` receives NumPy arrays of ids if `vectorized`, otherwise scalar ids. Null ids map to null.
    """
    entries = read_input(spark, data_dir, "score_log").select("entry_id", "image_id")
    return map_column(entries, "image_id", fn, return_type, "remainder", vectorized)
