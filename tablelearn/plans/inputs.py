"""Dataset readers and model loaders shared by several jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from tablelearn.functions.pixels import pack_pixels
from tablelearn.functions.validity import is_finite
from tablelearn.networks.network import (
    Network,
    build_dense_network,
    build_patch_backbone,
)
from tablelearn.operators.embedding import PredictFn, onnx_predictor, read_model_file
from tablelearn.operators.images import PHOTO_SIDE
from tablelearn.session import repartition_if_oversized
from tablelearn.sources.archives import read_archives
from tablelearn.sources.digits import (
    NUM_PIXELS,
    read_digits,
    filter_usable_digits,
    filter_usable_wide_digits,
)
from tablelearn.sources.models import load_weights, load_stored_networks
from tablelearn.sources.tables import read_input
from tablelearn.training.examples import select_example_columns


def read_digit_examples(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read one split's usable digits in the training example schema, with pixels as bytes."""
    usable_df = filter_usable_digits(read_digits(spark, data_dir, split))
    return select_example_columns(usable_df, "image_id", pack_pixels("pixels"))


def read_wide_training_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide table's usable rows, in partitions small enough to cache for training."""
    wide_df = read_input(spark, data_dir, "digit_wide")
    return filter_usable_wide_digits(
        repartition_if_oversized(wide_df, "row_id", 8 * len(wide_df.columns))
    )


def is_finite_point() -> Column:
    """Return a condition that is true when both coordinates of a regression point are finite."""
    return is_finite("x") & is_finite("y")


def read_line_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finite regression points in the training example schema."""
    points = read_input(spark, data_dir, "line_points").where(is_finite_point())
    return select_example_columns(points, "point_id", array("x"), "y")


def read_archive_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    id_pattern: str | None = None,
) -> DataFrame:
    """Read NPZ files as `archive_id`, `path` and `content` from `folder`, or else the table."""
    if folder:
        return read_archives(spark, folder, id_pattern)
    return read_input(spark, data_dir, "digit_archives").select(
        "archive_id", "path", "content"
    )


def load_saved_network(
    spark: SparkSession, data_dir: str, model: str, n_inputs: int | None = None
) -> Network:
    """Load a fully connected network, validating its input size if `n_inputs` is given.

    `model` is a name in `net_weights` or, if it contains a slash, the path of a saved network.
    """
    if "/" in model:
        network = build_dense_network(load_weights(spark, model))
    else:
        [network] = load_stored_networks(spark, data_dir, [model])
    if n_inputs is not None and network.n_inputs != n_inputs:
        raise ValueError(f"{model} takes {network.n_inputs} features, not {n_inputs}")
    return network


def load_digit_network(spark: SparkSession, data_dir: str, model: str) -> Network:
    """Load a saved network, validate that it has 784 inputs, and adapt it to raw pixel input."""
    return load_saved_network(spark, data_dir, model, NUM_PIXELS).on_pixels()


def load_backbone(spark: SparkSession, data_dir: str) -> Network:
    """Load the pretrained patch network from `net_weights` as a backbone over whole photos."""
    return build_patch_backbone(
        load_saved_network(spark, data_dir, "photo_backbone"), PHOTO_SIDE
    )


def load_residual_network(
    spark: SparkSession, data_dir: str, onnx: str | None = None
) -> Callable[[], PredictFn]:
    """Return a predictor factory for the `onnx` file, or else the model in `residual_model`."""
    model_file = (
        read_model_file(spark, onnx)
        if onnx
        else read_input(spark, data_dir, "residual_model")
    )
    return onnx_predictor(model_file)
