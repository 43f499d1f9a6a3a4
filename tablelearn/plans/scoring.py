"""Batch scoring and evaluation jobs for the saved digit and regression networks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, count, count_if, desc, rank, when

from tablelearn.functions.arrays import columns_to_array, rescale
from tablelearn.functions.draws import uniform
from tablelearn.functions.scores import clip_log_loss, logit_loss, one_hot_loss
from tablelearn.functions.validity import is_valid_label, is_finite
from tablelearn.networks.network import Network
from tablelearn.operators.features import preview
from tablelearn.operators.metrics import (
    accuracy,
    confusion_matrix,
    accuracy_aggregates,
    mean_squared_error,
)
from tablelearn.operators.scoring import (
    validate_feature_length,
    class_probabilities,
    network_outputs,
    prediction_confidence,
    score_network,
    score_networks,
)
from tablelearn.plans.inputs import (
    read_archive_files,
    load_digit_network,
    is_finite_point,
    load_saved_network,
)
from tablelearn.sources.archives import unpack_archives
from tablelearn.sources.digits import (
    NUM_DIGIT_CLASSES,
    NUM_PIXELS,
    flatten_image_pixels,
    read_digits,
    filter_usable_digits,
    filter_usable_wide_digits,
    filter_well_formed_digits,
    decode_wide_label,
)
from tablelearn.sources.models import load_stored_networks
from tablelearn.sources.tables import (
    WIDE_LABEL_COLUMNS,
    WIDE_PIXEL_COLUMNS,
    read_input,
    overwrite_table,
)
from tablelearn.storage import materialize, resolve_output_folder


def _load_digit_networks(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, Network]:
    networks = load_stored_networks(spark, data_dir, names)
    return {name: network.on_pixels() for name, network in zip(names, networks)}


def logistic_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = "digit_linear",
) -> DataFrame:
    """Write class probabilities and a prediction for every image, with nulls for malformed ones.

    Labels are only passed through, so unlabelled images are scored too. The job fails fast if the
    model does not accept 784 features.
    """
    network = load_digit_network(spark, data_dir, model)
    scored_df = score_network(
        network, read_digits(spark, data_dir), flatten_image_pixels()
    )
    predictions_df = scored_df.select(
        "image_id", "label", class_probabilities(), "prediction"
    )
    return overwrite_table(
        predictions_df, resolve_output_folder(spark, output, "logistic_batch_scoring")
    )


def network_batch_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write predictions from the small and deep networks for every well-formed image.

    Both networks run in a single scan, using their saved layer sizes and activations.
    """
    networks = _load_digit_networks(spark, data_dir, ["digit_small", "digit_deep"])
    images_df = filter_well_formed_digits(read_digits(spark, data_dir))
    scored_df = score_networks(networks, images_df, "pixels", ["image_id"])
    predictions_df = scored_df.select(
        "image_id", "model_name", "prediction", prediction_confidence()
    )
    return overwrite_table(
        predictions_df, resolve_output_folder(spark, output, "network_batch_scoring")
    )


def prediction_preview(
    spark: SparkSession, data_dir: str, model: str = "digit_linear", rows: int = 10
) -> DataFrame:
    """Score only the first `rows` usable test images and return features, label and prediction."""
    test_df = filter_usable_digits(read_digits(spark, data_dir, "test"))
    # Materialize first: with a UDF directly above the limit, Spark plans a full sort, not a top-k.
    preview_df = materialize(preview(test_df, rows, "image_id"))
    scored_df = score_network(
        load_digit_network(spark, data_dir, model), preview_df, "pixels"
    )
    return scored_df.select(
        "image_id", rescale("pixels").alias("features"), "label", "prediction"
    )


def class_confusion(
    spark: SparkSession, data_dir: str, model: str = "digit_linear"
) -> DataFrame:
    """Compute a saved classifier's confusion matrix on the test split.

    All 100 cells are included. `share` is normalized by true label, so the diagonal holds the
    per-class accuracy.
    """
    test_df = filter_usable_digits(read_digits(spark, data_dir, "test"))
    scored_df = score_network(
        load_digit_network(spark, data_dir, model), test_df, "pixels"
    )
    return confusion_matrix(scored_df, NUM_DIGIT_CLASSES).withColumnRenamed(
        "n_rows", "n_images"
    )


def stored_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three saved digit models on the training and test splits in a single scan.

    Returns accuracy, mean loss and rank (`place`) per model and split. Ties share a rank.
    """
    networks = _load_digit_networks(
        spark, data_dir, ["digit_linear", "digit_small", "digit_deep"]
    )
    examples_df = filter_usable_digits(read_digits(spark, data_dir, "train", "test"))
    accuracy_aggs = accuracy_aggregates(col("prediction") == col("label"))
    rank_window = Window.partitionBy("split").orderBy(desc("n_correct"))
    return (
        score_networks(networks, examples_df, "pixels", ["split", "label"])
        .groupBy("model_name", "split")
        .agg(*accuracy_aggs, avg(logit_loss("logits", "label")).alias("mean_loss"))
        .withColumn("place", rank().over(rank_window))
    )


def sampled_accuracy(
    spark: SparkSession,
    data_dir: str,
    model: str = "digit_deep",
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate an expensive network's accuracy by scoring a random sample of the usable images.

    Each image is sampled with probability `share`, based on its ID and the seed. `n_usable` counts
    all usable images, sampled or not.
    """
    examples_df = filter_usable_digits(read_digits(spark, data_dir))
    sampled_pixels = when(uniform(seed, "sample", "image_id") < share, col("pixels"))
    scored_df = score_network(
        load_digit_network(spark, data_dir, model), examples_df, sampled_pixels
    )
    accuracy_aggs = accuracy_aggregates(col("prediction") == col("label"))
    return scored_df.agg(count("*").alias("n_usable"), *accuracy_aggs)


def one_hot_cross_entropy(
    spark: SparkSession, data_dir: str, model: str = "digit_deep"
) -> DataFrame:
    """Evaluate a saved network per digit against the wide table's one-hot labels.

    Cross-entropy is computed from both logits and clipped probabilities. Rows with an invalid
    one-hot label or a pixel outside [0, 1] are excluded.
    """
    examples_df = filter_usable_wide_digits(
        read_input(spark, data_dir, "digit_wide")
    ).select(
        columns_to_array(WIDE_PIXEL_COLUMNS).alias("features"),
        columns_to_array(WIDE_LABEL_COLUMNS).alias("one_hot"),
        decode_wide_label().alias("label"),
    )
    network = load_saved_network(spark, data_dir, model, NUM_PIXELS)
    return (
        score_network(
            network, examples_df, validate_feature_length(network, "features")
        )
        .withColumn("loss", one_hot_loss("logits", "one_hot", from_logits=True))
        .groupBy("label")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("prediction") == col("label")).alias("n_correct"),
            avg("loss").alias("logit_loss"),
            avg(clip_log_loss("loss")).alias("probability_loss"),
        )
    )


def archive_test_accuracy(
    spark: SparkSession,
    data_dir: str,
    model: str = "digit_small",
    archives: str | None = None,
) -> DataFrame:
    """Evaluate a saved network directly on the test arrays of each NPZ archive.

    Archives are read from the `archives` folder if given, otherwise from the table. Returns one row
    per archive, with null accuracy if the archive is corrupt or has no examples to score.
    """
    files_df = read_archive_files(spark, data_dir, archives).drop("path")
    examples_df = unpack_archives(files_df, ["test"], as_bytes=True)
    labelled_pixels = when(is_valid_label("label", NUM_DIGIT_CLASSES), col("pixels"))
    scored_df = score_network(
        load_digit_network(spark, data_dir, model), examples_df, labelled_pixels
    )
    return accuracy(scored_df, by=["archive_id"])


def _with_predictions(
    spark: SparkSession, data_dir: str, model: str, wanted: Column
) -> DataFrame:
    """Return all regression points, with a `prediction` for rows where `wanted` is true."""
    network = load_saved_network(spark, data_dir, model, n_inputs=1)
    outputs = network_outputs(spark, network, when(wanted, array("x")))
    return read_input(spark, data_dir, "line_points").withColumn(
        "prediction", outputs[0]
    )


def line_squared_error(
    spark: SparkSession, data_dir: str, model: str = "line_net"
) -> DataFrame:
    """Compute the saved regression network's mean squared error over all finite points."""
    points_df = _with_predictions(spark, data_dir, model, is_finite_point())
    return mean_squared_error(points_df, "y").withColumnRenamed("n_scored", "n_points")


def line_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = "line_net",
) -> DataFrame:
    """Write the saved regression network's prediction and residual for every point.

    The prediction is null unless x is finite. The residual (y minus the prediction) is null unless
    y is finite too. Large residuals identify the outliers behind a high mean squared error.
    """
    points_df = _with_predictions(spark, data_dir, model, is_finite("x"))
    residual = when(is_finite("y"), col("y") - col("prediction")).alias("residual")
    predictions_df = points_df.select("point_id", "prediction", residual)
    return overwrite_table(
        predictions_df, resolve_output_folder(spark, output, "line_batch_scoring")
    )
