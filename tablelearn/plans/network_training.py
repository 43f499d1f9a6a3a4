"""Jobs that train neural networks from scratch."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, regr_r2, var_pop

from tablelearn.operators.metrics import row_count
from tablelearn.operators.scoring import score_network
from tablelearn.operators.splits import random_split
from tablelearn.plans.inputs import (
    read_archive_files,
    read_digit_examples,
    read_line_examples,
    read_wide_training_digits,
)
from tablelearn.plans.reports import report_epoch, show_predictions
from tablelearn.session import cached, map_concurrently, repartition_across_cores
from tablelearn.sources.archives import filter_labelled_digits, unpack_archives
from tablelearn.sources.digits import (
    NUM_DIGIT_CLASSES,
    NUM_PIXELS,
    filter_usable_wide_digits,
)
from tablelearn.sources.models import save_model, save_weights
from tablelearn.sources.tables import (
    WIDE_LABEL_COLUMNS,
    WIDE_PIXEL_COLUMNS,
    read_input,
    create_small_df,
)
from tablelearn.storage import resolve_output_folder
from tablelearn.training.estimators import NetworkClassifier, fit_mlp_regressor
from tablelearn.training.holdout import filter_side, evaluate_test_accuracy
from tablelearn.training.recipes import (
    NETWORK_PRESETS,
    train_network,
    train_with_validation,
)
from tablelearn.training.stages import (
    ArrayAssembler,
    OneHotLabel,
    PixelScaler,
    fit_stages,
)


def _build_digit_classifier(preset: str, id_cols: list[str]) -> NetworkClassifier:
    return NetworkClassifier(
        preset, idCols=id_cols, numFeatures=NUM_PIXELS, numClasses=NUM_DIGIT_CLASSES
    )


def wide_deep_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save feature assembly, label encoding and a 784-256-256-10 network on the wide table.

    The three stages are saved as one pipeline model, which can also score tables without label
    columns. Returns the prediction for every training row.
    """
    wide_df = filter_usable_wide_digits(read_input(spark, data_dir, "digit_wide"))
    stages = [
        ArrayAssembler(inputCols=list(WIDE_PIXEL_COLUMNS), outputCol="features"),
        OneHotLabel(inputCols=list(WIDE_LABEL_COLUMNS), outputCol="label"),
        _build_digit_classifier("mlp_deep", ["row_id"]),
    ]
    model = fit_stages(read_wide_training_digits(spark, data_dir), stages)
    save_model(spark, model, resolve_output_folder(spark, output, "wide_deep_network"))
    return model.transform(wide_df).select(
        "row_id", "label", col("prediction").cast("int")
    )


def archive_dropout_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archives: str | None = None,
) -> DataFrame:
    """Fit and save a network with dropout on NPZ archives, and return its class probabilities.

    Reads the `archives` folder if given, otherwise the table. Corrupt files and labels outside
    0..9 are skipped. The scaler and network are saved as one pipeline model, which then scores
    every training example with dropout disabled. Prints five of the predictions.
    """
    files = repartition_across_cores(
        read_archive_files(spark, data_dir, archives).drop("path"), "archive_id"
    )
    examples = filter_labelled_digits(unpack_archives(files, ["train"], as_bytes=True))
    stages = [
        PixelScaler(inputCol="pixels", outputCol="features"),
        _build_digit_classifier("mlp_dropout", ["archive_id", "position"]),
    ]
    model = fit_stages(examples, stages)
    save_model(
        spark, model, resolve_output_folder(spark, output, "archive_dropout_network")
    )
    scored_df = model.transform(examples).withColumn(
        "prediction", col("prediction").cast("int")
    )
    show_predictions(scored_df, 5)
    return scored_df.select(
        "archive_id", "position", "label", "probability", "prediction"
    )


def digits_validated_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a digit network synchronously, validate it after every epoch, and save it.

    Returns one row per epoch. Training metrics are accumulated during the epoch with dropout
    enabled; validation metrics are computed on the test split with the end-of-epoch weights.
    """
    config = NETWORK_PRESETS["mlp_validated"]
    network = config.new_network(NUM_PIXELS, NUM_DIGIT_CLASSES).on_pixels()
    train_df, test_df = (
        read_digit_examples(spark, data_dir, split) for split in ("train", "test")
    )
    history = []
    for epoch_result in train_with_validation(network, train_df, test_df, config):
        report_epoch(epoch_result, config.epochs)
        epoch, network, train_metrics, val_metrics = epoch_result
        metrics = (
            train_metrics.mean_loss,
            train_metrics.accuracy,
            val_metrics.mean_loss,
            val_metrics.accuracy,
        )
        history.append((epoch, train_metrics.n_rows, val_metrics.n_rows, *metrics))
    save_weights(
        spark, network, resolve_output_folder(spark, output, "digits_validated_network")
    )
    return create_small_df(
        spark,
        history,
        "epoch int, n_train long, n_validation long, train_loss double, train_accuracy double, "
        "val_loss double, val_accuracy double",
    )


def line_regression_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a 1-10-1 regression network, and return each epoch's parameters and MSE.

    The 25 small gradient steps check that distributed training reduces the loss, not fit quality.
    `parameters` lists the hidden weights and biases, followed by the output weights and bias.
    """
    print(
        f"Input rows: {row_count(read_input(spark, data_dir, 'line_points')).first().n_rows}"
    )
    config = NETWORK_PRESETS["mlp_regression"]
    network = config.new_network(1, 1)
    points = read_line_examples(spark, data_dir)
    history = []
    for epoch_result in train_with_validation(network, points, points, config):
        epoch, network, _, metrics = epoch_result
        history.append((epoch, metrics.n_rows, network.parameters, metrics.mean_loss))
    save_weights(
        spark, network, resolve_output_folder(spark, output, "line_regression_network")
    )
    schema = "epoch int, n_points long, parameters array<double>, mse double"
    return create_small_df(spark, history, schema)


def line_regression_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the regression network to convergence in mini-batches, holding out 20%, and save it.

    For each split, returns the network's `mse` and `line_mse`, the MSE of a least-squares line fit
    to that split. Noise and outliers raise both, so only a gap between them indicates a poor fit.
    """
    split_df = random_split(read_line_examples(spark, data_dir))
    model = fit_mlp_regressor(
        filter_side(split_df, "train"), "label", preset="mlp_line", numFeatures=1
    )
    save_weights(
        spark,
        model.network,
        resolve_output_folder(spark, output, "line_regression_holdout"),
    )
    x, y = col("features")[0], col("label")
    grouped_by_split = model.transform(split_df).groupBy("side")
    return grouped_by_split.agg(
        count("*").alias("n_points"),
        avg((y - col("prediction")) ** 2).alias("mse"),
        (var_pop(y) * (1 - regr_r2(y, x))).alias("line_mse"),
    )


def network_preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three network presets on the same rows and compare them on the test split.

    The presets train concurrently. Returns each preset's test predictions and accuracy.
    """

    def evaluate_preset(preset: str) -> DataFrame:
        config = NETWORK_PRESETS[preset]
        network = train_network(
            config.new_network(NUM_PIXELS, NUM_DIGIT_CLASSES).on_pixels(),
            train_df,
            config,
        )
        predictions = evaluate_test_accuracy(
            score_network(network, test_df)
        ).predictions
        return predictions.select(lit(preset).alias("preset"), "*")

    train_df, test_df = (
        read_digit_examples(spark, data_dir, split) for split in ("train", "test")
    )
    with cached(train_df), cached(test_df):
        results = map_concurrently(
            spark, evaluate_preset, ["mlp_deep", "mlp_dropout", "mlp_validated"]
        )
    return reduce(DataFrame.union, results).withColumnRenamed("id", "image_id")
