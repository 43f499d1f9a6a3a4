"""Batch inference with a model saved by an earlier job, given only its path."""

from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, lit

from tablelearn.functions.arrays import rescale
from tablelearn.functions.pixels import pixel_vector
from tablelearn.functions.scores import argmax
from tablelearn.networks.network import build_dense_network
from tablelearn.operators.features import to_wide
from tablelearn.plans.logistic import digits_logistic_full
from tablelearn.plans.network_training import wide_deep_network
from tablelearn.session import map_concurrently
from tablelearn.sources.digits import (
    NUM_DIGIT_CLASSES,
    read_digits,
    repartition_digits,
    filter_well_formed_digits,
)
from tablelearn.sources.models import contains_saved_model, load_model, load_weights
from tablelearn.sources.tables import overwrite_table
from tablelearn.storage import join, resolve_output_folder
from tablelearn.training.estimators import NetworkModel
from tablelearn.training.holdout import predict

DEFAULT_MODELS = {"logistic": digits_logistic_full, "chain": wide_deep_network}


def _load_classifier(spark: SparkSession, folder: str) -> Transformer:
    if contains_saved_model(spark, folder):
        return load_model(spark, folder)
    return NetworkModel(build_dense_network(load_weights(spark, folder)))


def _prepare_model_input(model: Transformer, images_df: DataFrame) -> DataFrame:
    """Convert `pixels` to the input schema expected by the model's first stage."""
    first_stage = model.stages[0] if isinstance(model, PipelineModel) else model
    if first_stage.hasParam("inputCols"):
        scaled_df = images_df.withColumn("pixels", rescale("pixels"))
        return to_wide(scaled_df, {"pixels": first_stage.getInputCols()})
    if first_stage.hasParam("inputCol") and first_stage.getInputCol() == "pixels":
        return images_df
    to_features = (
        pixel_vector if isinstance(first_stage, LogisticRegressionModel) else rescale
    )
    return images_df.withColumn("features", to_features("pixels"))


def _score_images(folder: str, images_df: DataFrame) -> DataFrame:
    model = _load_classifier(images_df.sparkSession, folder)
    # Pad with zeros: a model trained without the highest digits outputs fewer probabilities.
    padded_probs = F.slice(
        concat("probability", array_repeat(lit(0.0), NUM_DIGIT_CLASSES)),
        1,
        NUM_DIGIT_CLASSES,
    )
    scored_df = predict(model, _prepare_model_input(model, images_df)).select(
        lit(folder.rstrip("/").rpartition("/")[2]).alias("model_name"),
        "image_id",
        col("stored_label").alias("label"),
        padded_probs.alias("probability"),
    )
    return scored_df.withColumn("prediction", argmax("probability"))


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score all well-formed images with any saved digit model and write `predictions`.

    `model` is the path of a classifier, pipeline or weights table, which is used without refitting.
    Its basename becomes `model_name`. If omitted, the full `logistic` classifier and the wide
    network's `chain` pipeline are first fitted and saved under `output`. Labels are hidden from the
    models during scoring.
    """
    folder = resolve_output_folder(spark, output, "saved_model_scoring")

    def fit_and_save(name: str) -> str:
        DEFAULT_MODELS[name](spark, data_dir, join(folder, name))
        return join(folder, name)

    model_paths = (
        [model] if model else map_concurrently(spark, fit_and_save, DEFAULT_MODELS)
    )
    images_df = filter_well_formed_digits(
        repartition_digits(read_digits(spark, data_dir))
    )
    input_df = images_df.select(
        "image_id", col("label").alias("stored_label"), "pixels"
    )
    predictions_df = reduce(
        DataFrame.union, (_score_images(path, input_df) for path in model_paths)
    )
    return overwrite_table(predictions_df, join(folder, "predictions"))
