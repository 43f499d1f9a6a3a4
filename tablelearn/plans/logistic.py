"""Jobs that train and evaluate logistic regression classifiers."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablelearn.functions.arrays import rescale
from tablelearn.functions.pixels import pixel_vector
from tablelearn.functions.scores import argmax
from tablelearn.functions.validity import is_valid_label, is_valid_vector
from tablelearn.operators.features import LabelIndex, to_labeled_vectors, to_wide
from tablelearn.operators.metrics import accuracy
from tablelearn.operators.splits import head_conditions, head_fraction, random_split
from tablelearn.plans.datasets import random_examples
from tablelearn.plans.inputs import read_wide_training_digits
from tablelearn.plans.reports import report_accuracy, show_predictions
from tablelearn.session import cached, repartition_if_oversized, map_concurrently
from tablelearn.sources.digits import (
    NUM_DIGIT_CLASSES,
    NUM_PIXELS,
    read_digits,
    repartition_digits,
    filter_usable_digits,
    filter_well_formed_digits,
    decode_wide_label,
)
from tablelearn.sources.models import load_model, save_model
from tablelearn.sources.tables import (
    EMBEDDING_SIZE,
    WIDE_PIXEL_COLUMNS,
    read_input,
    create_small_df,
)
from tablelearn.storage import resolve_output_folder
from tablelearn.training.holdout import (
    run_holdout_evaluation,
    filter_side,
    predict,
    evaluate_test_accuracy,
)
from tablelearn.training.logistic import (
    LOGISTIC_PRESETS,
    LogisticSettings,
    LogisticStage,
    fit_logistic,
)
from tablelearn.training.stages import DenseVectorAssembler, fit_stages

# Fraction of the training split, taken in id order, that the quick jobs use.
QUICK_FRACTION = 0.1

# Estimated size of one digit in a cached partition: one double per pixel.
VECTOR_BYTES = 8 * NUM_PIXELS

# MLlib stops once the improvement over 20 iterations is below `tolerance` times the initial loss.
CONVERGENCE_SETTINGS = LogisticSettings(
    max_iter=1000, reg=0.01, l1_ratio=0.5, tolerance=1e-3
)


def _vectorize_digits(images: DataFrame, *extra_cols: str) -> DataFrame:
    features = pixel_vector("pixels").alias("features")
    repartitioned_df = repartition_if_oversized(
        repartition_digits(images), "image_id", VECTOR_BYTES
    )
    return filter_usable_digits(repartitioned_df).select(
        "image_id", "label", *extra_cols, features
    )


def _read_quick_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    return head_fraction(
        read_digits(spark, data_dir, "train"), QUICK_FRACTION, "image_id"
    )


def _run_holdout_and_report(
    examples: DataFrame, preset: str, id_col: str, output: str | None = None
) -> DataFrame:
    fit = partial(
        fit_logistic, settings=LOGISTIC_PRESETS[preset], n_features=NUM_PIXELS
    )
    with cached(examples):
        model, test_df, evaluation = run_holdout_evaluation(
            examples, fit, id_col=id_col
        )
        show_predictions(test_df)
    if output:
        save_model(examples.sparkSession, model, output)
    report_accuracy(evaluation.accuracy)
    return evaluation.predictions


def digits_logistic_quick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a digit classifier on the first 10% of the training split, holding out 20%.

    This is the fastest end-to-end check that the workflow runs and the model learns. Returns each
    usable image in the subset with its `side`, its `prediction` and the holdout `test_accuracy`.
    Prints ten test rows and the accuracy.
    """
    examples = _vectorize_digits(_read_quick_subset(spark, data_dir))
    return _run_holdout_and_report(examples, "logistic_quick", "image_id")


def digits_logistic_full(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a digit classifier on the full training split, holding out 20%.

    Reports the same way as `digits_logistic_quick`, but allows twice as many solver iterations.
    The model is saved only if `output` is given.
    """
    examples = _vectorize_digits(read_digits(spark, data_dir, "train"))
    return _run_holdout_and_report(examples, "logistic_full", "image_id", output)


def noise_logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the holdout workflow on random noise, where above-chance accuracy indicates data leakage.

    Strong regularization should zero every coefficient, so the model predicts the majority
    training class for all rows.
    """
    return _run_holdout_and_report(
        random_examples(spark, data_dir), "logistic_sparse", "example_id"
    )


def digits_logistic_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the quick classifier, overwrite any saved model, and evaluate the reloaded copy.

    Each row has the original model's `fitted_prediction` and the reloaded model's `prediction`,
    which exposes any difference introduced by the save/load round trip.
    """
    output_dir = resolve_output_folder(spark, output, "digits_logistic_reload")
    with cached(_vectorize_digits(_read_quick_subset(spark, data_dir))) as examples:
        split_df = random_split(examples, id_col="image_id")
        model = fit_logistic(
            filter_side(split_df, "train"),
            LOGISTIC_PRESETS["logistic_quick"],
            NUM_PIXELS,
        )
        save_model(spark, model, output_dir)
        fitted_prediction = col("prediction").alias("fitted_prediction")
        loaded_model = load_model(spark, output_dir)
        scored_df = predict(
            loaded_model,
            predict(model, split_df).select(*split_df.columns, fitted_prediction),
        )
        evaluation = evaluate_test_accuracy(scored_df)
        show_predictions(filter_side(scored_df, "test"))
    report_accuracy(evaluation.accuracy)
    return evaluation.predictions


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic-net digit model to convergence to show which pixels matter for each class.

    Returns one row per class in the training split, with its intercept and 784 coefficients.
    `objective` is the final regularized mean loss.
    """
    schema = "label int, n_rows long, intercept double, coefficients array<double>, objective double"
    with cached(_vectorize_digits(read_digits(spark, data_dir, "train"))) as examples:
        classes = LabelIndex(examples)
        if len(classes) < 2:
            # With a single class the prediction is constant, so there is nothing to fit.
            rows = [
                (label, n, 0.0, [0.0] * NUM_PIXELS, 0.0)
                for label, n in classes.counts.items()
            ]
            return create_small_df(spark, rows, schema)
        model = fit_logistic(
            examples.withColumn("label", classes.index_of("label")),
            CONVERGENCE_SETTINGS,
        )
    objective = model.summary.objectiveHistory[-1]
    intercepts = model.interceptVector
    coefficients = model.coefficientMatrix.toArray()
    rows = [
        (label, n, intercepts[index], coefficients[index], objective)
        for index, (label, n) in enumerate(classes.counts.items())
    ]
    return create_small_df(spark, rows, schema)


def _filter_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.where(col("split") == split).drop("split")


def logistic_preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three logistic presets on the same rows and compare them on the test split.

    Each preset's predictions include its accuracy and non-zero coefficient count, showing the
    trade-off between accuracy and sparsity as regularization increases.
    """

    def evaluate_preset(preset: str) -> DataFrame:
        model = fit_logistic(
            _filter_split(examples, "train"), LOGISTIC_PRESETS[preset], NUM_PIXELS
        )
        n_nonzero = lit(int((model.coefficientMatrix.values != 0).sum()))
        predictions = evaluate_test_accuracy(
            predict(model, _filter_split(examples, "test"))
        ).predictions
        return predictions.select(
            lit(preset).alias("preset"), "*", n_nonzero.alias("n_nonzero")
        )

    images = read_digits(spark, data_dir, "train", "test")
    with cached(_vectorize_digits(images, "split")) as examples:
        return reduce(
            DataFrame.union, map_concurrently(spark, evaluate_preset, LOGISTIC_PRESETS)
        )


def logistic_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve by training on the first 10%, 50% and 100% of the training split.

    Returns one row per subset, with its size and its model's accuracy on the full test split.
    """
    percents = (10, 50, 100)
    fractions = [percent / 100 for percent in percents]
    subset_filters = head_conditions(
        read_digits(spark, data_dir, "train"), fractions, "image_id"
    )

    def evaluate_subset(percent: int) -> tuple:
        train_df = _filter_split(examples, "train").where(
            subset_filters[percents.index(percent)]
        )
        model = fit_logistic(train_df, LOGISTIC_PRESETS["logistic_quick"], NUM_PIXELS)
        metrics = accuracy(predict(model, _filter_split(examples, "test"))).first()
        return (
            percent,
            train_df.count(),
            metrics.n_scored,
            metrics.n_correct,
            metrics.accuracy,
        )

    images = read_digits(spark, data_dir, "train", "test")
    with cached(_vectorize_digits(images, "split")) as examples:
        rows = map_concurrently(spark, evaluate_subset, percents)
    schema = (
        "percent int, n_train long, n_test long, n_correct long, test_accuracy double"
    )
    return create_small_df(spark, rows, schema)


def embedding_logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the holdout workflow on generic embeddings, for the stored label and a synthetic one.

    The synthetic target, 'derived', is learnable: it is the argmax of a vector's first ten values.
    """
    targets = {
        "stored": col("label"),
        "derived": argmax(F.slice("features", 1, NUM_DIGIT_CLASSES)),
    }
    settings = LOGISTIC_PRESETS["logistic_quick"]
    fit = partial(fit_logistic, settings=settings, n_features=EMBEDDING_SIZE)

    def evaluate_target(target: str) -> DataFrame:
        evaluation = run_holdout_evaluation(
            examples.withColumn("label", targets[target]), fit
        ).verdict
        return evaluation.predictions.select(lit(target).alias("target"), "*")

    is_usable = is_valid_label("label", NUM_DIGIT_CLASSES) & is_valid_vector(
        "embedding", EMBEDDING_SIZE
    )
    embeddings = read_input(spark, data_dir, "embeddings").where(is_usable)
    with cached(
        to_labeled_vectors(embeddings, "vec_id", "embedding", "label")
    ) as examples:
        predictions = reduce(
            DataFrame.union, map_concurrently(spark, evaluate_target, targets)
        )
    return predictions.withColumnRenamed("id", "vec_id")


def fitted_stage_chain(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stages: Sequence[Estimator | Transformer] | None = None,
) -> DataFrame:
    """Fit and save an assembler and classifier pipeline on the wide table, then score new images.

    The well-formed test images are converted to the wide format and scored by the model reloaded
    from `output`. Custom `stages` receive the pixel columns and `label`, and must add a
    `prediction` column.
    """
    if stages is None:
        assembler = DenseVectorAssembler(
            inputCols=list(WIDE_PIXEL_COLUMNS), outputCol="features"
        )
        stages = [
            assembler,
            LogisticStage(LOGISTIC_PRESETS["logistic_full"], NUM_PIXELS),
        ]
    output_dir = resolve_output_folder(spark, output, "fitted_stage_chain")
    wide_df = read_wide_training_digits(spark, data_dir)
    save_model(
        spark,
        fit_stages(wide_df.withColumn("label", decode_wide_label()), stages),
        output_dir,
    )

    images = filter_well_formed_digits(read_digits(spark, data_dir, "test")).select(
        "image_id",
        col("label").alias("stored_label"),
        rescale("pixels").alias("pixels"),
    )
    scored_df = load_model(spark, output_dir).transform(
        to_wide(images, {"pixels": WIDE_PIXEL_COLUMNS})
    )
    return scored_df.selectExpr(
        "image_id", "stored_label AS label", "int(prediction) AS prediction"
    )
