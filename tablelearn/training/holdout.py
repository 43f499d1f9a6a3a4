"""Holdout evaluation: split randomly, fit on train, score both splits and evaluate on test."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablelearn.operators.features import feature_array
from tablelearn.operators.metrics import accuracy
from tablelearn.operators.splits import HOLDOUT_SEED, HOLDOUT_WEIGHTS, random_split
from tablelearn.storage import materialize
from tablelearn.training.logistic import with_vector_features


def predict(model: Transformer, df: DataFrame) -> DataFrame:
    """Score `df` with a fitted classifier, adding an int `prediction` and a `probability` array."""
    scored_df = model.transform(with_vector_features(df)).drop("rawPrediction")
    probability = feature_array(scored_df, "probability")
    return scored_df.withColumns(
        {"probability": probability, "prediction": col("prediction").cast("int")}
    )


def filter_side(split_df: DataFrame, side: str) -> DataFrame:
    """Return the rows of one split, selected by the `side` column."""
    return split_df.where(col("side") == side)


class EvaluationResult(NamedTuple):
    """Predictions with a constant `test_accuracy` column, and that accuracy as a scalar."""

    predictions: DataFrame
    accuracy: float | None


def evaluate_test_accuracy(scored_df: DataFrame) -> EvaluationResult:
    """Compute accuracy on the 'test' split, or on all rows if there is no `side` column.

    Features and scores are dropped and the rest is materialized, so rows are scored only once.
    """
    predictions_df = materialize(scored_df.drop("features", "probability", "logits"))
    test_df = (
        filter_side(predictions_df, "test")
        if "side" in predictions_df.columns
        else predictions_df
    )
    test_accuracy = accuracy(test_df).first().accuracy
    return EvaluationResult(
        predictions_df.withColumn("test_accuracy", lit(test_accuracy).cast("double")),
        test_accuracy,
    )


class HoldoutResult(NamedTuple):
    """The model, its test rows with features and scores, and the evaluation result for all rows."""

    model: Transformer
    test_rows: DataFrame
    verdict: EvaluationResult


def run_holdout_evaluation(
    df: DataFrame,
    fit: Callable[[DataFrame], Transformer],
    weights: Sequence[float] = HOLDOUT_WEIGHTS,
    seed: int = HOLDOUT_SEED,
    id_col: str = "id",
) -> HoldoutResult:
    """Run holdout evaluation with any `fit` function. Cache `df` if it is expensive to compute."""
    split_df = random_split(df, weights, seed, id_col)
    model = fit(filter_side(split_df, "train"))
    scored_df = predict(model, split_df)
    return HoldoutResult(
        model, filter_side(scored_df, "test"), evaluate_test_accuracy(scored_df)
    )
