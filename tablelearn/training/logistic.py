"""Multinomial elastic-net logistic regression using MLlib."""

import logging
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit
from pyspark.sql.types import ArrayType

from tablelearn.functions.arrays import to_vector
from tablelearn.session import cached

logger = logging.getLogger(__name__)

# Every iteration is a Spark job; below this many rows, task overhead outweighs the computation.
MIN_ROWS_PER_TASK = 4096


class LogisticSettings(NamedTuple):
    """Maximum iterations, elastic-net strength, L1 ratio and convergence tolerance."""

    max_iter: int = 10
    reg: float = 0.01
    l1_ratio: float = 0.5
    tolerance: float = 1e-6

    def estimator(self) -> LogisticRegression:
        """Build an estimator that fits intercepts and applies its penalty to standardized features."""
        return LogisticRegression(
            family="multinomial",
            maxIter=self.max_iter,
            regParam=self.reg,
            elasticNetParam=self.l1_ratio,
            tol=self.tolerance,
        )


# Presets for a quick trial, a full fit, and a sparse model with very few nonzero coefficients.
LOGISTIC_PRESETS = {
    "logistic_quick": LogisticSettings(max_iter=10, reg=0.01, l1_ratio=0.5),
    "logistic_full": LogisticSettings(max_iter=20, reg=0.01, l1_ratio=0.5),
    "logistic_sparse": LogisticSettings(max_iter=10, reg=0.3, l1_ratio=0.8),
}


def with_vector_features(df: DataFrame) -> DataFrame:
    """Convert `features` to MLlib vectors if it is an array column."""
    if "features" in df.columns and isinstance(
        df.schema["features"].dataType, ArrayType
    ):
        return df.withColumn("features", to_vector("features"))
    return df


def fit_logistic(
    df: DataFrame,
    settings: LogisticSettings = LOGISTIC_PRESETS["logistic_quick"],
    n_features: int | None = None,
) -> LogisticRegressionModel:
    """Fit a logistic regression on `features` (arrays or vectors) and `label` (0..k-1).

    `df` is scanned three times before MLlib caches it, so cache it if it is expensive to compute.
    Empty input raises ValueError unless `n_features` is given; the model then predicts class 0.
    """
    n_rows = df.count()
    if not n_rows:
        if n_features is None:
            raise ValueError("there are no examples to train on")
        logger.warning(
            "there are no examples to train on; the model will predict class 0"
        )
        zero_features = array_repeat(lit(0.0), n_features).alias("features")
        df = df.sparkSession.range(1).select(zero_features, lit(0).alias("label"))
    examples = df.select("features", "label").coalesce(1 + n_rows // MIN_ROWS_PER_TASK)
    return settings.estimator().fit(with_vector_features(examples))


class LogisticStage(Estimator):
    """A final pipeline stage for `fit_logistic`. Caches its input so upstream stages run once."""

    def __init__(self, settings: LogisticSettings, n_features: int | None = None):
        super().__init__()
        self.settings = settings
        self.n_features = n_features

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        with cached(dataset.select("features", "label")) as examples:
            return fit_logistic(examples, self.settings, self.n_features)
