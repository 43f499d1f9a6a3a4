"""Neural network stages for `pyspark.ml` that support pipelines, tuning and persistence.

Features can be arrays, vectors, or a binary column of 0..255 pixels that is scaled to [0, 1].
"""

from dataclasses import replace

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import BinaryType

from tablelearn.functions.scores import argmax, softmax
from tablelearn.networks.losses import squared_error
from tablelearn.networks.network import Network, build_dense_network
from tablelearn.operators.features import MAX_CLASSES, feature_array
from tablelearn.operators.scoring import validate_feature_length, network_outputs
from tablelearn.sources.models import fetch_layers, to_unit_table, write_small_table
from tablelearn.storage import join
from tablelearn.training.examples import select_example_columns
from tablelearn.training.recipes import NETWORK_PRESETS, TrainingConfig, train_network

PARAM_TO_CONFIG_FIELD = {
    "hidden": "hidden",
    "dropout": "dropout",
    "learningRate": "rate",
    "epochs": "epochs",
    "stepsPerEpoch": "steps_per_epoch",
    "batchSize": "batch_size",
    "rowsPerShard": "rows_per_shard",
    "epochsPerMerge": "epochs_per_merge",
    "seed": "seed",
}


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _is_binary_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, BinaryType)


def _infer_num_features(examples: DataFrame) -> int:
    first_row = examples.select("features").dropna().first()
    if first_row is None:
        raise ValueError("there are no examples to train on")
    return len(first_row.features)


def _get_max_label(examples: DataFrame) -> int:
    max_label = examples.agg(F.max("label")).first()[0]
    if max_label is None:
        raise ValueError("there are no labelled examples to train on")
    return int(max_label)


class NetworkModel(Model, HasFeaturesCol, HasPredictionCol, MLReadable, MLWritable):
    """A fitted network that adds a prediction column, plus `probability` for classifiers."""

    classifies = _make_param(
        "classifies", "whether the outputs are logits", TypeConverters.toBoolean
    )

    def __init__(self, network: Network | None = None, **params):
        super().__init__()
        self.network = network
        self._setDefault(classifies=True)
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network = self.network
        features = feature_array(dataset, self.getFeaturesCol())
        if _is_binary_column(dataset, self.getFeaturesCol()):
            network = network.on_pixels()
        else:
            features = validate_feature_length(network, features)
        outputs = network_outputs(dataset.sparkSession, network, features)
        if not self.getOrDefault(self.classifies):
            return dataset.withColumn(self.getPredictionCol(), outputs[0])
        prediction = argmax("_logits").cast("double")
        output_cols = {
            "probability": softmax("_logits"),
            self.getPredictionCol(): prediction,
        }
        return (
            dataset.withColumn("_logits", outputs)
            .withColumns(output_cols)
            .drop("_logits")
        )

    def write(self) -> DefaultParamsWriter:
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _NetworkReader(cls)


class _NetworkWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        write_small_table(
            self.sparkSession, to_unit_table(self.instance.network), join(path, "data")
        )


class _NetworkReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkModel:
        model = super().load(path)
        units_df = self.sparkSession.read.parquet(join(path, "data"))
        model.network = build_dense_network(fetch_layers(units_df))
        return model


class _NetworkEstimator(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Base estimator. Pass params as keyword arguments; see `TrainingConfig` for training params."""

    idCols = _make_param(
        "idCols", "columns that identify an example", TypeConverters.toListString
    )
    numFeatures = _make_param(
        "numFeatures", "inputs; if 0, read from the data", TypeConverters.toInt
    )
    hidden = _make_param(
        "hidden", "sizes of the hidden layers", TypeConverters.toListInt
    )
    dropout = _make_param(
        "dropout", "chance that a hidden unit is dropped", TypeConverters.toFloat
    )
    learningRate = _make_param("learningRate", "rate of Adam", TypeConverters.toFloat)
    epochs = _make_param("epochs", "passes over the examples", TypeConverters.toInt)
    stepsPerEpoch = _make_param(
        "stepsPerEpoch", "synchronous steps per epoch", TypeConverters.toInt
    )
    batchSize = _make_param(
        "batchSize", "examples per update within a shard", TypeConverters.toInt
    )
    rowsPerShard = _make_param(
        "rowsPerShard", "examples per shard", TypeConverters.toInt
    )
    epochsPerMerge = _make_param(
        "epochsPerMerge", "epochs between averagings", TypeConverters.toInt
    )
    seed = _make_param(
        "seed", "seed of the weights, batches and dropout", TypeConverters.toInt
    )

    _default_recipe: TrainingConfig

    def __init__(self, preset: str | None = None, **params):
        super().__init__()
        self._setDefault(
            idCols=["id"], numFeatures=0, **self._params_of(self._default_recipe)
        )
        self._set(
            **(self._params_of(NETWORK_PRESETS[preset]) if preset else {}) | params
        )

    @staticmethod
    def _params_of(config: TrainingConfig) -> dict:
        return {
            name: getattr(config, field)
            for name, field in PARAM_TO_CONFIG_FIELD.items()
        }

    def _n_outputs(self, examples: DataFrame) -> int:
        return 1

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        overrides = {
            field: self.getOrDefault(name)
            for name, field in PARAM_TO_CONFIG_FIELD.items()
        }
        config = replace(self._default_recipe, **overrides)
        example_id = xxhash64(*self.getOrDefault(self.idCols))
        features = feature_array(dataset, self.getFeaturesCol())
        is_packed = _is_binary_column(dataset, self.getFeaturesCol())
        if config.precision is np.float32 and not is_packed:
            features = features.cast("array<float>")
        examples = select_example_columns(
            dataset, example_id, features, self.getLabelCol()
        )
        num_features = self.getOrDefault(self.numFeatures) or _infer_num_features(
            examples
        )
        initial_network = config.new_network(num_features, self._n_outputs(examples))
        trained_network = train_network(
            initial_network.on_pixels() if is_packed else initial_network,
            examples,
            config,
        )
        network = build_dense_network(trained_network.weights())
        return self._copyValues(
            NetworkModel(network, classifies=config.loss is not squared_error)
        )


class NetworkClassifier(_NetworkEstimator):
    """A ReLU network with dropout, trained with softmax cross-entropy loss on labels 0..k-1."""

    numClasses = _make_param(
        "numClasses", "k; if 0, the highest label plus 1", TypeConverters.toInt
    )

    _default_recipe = TrainingConfig(dropout=0.2)

    def __init__(self, preset: str | None = None, **params):
        super().__init__(preset, **params)
        self._setDefault(numClasses=0)

    def _n_outputs(self, examples: DataFrame) -> int:
        num_classes = self.getOrDefault(self.numClasses) or _get_max_label(examples) + 1
        if num_classes > MAX_CLASSES:
            raise ValueError(f"labels must lie below {MAX_CLASSES}")
        return num_classes


class NetworkRegressor(_NetworkEstimator):
    """A ReLU network with one linear output, trained with mean squared error loss."""

    _default_recipe = NETWORK_PRESETS["mlp_regression"]


def fit_mlp_classifier(
    df: DataFrame, preset: str | None = None, **params
) -> NetworkModel:
    """Fit a `NetworkClassifier` on a DataFrame with `id`, `features` and `label` columns."""
    return NetworkClassifier(preset, **params).fit(df)


def fit_mlp_regressor(
    df: DataFrame, target_col: str = "target", **params
) -> NetworkModel:
    """Fit a `NetworkRegressor` on a DataFrame with `id`, `features` and a target column."""
    return NetworkRegressor(labelCol=target_col, **params).fit(df)
