"""Batch inference with neural networks. Scoring never triggers a shuffle."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from tablelearn.arrow import restore_nulls, matrix_to_list_array, column_to_matrix
from tablelearn.functions.columns import ColumnOrName, require_length
from tablelearn.functions.scores import argmax, confidence, softmax
from tablelearn.networks.network import Network

# Size limit for broadcasting a network to the executors: 256 MB in double precision.
MAX_PARAMETERS = 32 << 20
TILE_ROWS = 256


def broadcast_parameters(spark: SparkSession, network: Network) -> Broadcast:
    """Broadcast a network's parameters after checking them against the size limit."""
    if network.parameters.size > MAX_PARAMETERS:
        raise ValueError(f"a network may have at most {MAX_PARAMETERS} parameters")
    return spark.sparkContext.broadcast(network.parameters)


def _forward_tiled(network: Network, x: np.ndarray) -> np.ndarray:
    """Run the forward pass in fixed-shape tiles, so identical rows are rounded identically."""
    outputs = np.empty((len(x), network.n_outputs))
    tile = np.zeros((TILE_ROWS, x.shape[1]), network.parameters.dtype)
    for start in range(0, len(x), TILE_ROWS):
        rows = x[start : start + TILE_ROWS]
        tile[: len(rows)] = rows
        outputs[start : start + len(rows)] = network.outputs(tile)[: len(rows)]
    return outputs


def network_outputs(
    spark: SparkSession, network: Network, features: ColumnOrName
) -> Column:
    """Compute the final layer's outputs with dropout disabled; null features produce null.

    `features` must be a numeric array column or a binary column of unsigned bytes.
    """
    layers = network.layers
    broadcast_params = broadcast_parameters(spark, network)

    @arrow_udf(ArrayType(DoubleType()))
    def forward_udf(column: pa.Array) -> pa.Array:
        outputs = _forward_tiled(
            Network(layers, broadcast_params.value),
            column_to_matrix(column.drop_null()),
        )
        return restore_nulls(matrix_to_list_array(outputs), column)

    return forward_udf(features)


def validate_feature_length(network: Network, features: ColumnOrName) -> Column:
    """Return the feature array, checking its length against a fully connected network's input size.

    The check also stops Spark from building the array inside the Python UDF operator, where it
    would buffer every column of a wide table along with it.
    """
    n_inputs = network.n_inputs
    return require_length(features, n_inputs, f"the network takes {n_inputs} features")


def with_prediction(df: DataFrame) -> DataFrame:
    """Add `prediction`, the argmax of `logits`. Ties resolve to the lowest index."""
    return df.withColumn("prediction", argmax("logits"))


def score_network(
    network: Network, df: DataFrame, features: ColumnOrName = "features"
) -> DataFrame:
    """Add a classifier's `logits` and `prediction` columns."""
    logits = network_outputs(df.sparkSession, network, features)
    return with_prediction(df.withColumn("logits", logits))


def score_networks(
    networks: Mapping[str, Network],
    df: DataFrame,
    features: ColumnOrName,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Score several classifiers in one scan, returning a row per input row and `model_name`."""
    spark = df.sparkSession
    logits = [
        network_outputs(spark, network, features).alias(name)
        for name, network in networks.items()
    ]
    scored_df = df.select(*keep_cols, *logits).unpivot(
        list(keep_cols), None, "model_name", "logits"
    )
    return with_prediction(scored_df)


def class_probabilities() -> Column:
    """Return the per-class `probability` column for rows scored by `score_network`."""
    return softmax("logits").alias("probability")


def prediction_confidence() -> Column:
    """Return the prediction `confidence` column for rows scored by `score_network`."""
    return confidence("logits").alias("confidence")
