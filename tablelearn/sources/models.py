"""Save and load networks and fitted MLlib models.

A network is stored as a Parquet table with one row per unit: `layer` (1-based), `unit` (0-based),
`activation`, `bias` and `weights`. Units in a classifier's output layer may also have an integer
or string `label`. Saving to a folder fully overwrites any model already stored there.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from tablelearn.arrow import matrix_to_list_array, column_to_matrix
from tablelearn.networks.network import LayerWeights, Network, build_dense_network
from tablelearn.sources.tables import read_input, read_table
from tablelearn.storage import VersionedFolder, exists, join, write_bytes

UNIT_COLUMNS = ("layer", "unit", "activation", "bias", "weights")

# Size limits for any network that is trained, saved or loaded: at most 1 GB in double precision.
MAX_UNITS = 16384
MAX_INPUTS = 8192
NETWORK_TOO_LARGE_MESSAGE = (
    f"a network may have {MAX_UNITS} units of {MAX_INPUTS} weights at most"
)


def validate_network_size(network: Network) -> None:
    """Raise ValueError if a network is too large to be reloaded."""
    unit_counts, input_counts = zip(
        *(layer.weights.shape for layer in network.weights())
    )
    if sum(unit_counts) > MAX_UNITS or max(input_counts) > MAX_INPUTS:
        raise ValueError(NETWORK_TOO_LARGE_MESSAGE)


def _fetch_units(weights_df: DataFrame) -> pa.Table:
    weights_within_limit = when(size("weights") <= MAX_INPUTS, col("weights"))
    units = (
        weights_df.withColumn("weights", weights_within_limit)
        .limit(MAX_UNITS + 1)
        .toArrow()
    )
    if units.num_rows > MAX_UNITS or units["weights"].null_count:
        raise ValueError(NETWORK_TOO_LARGE_MESSAGE)
    return units


def _units_to_layers(units: pa.Table) -> list[LayerWeights]:
    layer_ids = sorted(set(units["layer"].to_pylist()))
    if not layer_ids or layer_ids != list(range(1, len(layer_ids) + 1)):
        raise ValueError(
            f"a network needs layers numbered from 1 without gaps, not {layer_ids}"
        )
    layers = []
    for layer_id in layer_ids:
        layer = units.filter(pc.equal(units["layer"], layer_id)).sort_by("unit")
        activations = set(layer["activation"].to_pylist())
        if (
            layer["unit"].to_pylist() != list(range(layer.num_rows))
            or len(activations) > 1
        ):
            raise ValueError(f"layer {layer_id} has missing, repeated or unlike units")
        weights = column_to_matrix(layer["weights"].combine_chunks())
        layers.append(
            LayerWeights(activations.pop(), weights, layer["bias"].to_numpy())
        )
    return layers


def fetch_layers(weights_df: DataFrame) -> list[LayerWeights]:
    """Collect one network's unit rows into layers, validating size and completeness."""
    return _units_to_layers(_fetch_units(weights_df.select(*UNIT_COLUMNS)))


def load_stored_networks(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[Network]:
    """Load the named fully connected networks from the `net_weights` input table in one pass."""
    weights_df = read_input(spark, data_dir, "net_weights")
    units = _fetch_units(weights_df.where(col("model_name").isin(*names)))
    if missing := set(names) - set(units["model_name"].to_pylist()):
        raise LookupError(
            f"net_weights holds no network named {', '.join(sorted(missing))}"
        )
    return [
        build_dense_network(
            _units_to_layers(units.filter(pc.equal(units["model_name"], name)))
        )
        for name in names
    ]


def to_unit_table(
    network: Network, labels: Sequence[int | str] | None = None
) -> pa.Table:
    """Convert a network to an Arrow table with one row per unit, in double precision."""
    validate_network_size(network)
    layer_tables = [
        pa.table(
            {
                "layer": np.full(len(bias), layer_id, np.int32),
                "unit": np.arange(len(bias), dtype=np.int32),
                "activation": [activation] * len(bias),
                "bias": bias,
                "weights": matrix_to_list_array(weights),
            }
        )
        for layer_id, (activation, weights, bias) in enumerate(
            network.astype(float).weights(), 1
        )
    ]
    units = pa.concat_tables(layer_tables)
    if labels is None:
        return units
    null_padding = [None] * (units.num_rows - len(labels))
    label_type = (
        pa.string() if any(isinstance(label, str) for label in labels) else pa.int32()
    )
    return units.append_column("label", pa.array([*null_padding, *labels], label_type))


def write_small_table(spark: SparkSession, table: pa.Table, path: str) -> None:
    """Write a small Arrow table as a Parquet folder, avoiding the overhead of a Spark job."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="none", use_dictionary=False, write_statistics=False
    )
    write_bytes(spark, join(path, "part-00000.parquet"), sink.getvalue().to_pybytes())


def save_weights(
    spark: SparkSession,
    network: Network,
    folder: str,
    labels: Sequence[int | str] | None = None,
) -> None:
    """Save a network, optionally with a class label for each output unit."""
    with VersionedFolder(spark, folder).new_version() as path:
        write_small_table(spark, to_unit_table(network, labels), path)


def load_weights(spark: SparkSession, folder: str) -> list[LayerWeights]:
    """Load the layers saved in a folder. Use `build_dense_network` to turn them into a network."""
    return fetch_layers(read_table(spark, folder))


def load_labels(spark: SparkSession, folder: str) -> list[int | str]:
    """Load the labels saved with a network, ordered by output unit."""
    label_rows = (
        read_table(spark, folder).select("unit", "label").dropna().take(MAX_UNITS + 1)
    )
    if len(label_rows) > MAX_UNITS:
        raise ValueError(NETWORK_TOO_LARGE_MESSAGE)
    return [label for _, label in sorted(label_rows)]


def save_model(
    spark: SparkSession, model: Transformer, folder: str, overwrite: bool = True
) -> None:
    """Save a fitted model or pipeline. The folder must be accessible to all executors."""
    versioned_folder = VersionedFolder(spark, folder)
    if not overwrite and versioned_folder.newest():
        raise FileExistsError(f"{folder} already holds a model")
    with versioned_folder.new_version() as path:
        model.write().session(spark).save(path)


def contains_saved_model(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder was last written by `save_model` rather than `save_weights`."""
    return exists(
        spark, join(VersionedFolder(spark, folder).current_path(), "metadata")
    )


def load_model(spark: SparkSession, folder: str) -> Transformer:
    """Load the latest model or pipeline, of any type, that `save_model` wrote to a folder."""
    path = VersionedFolder(spark, folder).current_path()
    return DefaultParamsReader.loadParamsInstance(path, spark)
