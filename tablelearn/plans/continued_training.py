"""Resume training from saved networks, and save and reload network weights."""

from functools import partial, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablelearn.networks.losses import squared_error
from tablelearn.networks.network import Network
from tablelearn.operators.batches import equal_batch_index
from tablelearn.plans.inputs import (
    read_digit_examples,
    load_digit_network,
    read_line_examples,
    load_saved_network,
)
from tablelearn.session import map_concurrently
from tablelearn.sources.models import UNIT_COLUMNS, save_weights, to_unit_table
from tablelearn.sources.tables import (
    read_input,
    read_table,
    overwrite_table,
    create_small_df,
)
from tablelearn.storage import join, list_folder, resolve_output_folder
from tablelearn.training.averaging import average_shards, ordered_shards
from tablelearn.training.examples import held, held_arranged, as_uncached_examples
from tablelearn.training.passes import evaluate
from tablelearn.training.snapshots import SnapshotStore, train_resumably
from tablelearn.training.synchronous import (
    TrainingState,
    compute_mean_gradient,
    train_step,
)

BATCHES_PER_EPOCH = 10
MAX_SAVED_NETWORKS = 256


def _network_to_df(spark: SparkSession, network: Network) -> DataFrame:
    return spark.createDataFrame(to_unit_table(network).drop_columns(["activation"]))


def network_gradient(
    spark: SparkSession, data_dir: str, model: str = "digit_small"
) -> DataFrame:
    """Compute the gradient of a saved network's mean loss over the whole training split.

    The result has one row per unit, in the same layout as saved weights. Use it to detect dead
    units and vanishing gradients before training.
    """
    network = load_digit_network(spark, data_dir, model)
    _, gradient = compute_mean_gradient(
        network, as_uncached_examples(read_digit_examples(spark, data_dir, "train"))
    )
    return _network_to_df(spark, network.with_parameters(gradient)).withColumnsRenamed(
        {"bias": "bias_gradient", "weights": "weight_gradients"}
    )


def network_adam_steps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = "digit_small",
    steps: int = 5,
) -> DataFrame:
    """Apply full-batch Adam updates to a saved digit network, then save and return its weights.

    Each update uses the whole training split, so the result is independent of cluster size.
    """
    state = TrainingState.start(load_digit_network(spark, data_dir, model))
    with held(read_digit_examples(spark, data_dir, "train")) as examples:
        for _ in range(steps):
            state, _ = train_step(state, examples)
    save_weights(
        spark, state.network, resolve_output_folder(spark, output, "network_adam_steps")
    )
    return _network_to_df(spark, state.network)


def line_adam_steps(
    spark: SparkSession, data_dir: str, model: str = "line_net", steps: int = 25
) -> DataFrame:
    """Apply full-batch Adam updates to the saved regression network and return its loss curve.

    Step 0 is the network before any update. The result is empty if the input has no finite points.
    """
    state = TrainingState.start(load_saved_network(spark, data_dir, model, n_inputs=1))
    loss_curve = []
    with held(read_line_examples(spark, data_dir)) as examples:
        for step in range(steps + 1):
            output_bias = state.network.weights()[-1].bias[0]
            state, pre_update_metrics = train_step(state, examples, squared_error)
            if not pre_update_metrics.n_rows:
                break
            loss_curve.append((step, pre_update_metrics.mean_loss, output_bias))
    return create_small_df(
        spark, loss_curve, "step int, mse double, output_bias double"
    )


def _assign_equal_batches(examples: DataFrame) -> DataFrame:
    batched_df = examples.withColumn(
        "batch", equal_batch_index(examples, BATCHES_PER_EPOCH)
    )
    return batched_df.sortWithinPartitions("batch")


def resumable_training_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 5,
    pause_after: int = 2,
) -> DataFrame:
    """Train the small digit network in synchronous mini-batches, validating after every epoch.

    Training stops after epoch `pause_after` and resumes using only the snapshot in the `state`
    subfolder, as a later run with the same output folder would. The final weights are saved in
    the `model` subfolder.
    """
    output_dir = resolve_output_folder(spark, output, "resumable_training_history")
    store = SnapshotStore(spark, join(output_dir, "state"))
    initial_network = load_digit_network(spark, data_dir, "digit_small")
    with (
        held_arranged(
            read_digit_examples(spark, data_dir, "train"), _assign_equal_batches
        ) as train,
        held(read_digit_examples(spark, data_dir, "test")) as test,
    ):
        train_resumably(
            store,
            train,
            test,
            BATCHES_PER_EPOCH,
            min(pause_after, epochs),
            initial_network,
        )
        network, history = train_resumably(
            store, train, test, BATCHES_PER_EPOCH, epochs
        )
    save_weights(spark, network, join(output_dir, "model"))
    rows = [
        (epoch, metrics.mean_loss, metrics.accuracy)
        for epoch, metrics in enumerate(history)
    ]
    return create_small_df(
        spark, rows, "epoch int, val_loss double, val_accuracy double"
    )


def averaged_shard_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 3,
    shard_rows: int = 512,
    batch_size: int = 32,
) -> DataFrame:
    """Train the small digit network on id-ordered shards, averaging weights after every epoch.

    Shards run many mini-batch updates in parallel, using one Spark job per epoch, and the optimizer
    state is reset at the start of each epoch. Save the final weights and return the training loss
    and accuracy before training and after each averaging round.
    """
    network = load_digit_network(spark, data_dir, "digit_small")
    assign_shards = partial(ordered_shards, rows_per_shard=shard_rows)
    with held_arranged(
        read_digit_examples(spark, data_dir, "train"), assign_shards
    ) as shards:
        history = [evaluate(network, shards)]
        for _ in range(epochs):
            initial_state = TrainingState.start(network)
            (network, _), _ = average_shards(
                initial_state, shards, batch_size, shuffle=False
            )
            history.append(evaluate(network, shards))
    save_weights(
        spark, network, resolve_output_folder(spark, output, "averaged_shard_training")
    )
    rows = [
        (round_no, metrics.mean_loss, metrics.accuracy)
        for round_no, metrics in enumerate(history)
    ]
    return create_small_df(
        spark, rows, "round_no int, mean_loss double, accuracy double"
    )


def _encode_folder_name(model_name: str) -> str:
    return quote(model_name, safe="").replace(".", "%2E")


def network_save_overwrite(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    replaced: str = "digit_deep",
    replacement: str = "digit_small",
) -> DataFrame:
    """Save each network to its own folder, overwrite `replaced` with `replacement`, and reload all.

    The result has one row per unit in each folder. No rows from the overwritten network remain.
    """
    output_dir = resolve_output_folder(spark, output, "network_save_overwrite")
    weights_df = read_input(spark, data_dir, "net_weights")
    name_rows = weights_df.select("model_name").distinct().take(MAX_SAVED_NETWORKS + 1)
    model_names = [row.model_name for row in name_rows]
    if len(model_names) > MAX_SAVED_NETWORKS:
        raise ValueError(f"net_weights holds more than {MAX_SAVED_NETWORKS} networks")

    def save(model_name: str, under: str | None = None) -> None:
        units_df = weights_df.where(col("model_name") == model_name).select(
            *UNIT_COLUMNS
        )
        overwrite_table(
            units_df, join(output_dir, _encode_folder_name(under or model_name))
        )

    def load(folder_name: str) -> DataFrame:
        units_df = read_table(
            spark,
            join(output_dir, folder_name),
            weights_df.select(*UNIT_COLUMNS).schema,
        )
        return units_df.select(lit(unquote(folder_name)).alias("folder"), "*")

    map_concurrently(spark, save, model_names)
    save(replacement, under=replaced)
    return reduce(DataFrame.union, map(load, list_folder(spark, output_dir)))
