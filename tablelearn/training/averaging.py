"""Distributed mini-batch training by model averaging (Zinkevich et al., 2010).

The examples are partitioned once into fixed-size shards, so more data only adds more shards. In each
pass, every shard trains a local copy of the network and optimizer, and the copies are then averaged,
weighted by row count. A pass runs as one Spark job regardless of how many updates it performs.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, size, zeroifnull
from pyspark.sql.types import BinaryType

from tablelearn.functions.draws import uniform_index
from tablelearn.networks.adam import DEFAULT_LEARNING_RATE, Adam
from tablelearn.networks.layers import example_keys
from tablelearn.networks.losses import LossFn, softmax_cross_entropy
from tablelearn.networks.network import Network
from tablelearn.operators.ranking import rank_by
from tablelearn.session import parallelism, estimate_num_partitions
from tablelearn.training.examples import Batch, HeldExamples
from tablelearn.training.passes import Tally, run_pass
from tablelearn.training.synchronous import TrainingState

# A task processes the shards in its partition sequentially, holding one in memory at a time.
PARTITION_ROWS = 1 << 19


def _partition_by_shard(
    examples: DataFrame, shard_id: Column, num_shards: int, min_partitions: int
) -> DataFrame:
    """Add a `shard` column and repartition so each shard is in one partition, sorted by id."""
    target_partitions = max(parallelism(examples.sparkSession), min_partitions)
    num_partitions = max(1, min(num_shards, target_partitions))
    return (
        examples.select("id", "features", "label", shard_id.alias("shard"))
        .repartitionById(num_partitions, (col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", "id")
    )


def random_shards(
    examples: DataFrame, rows_per_shard: int, seed: int, expanded_bytes: int = 0
) -> DataFrame:
    """Randomly assign examples to shards of up to about `rows_per_shard` rows. Scans the input twice.

    Partitions are sized to allow each row to grow to `expanded_bytes` downstream.
    """
    is_packed = isinstance(examples.schema["features"].dataType, BinaryType)
    row_bytes = length("features") if is_packed else size("features") * 8
    n_rows, n_bytes = examples.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    num_shards = math.ceil(n_rows / rows_per_shard)
    shard_id = uniform_index(num_shards, seed, "shard", "id")
    min_partitions = estimate_num_partitions(
        examples.sparkSession, max(n_bytes, n_rows * expanded_bytes)
    )
    return _partition_by_shard(examples, shard_id, num_shards, min_partitions)


def ordered_shards(examples: DataFrame, rows_per_shard: int) -> DataFrame:
    """Split examples in id order into shards of `rows_per_shard` rows. Scans the input three times."""
    ranking = rank_by(examples, "id")
    num_shards = math.ceil(ranking.total / rows_per_shard)
    shard_id = expr(f"position div {rows_per_shard:d}")
    return _partition_by_shard(
        ranking.numbered(), shard_id, num_shards, ranking.total // PARTITION_ROWS
    )


def _regroup_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[Batch]:
    """Yield one `Batch` per shard from Arrow batches that may not align with shard boundaries."""

    def split_at_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
            for start, stop in pairwise([0, *boundaries, batch.num_rows]):
                yield batch.slice(start, stop - start)

    for _, chunks in groupby(
        split_at_boundaries(), lambda chunk: chunk["shard"][0].as_py()
    ):
        yield Batch.of(pa.concat_batches(list(chunks)))


def average_shards(
    state: TrainingState,
    shards: HeldExamples,
    batch_size: int,
    epochs: Sequence[int] = (1,),
    loss_fn: LossFn = softmax_cross_entropy,
    learning_rate: float = DEFAULT_LEARNING_RATE,
    seed: int = 0,
    shuffle: bool = True,
) -> tuple[TrainingState, Tally]:
    """Train each shard independently for the given epoch numbers, and average the resulting states.

    The returned metrics cover only the last epoch, and the loss is the mean of the per-batch means.
    """
    network, optimizer = state

    def train_shard(initial_network: Network, shard: Batch) -> tuple[Tally, np.ndarray]:
        local_network = initial_network.with_parameters(
            initial_network.parameters.copy()
        )
        adam = optimizer.copy()
        shard_metrics = Tally()
        for epoch_count, epoch in enumerate(epochs, start=1):
            keys = example_keys(shard.ids, seed, epoch)
            order = np.argsort(keys) if shuffle else np.arange(len(keys))
            for indices in np.split(order, range(batch_size, len(order), batch_size)):
                features = shard.features[indices]
                labels = shard.labels[indices]
                gradient, result = local_network.backpropagate(
                    features, labels, loss_fn, keys[indices]
                )
                adam.update(local_network.parameters, gradient, learning_rate)
                if epoch_count == len(epochs):
                    shard_metrics = shard_metrics.plus(
                        Tally.of(result, 1 / len(indices))
                    )
        return shard_metrics, np.concatenate(
            [local_network.parameters, adam.first, adam.second, [adam.steps]]
        )

    def train_partition(initial_network: Network, batches: Iterator[pa.RecordBatch]):
        return (
            train_shard(initial_network, shard) for shard in _regroup_by_shard(batches)
        )

    metrics, mean_state = run_pass(
        network, shards, train_partition, 3 * network.parameters.size + 1
    )
    if not metrics.n_rows:
        return state, metrics
    parameters, *moments = (
        mean_state[:-1].astype(network.parameters.dtype).reshape(3, -1)
    )
    adam = Adam(*moments, round(mean_state[-1]))
    return TrainingState(network.with_parameters(parameters), adam), metrics
