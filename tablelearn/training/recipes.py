"""Training configuration presets and the network training loop."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.networks.adam import DEFAULT_LEARNING_RATE
from tablelearn.networks.losses import LossFn, softmax_cross_entropy, squared_error
from tablelearn.networks.network import Network, init_random_network
from tablelearn.operators.batches import shuffled_equal_batch_indices
from tablelearn.session import estimate_num_partitions
from tablelearn.training.averaging import average_shards, random_shards
from tablelearn.training.examples import (
    FeatureExpansion,
    HeldExamples,
    held,
    held_arranged,
    held_expanded,
)
from tablelearn.training.passes import Tally, evaluate
from tablelearn.training.synchronous import TrainingState, train_on_batches

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for building a ReLU network and training it with Adam.

    If `steps_per_epoch` is set, training is synchronous and the rows are split evenly across steps.
    Otherwise, shards of `rows_per_shard` examples train in batches of `batch_size`, and their models
    are averaged every `epochs_per_merge` epochs. Larger shards give more sequential updates, and
    smaller ones give more parallelism. No setting depends on the data size or the cluster size.
    """

    hidden: tuple[int, ...] = (128,)
    dropout: float = 0.0
    rate: float = DEFAULT_LEARNING_RATE
    epochs: int = 10
    steps_per_epoch: int | None = None
    batch_size: int = 32
    rows_per_shard: int = 512
    epochs_per_merge: int = 1
    loss: LossFn = softmax_cross_entropy
    precision: type = np.float32
    seed: int = 0

    def new_network(self, n_inputs: int, n_outputs: int) -> Network:
        """Create a randomly initialized network with the configured architecture."""
        return init_random_network(
            (n_inputs, *self.hidden, n_outputs), self.dropout, self.seed
        )

    def held_shards(
        self, examples: DataFrame, expansion: FeatureExpansion | None = None
    ) -> AbstractContextManager[HeldExamples]:
        """Randomly shard the examples and cache them for the duration of a `with` block."""
        assign_shards = partial(
            random_shards, rows_per_shard=self.rows_per_shard, seed=self.seed
        )
        if expansion is None:
            return held_arranged(examples, assign_shards)
        return held_expanded(
            assign_shards(examples, expanded_bytes=expansion.row_bytes), expansion
        )

    def train_shards(
        self, state: TrainingState, shards: HeldExamples, epochs: Sequence[int]
    ) -> tuple[TrainingState, Tally]:
        """Run `average_shards` with this configuration."""
        hyperparameters = self.loss, self.rate, self.seed
        return average_shards(state, shards, self.batch_size, epochs, *hyperparameters)


# Layer sizes and training settings for the digit, regression and transfer-learning jobs.
NETWORK_PRESETS = {
    "mlp_deep": TrainingConfig(hidden=(256, 256), epochs=20, epochs_per_merge=4),
    "mlp_dropout": TrainingConfig(
        dropout=0.5,
        rate=0.0001,
        epochs=100,
        batch_size=64,
        rows_per_shard=1024,
        epochs_per_merge=20,
    ),
    "mlp_validated": TrainingConfig(dropout=0.2, epochs=5, steps_per_epoch=10),
    "mlp_online": TrainingConfig(dropout=0.2, epochs=10),
    "mlp_regression": TrainingConfig(
        hidden=(10,),
        epochs=5,
        steps_per_epoch=5,
        loss=squared_error,
        precision=np.float64,
    ),
    "mlp_line": TrainingConfig(
        hidden=(10,),
        rate=0.01,
        epochs=80,
        epochs_per_merge=20,
        loss=squared_error,
        precision=np.float64,
    ),
    "transfer_head": TrainingConfig(hidden=(), epochs=10),
    "residual_head": TrainingConfig(
        hidden=(), rate=0.01, epochs=40, epochs_per_merge=10
    ),
    "transfer_full": TrainingConfig(hidden=(), epochs=10, rows_per_shard=192),
}


class EpochResult(NamedTuple):
    """The network at the end of an epoch, with its training and validation metrics."""

    epoch: int
    network: Network
    train: Tally
    validation: Tally = Tally()


def _cache_unsharded(
    examples: DataFrame, expansion: FeatureExpansion | None
) -> AbstractContextManager[HeldExamples]:
    if expansion is None:
        return held(examples)
    n_partitions = estimate_num_partitions(
        examples.sparkSession, examples.count() * expansion.row_bytes
    )
    return held_expanded(examples.repartition(n_partitions, "id"), expansion)


def _train_synchronous_epochs(
    state: TrainingState,
    examples: DataFrame,
    recipe: TrainingConfig,
    expansion: FeatureExpansion | None,
) -> Iterator[EpochResult]:
    n_steps = recipe.steps_per_epoch
    seed = recipe.seed
    with _cache_unsharded(examples, expansion) as (cached_df, n_partitions):
        for epoch, batch_index in shuffled_equal_batch_indices(
            cached_df, n_steps, recipe.epochs, seed
        ).items():
            batched_examples = HeldExamples(
                cached_df.withColumn("batch", batch_index), n_partitions
            )
            state, metrics = train_on_batches(
                state, batched_examples, n_steps, recipe.loss, recipe.rate, seed
            )
            yield EpochResult(epoch, state.network, metrics)


def _train_averaged_epochs(
    state: TrainingState,
    examples: DataFrame,
    recipe: TrainingConfig,
    expansion: FeatureExpansion | None,
) -> Iterator[EpochResult]:
    with recipe.held_shards(examples, expansion) as shards:
        for round_epochs in batched(
            range(1, recipe.epochs + 1), recipe.epochs_per_merge
        ):
            state, metrics = recipe.train_shards(state, shards, round_epochs)
            yield EpochResult(round_epochs[-1], state.network, metrics)


def train_epochs(
    network: Network,
    examples: DataFrame,
    recipe: TrainingConfig,
    expansion: FeatureExpansion | None = None,
) -> Iterator[EpochResult]:
    """Train on the examples, yielding a result after each synchronous epoch or averaging round.

    If given, `expansion` is applied once, after the examples have been repartitioned.
    """
    if recipe.epochs < 1:
        return
    train_loop = (
        _train_synchronous_epochs if recipe.steps_per_epoch else _train_averaged_epochs
    )
    initial_state = TrainingState.start(network.astype(recipe.precision))
    for result in train_loop(initial_state, examples, recipe, expansion):
        if not result.train.n_rows:
            logger.warning("epoch %d had no examples to train on", result.epoch)
        yield result


def train_network(
    network: Network, examples: DataFrame, recipe: TrainingConfig
) -> Network:
    """Train for all epochs and return the final network in double precision."""
    for result in train_epochs(network, examples, recipe):
        network = result.network
    return network.astype(np.float64)


def train_with_validation(
    network: Network,
    train_df: DataFrame,
    validation: DataFrame,
    recipe: TrainingConfig,
    expansion: FeatureExpansion | None = None,
) -> Iterator[EpochResult]:
    """Run `train_epochs` and add validation metrics to each result, without affecting training."""
    with _cache_unsharded(validation, expansion) as validation_examples:
        for result in train_epochs(network, train_df, recipe, expansion):
            yield result._replace(
                validation=evaluate(result.network, validation_examples, recipe.loss)
            )
