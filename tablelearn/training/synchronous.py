"""Synchronous data-parallel training: one Spark job and one Adam update per batch.

The result does not depend on how the rows are partitioned. Since every update runs a job, this
suits full-batch or large-batch training; use `averaging` for small batches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from tablelearn.networks.adam import DEFAULT_LEARNING_RATE, Adam
from tablelearn.networks.layers import example_keys
from tablelearn.networks.losses import LossFn, softmax_cross_entropy
from tablelearn.networks.network import Network
from tablelearn.sources.models import validate_network_size
from tablelearn.training.examples import Batch, HeldExamples
from tablelearn.training.passes import Tally, iter_chunks, run_pass


class TrainingState(NamedTuple):
    """The network and optimizer state needed to resume training."""

    network: Network
    adam: Adam

    @classmethod
    def start(cls, network: Network) -> "TrainingState":
        """Create the initial state for a network, with a newly initialized optimizer."""
        validate_network_size(network)
        return cls(network, Adam.fresh(network.parameters))

    def updated(
        self, gradient: np.ndarray, learning_rate: float = DEFAULT_LEARNING_RATE
    ) -> "TrainingState":
        """Return a new state after one Adam update, without mutating this one."""
        parameters = self.network.parameters.copy()
        adam = self.adam.copy()
        adam.update(parameters, gradient.astype(parameters.dtype), learning_rate)
        return TrainingState(self.network.with_parameters(parameters), adam)


def compute_mean_gradient(
    network: Network,
    examples: HeldExamples,
    loss_fn: LossFn = softmax_cross_entropy,
    seed: int = 0,
    step: int = 0,
) -> tuple[Tally, np.ndarray]:
    """Return the metrics and the mean loss gradient. `seed` and `step` determine dropout masks."""

    def compute_partition_gradients(
        local_network: Network, batches: Iterator[pa.RecordBatch]
    ):
        for ids, features, labels in map(Batch.of, iter_chunks(batches)):
            dropout_keys = example_keys(ids, seed, step)
            gradient, batch_loss = local_network.backpropagate(
                features, labels, loss_fn, dropout_keys
            )
            yield Tally.of(batch_loss), gradient

    return run_pass(
        network, examples, compute_partition_gradients, network.parameters.size
    )


def train_step(
    state: TrainingState,
    examples: HeldExamples,
    loss_fn: LossFn = softmax_cross_entropy,
    learning_rate: float = DEFAULT_LEARNING_RATE,
    seed: int = 0,
) -> tuple[TrainingState, Tally]:
    """Apply one update using all examples, if any. Metrics are computed before the update."""
    metrics, gradient = compute_mean_gradient(
        state.network, examples, loss_fn, seed, state.adam.steps
    )
    if metrics.n_rows:
        state = state.updated(gradient, learning_rate)
    return state, metrics


def train_on_batches(
    state: TrainingState,
    examples: HeldExamples,
    n_batches: int,
    loss_fn: LossFn = softmax_cross_entropy,
    learning_rate: float = DEFAULT_LEARNING_RATE,
    seed: int = 0,
) -> tuple[TrainingState, Tally]:
    """Train for one epoch, with one update for each value 0..n_batches-1 of the `batch` column.

    A batch's gradient is summed across partitions, so the examples do not need to be shuffled.
    """
    epoch_metrics = Tally()
    for batch_index in range(n_batches):
        state, batch_metrics = train_step(
            state,
            examples.where(col("batch") == batch_index),
            loss_fn,
            learning_rate,
            seed,
        )
        epoch_metrics = epoch_metrics.plus(batch_metrics)
    return state, epoch_metrics
