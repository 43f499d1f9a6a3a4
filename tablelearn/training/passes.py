"""One pass of a network over a table: broadcast parameters, sum per partition, merge the sums.

A pass is an ordinary Spark job with no executor state, so failed tasks can be retried safely.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablelearn.arrow import split_batches
from tablelearn.networks.losses import BatchLoss, LossFn, softmax_cross_entropy
from tablelearn.networks.network import Network
from tablelearn.operators.scoring import broadcast_parameters
from tablelearn.training.examples import Batch, HeldExamples
from tablelearn.training.sums import sum_over_partitions

# Approximate size of each chunk of examples that a task feeds to the network.
CHUNK_BYTES = 1 << 20


class Tally(NamedTuple):
    """Metrics summed over examples. Losses are weighted, and `weight` is the total weight."""

    n_rows: int = 0
    n_correct: int = 0
    loss_sum: float = 0.0
    weight: float = 0.0

    @classmethod
    def of(cls, batch_loss: BatchLoss, weights: np.ndarray | float = 1.0) -> "Tally":
        """Compute the metrics for one batch, using per-example weights or a scalar weight."""
        weights = np.broadcast_to(weights, batch_loss.losses.shape)
        return cls(
            len(weights),
            batch_loss.hits.sum(),
            (batch_loss.losses * weights).sum(),
            weights.sum(),
        )

    def plus(self, other: "Tally") -> "Tally":
        """Return the field-wise sum of these metrics and `other`."""
        return Tally(*(left + right for left, right in zip(self, other)))

    @property
    def mean_loss(self) -> float | None:
        """The weighted mean loss, or None if there are no examples."""
        return self.loss_sum / self.weight if self.n_rows else None

    @property
    def accuracy(self) -> float | None:
        """The fraction of examples classified correctly, or None if there are no examples."""
        return self.n_correct / self.n_rows if self.n_rows else None


# The per-partition function of a pass. Yields a (metrics, vector) pair for each group of examples.
PartitionTask = Callable[
    [Network, Iterator[pa.RecordBatch]], Iterable[tuple[Tally, np.ndarray]]
]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `CHUNK_BYTES` to keep intermediate results small."""
    for batch in batches:
        yield from split_batches(
            [batch], max(1, batch.num_rows * CHUNK_BYTES // max(1, batch.nbytes))
        )


def run_pass(
    network: Network, examples: HeldExamples, task: PartitionTask, vector_size: int
) -> tuple[Tally, np.ndarray]:
    """Sum the metrics that `task` yields and average its vectors, weighted by row count.

    Each vector has `vector_size` elements. The average is all zeros if there are no rows.
    """
    layers = network.layers
    parameters_broadcast = broadcast_parameters(examples.rows.sparkSession, network)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        # Pack the metrics and vector into one array of doubles so that merging is a plain sum.
        for metrics, vector in task(
            Network(layers, parameters_broadcast.value), batches
        ):
            packed = np.empty(len(metrics) + vector_size)
            packed[: len(metrics)] = metrics
            np.multiply(metrics.n_rows, vector, out=packed[len(metrics) :])
            yield packed

    try:
        total = sum_over_partitions(
            examples.rows,
            process_partition,
            len(Tally()) + vector_size,
            examples.partitions,
        )
    finally:
        parameters_broadcast.destroy()
    n_rows, n_correct, loss_sum, weight = total[: len(Tally())].tolist()
    metrics = Tally(int(n_rows), int(n_correct), loss_sum, weight)
    return metrics, total[len(metrics) :] / max(1, metrics.n_rows)


def evaluate(
    network: Network, examples: HeldExamples, loss_fn: LossFn = softmax_cross_entropy
) -> Tally:
    """Compute loss and accuracy in double precision, with dropout disabled.

    Losses are weighted by the `weight` column if the examples have one.
    """

    def evaluate_partition(local_network: Network, batches: Iterator[pa.RecordBatch]):
        for chunk in iter_chunks(batches):
            _, features, labels = Batch.of(chunk)
            weights = (
                chunk["weight"].to_numpy() if "weight" in chunk.schema.names else 1.0
            )
            yield Tally.of(
                loss_fn(local_network.outputs(features), labels), weights
            ), np.empty(0)

    return run_pass(network.astype(np.float64), examples, evaluate_partition, 0)[0]
