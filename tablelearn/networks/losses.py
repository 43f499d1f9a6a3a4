"""Loss functions that return per-example losses, gradients and correctness flags for a batch."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class BatchLoss(NamedTuple):
    """Per-example losses, output gradients (`slopes`) and correct-prediction flags (`hits`)."""

    losses: np.ndarray
    slopes: np.ndarray
    hits: np.ndarray


LossFn = Callable[[np.ndarray, np.ndarray], BatchLoss]


def softmax_cross_entropy(logits: np.ndarray, labels: np.ndarray) -> BatchLoss:
    """Compute the negative natural log of each label's softmax probability, without clipping."""
    class_ids = labels.astype(np.int64)
    if (
        (class_ids != labels).any()
        or class_ids.min() < 0
        or class_ids.max() >= logits.shape[1]
    ):
        raise ValueError(f"a label is outside 0..{logits.shape[1] - 1}")
    label_indices = np.arange(len(class_ids)), class_ids
    shifted = logits - logits.max(axis=1, keepdims=True)
    gradients = np.exp(shifted)
    sum_exp = gradients.sum(axis=1)
    gradients /= sum_exp[:, None]
    gradients[label_indices] -= 1
    return BatchLoss(
        np.log(sum_exp) - shifted[label_indices],
        gradients,
        logits.argmax(axis=1) == class_ids,
    )


def squared_error(outputs: np.ndarray, targets: np.ndarray) -> BatchLoss:
    """Compute the squared error between a network's single output and the target."""
    if not np.isfinite(targets).all():
        raise ValueError("a target is NaN or infinite")
    errors = outputs - targets.astype(outputs.dtype)[:, None]
    return BatchLoss(errors[:, 0] ** 2, 2 * errors, np.zeros(len(targets), bool))
