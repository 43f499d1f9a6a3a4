"""The scaled forward-backward algorithm (Rabiner, 1989) for a batch of sequences."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tablelearn.llm.batches import offsets, ragged_row_indices, concat_ranges


class Posterior(NamedTuple):
    """Posterior state probabilities at each position, and expected transition counts."""

    states: np.ndarray
    transitions: np.ndarray
    log_total: float


class PackedSequences:
    """Sequences packed in time-major order: all first items, then all second items, and so on.

    Sequences are sorted longest first, so each time step is one product of contiguous matrices.
    `source` maps each packed position to its index in the ragged array, and `sequence` to its row.

    The recursions accept unnormalized weights: `start` per state, or per sequence and state;
    `transition` from state to state; and `emission` per packed position and state.
    """

    def __init__(self, lengths: np.ndarray):
        self.longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        self.steps = [
            slice(*bounds) for bounds in pairwise(offsets(batch_sizes).tolist())
        ]
        self.sequence = self.longest_first[concat_ranges(0, batch_sizes)]
        self.source = offsets(lengths)[self.sequence] + ragged_row_indices(batch_sizes)

    def _forward(
        self, start: np.ndarray, transition: np.ndarray, emission: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        alpha = np.empty_like(emission)
        scale = np.empty((len(emission), 1), emission.dtype)
        ones = np.ones((len(transition), 1), emission.dtype)
        shape = len(self.longest_first), len(transition)
        prior = np.broadcast_to(start, shape)[self.longest_first]
        for step in self.steps:
            alpha_t = alpha[step]
            np.multiply(prior[: len(alpha_t)], emission[step], out=alpha_t)
            alpha_t /= alpha_t.dot(ones, out=scale[step])
            prior = alpha_t.dot(transition)
        return alpha, scale

    def log_totals(
        self, start: np.ndarray, transition: np.ndarray, emission: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of the total weight of all state paths for each sequence."""
        _, scale = self._forward(start, transition, emission)
        return np.bincount(self.sequence, np.log(scale[:, 0]), len(self.longest_first))

    def posterior(
        self, start: np.ndarray, transition: np.ndarray, emission: np.ndarray
    ) -> Posterior:
        """Compute state posteriors and expected transition counts given the full sequences."""
        alpha, scale = self._forward(start, transition, emission)
        weighted_beta = emission / scale
        transition_transposed = np.ascontiguousarray(transition.T)
        transition_stats = np.zeros(transition.shape)
        for step, prev_step in pairwise(reversed(self.steps)):
            weighted_beta_t = weighted_beta[step]
            prev_rows = slice(prev_step.start, prev_step.start + len(weighted_beta_t))
            transition_stats += alpha[prev_rows].T.dot(weighted_beta_t)
            beta = weighted_beta_t.dot(transition_transposed)
            weighted_beta[prev_rows] *= beta
            alpha[prev_rows] *= beta
        return Posterior(
            alpha, transition_stats * transition, np.log(scale).sum(dtype=np.float64)
        )
