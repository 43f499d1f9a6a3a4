"""The Adam optimizer with bias correction (Kingma and Ba, 2015)."""

from dataclasses import dataclass

import numpy as np

# Standard defaults for the moment decay rates, the division-by-zero guard and the learning rate.
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-8
DEFAULT_LEARNING_RATE = 0.001

# An update makes about a dozen passes over the data, so it uses blocks that fit in the CPU cache.
BLOCK_SIZE = 1 << 16


@dataclass
class Adam:
    """Optimizer state: the gradient's first and second moment estimates and the step count."""

    first: np.ndarray
    second: np.ndarray
    steps: int = 0

    @classmethod
    def fresh(cls, parameters: np.ndarray) -> "Adam":
        """Create zero-initialized state with the shape and dtype of the parameters."""
        return cls(np.zeros_like(parameters), np.zeros_like(parameters))

    def copy(self) -> "Adam":
        return Adam(self.first.copy(), self.second.copy(), self.steps)

    def update(self, parameters: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """Apply one step to `parameters` in place. `gradient` is overwritten as scratch space."""
        self.steps += 1
        bias_correction2_sqrt = (1 - BETA2**self.steps) ** 0.5
        step_size = rate * bias_correction2_sqrt / (1 - BETA1**self.steps)
        for start in range(0, len(parameters), BLOCK_SIZE):
            block = slice(start, start + BLOCK_SIZE)
            first_moment = self.first[block]
            second_moment = self.second[block]
            scratch = gradient[block]
            first_moment *= BETA1
            first_moment += (1 - BETA1) * scratch
            np.square(scratch, out=scratch)
            scratch *= 1 - BETA2
            second_moment *= BETA2
            second_moment += scratch

            np.sqrt(second_moment, out=scratch)
            scratch += EPSILON * bias_correction2_sqrt
            np.divide(first_moment, scratch, out=scratch)
            scratch *= step_size
            parameters[block] -= scratch
