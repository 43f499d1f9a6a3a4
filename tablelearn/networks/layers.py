"""Network layers. A layer stores only shapes; its parameters are a slice of one flat vector."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

ACTIVATIONS = ("linear", "relu")

# The increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# `backward(dy, gradient, propagate)` takes the output gradient `dy` and writes the parameter
# gradient into `gradient`. If `propagate` is true, it returns the input gradient.
BackwardFn = Callable[[np.ndarray, np.ndarray, bool], np.ndarray | None]


def splitmix64(keys: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    """Return the value at index `counter` of the SplitMix64 stream seeded by each key."""
    steps = np.atleast_1d(counter).astype(np.uint64) + np.uint64(1)
    bits = keys.astype(np.uint64) + steps * np.uint64(SPLITMIX_INCREMENT)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(SPLITMIX_MULTIPLIERS[0])
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(SPLITMIX_MULTIPLIERS[1])
    return bits ^ (bits >> np.uint64(31))


def example_keys(ids: np.ndarray, seed: int, counter: int) -> np.ndarray:
    """Derive a random key for each example, independent of how the data is partitioned."""
    return splitmix64(splitmix64(ids, seed), counter)


class Layer:
    """Base class for network layers. Has no parameters by default."""

    size = 0

    def forward(
        self, params: np.ndarray, x: np.ndarray, keys: np.ndarray | None
    ) -> tuple[np.ndarray, BackwardFn | None]:
        """Run the forward pass on batch `x` and return the outputs and the backward function.

        `keys` holds one random key per example during training and is None during inference. A
        layer that always precedes all trainable layers may return None as its backward function.
        """
        raise NotImplementedError


@dataclass(frozen=True)
class WeightedLayer(Layer):
    """A layer whose units each have `inputs` weights and a bias."""

    inputs: int
    units: int
    activation: str = "linear"

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(f"unknown activation {self.activation!r}")

    @property
    def size(self) -> int:
        return self.units * (self.inputs + 1)

    def split(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the weight matrix (one row per unit) and the bias vector."""
        return (
            params[: -self.units].reshape(self.units, self.inputs),
            params[-self.units :],
        )

    def activate(self, y: np.ndarray) -> np.ndarray:
        """Apply the activation in place."""
        return np.maximum(y, 0, out=y) if self.activation == "relu" else y

    def through_activation(self, dy: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Backpropagate through the activation. The derivative of ReLU at 0 is taken to be 0."""
        return dy * (y > 0) if self.activation == "relu" else dy


@dataclass(frozen=True)
class Dense(WeightedLayer):
    """A fully connected layer that computes `activation(x @ weights.T + bias)`."""

    def forward(self, params, x, keys):
        if x.shape[1] != self.inputs:
            raise ValueError(
                f"the layer takes {self.inputs} features, not {x.shape[1]}"
            )
        weights, bias = self.split(params)
        x = x.astype(params.dtype, copy=False)
        y = x @ weights.T
        y += bias
        y = self.activate(y)

        def backward(dy, gradient, propagate):
            dy = self.through_activation(dy, y)
            weight_gradient, bias_gradient = self.split(gradient)
            np.matmul(dy.T, x, out=weight_gradient)
            dy.sum(axis=0, out=bias_gradient)
            return dy @ weights if propagate else None

        return y, backward


@dataclass(frozen=True)
class Rescale(Layer):
    """Scales and shifts the inputs, so that pixels can be sent to tasks as raw bytes."""

    divisor: float
    shift: float = 0.0

    def forward(self, params, x, keys):
        y = x.astype(params.dtype)
        y /= self.divisor
        if self.shift:
            y += self.shift
        return y, lambda dy, gradient, propagate: dy / self.divisor


@dataclass(frozen=True)
class Dropout(Layer):
    """During training, zeroes inputs with probability `rate` and scales up the rest.

    Layers with different `stream` numbers draw independent masks from the same example keys.
    """

    rate: float
    stream: int = 0

    def forward(self, params, x, keys):
        if keys is None:
            return x, lambda dy, gradient, propagate: dy
        width = x.shape[1]
        random_bits = splitmix64(
            splitmix64(keys, self.stream)[:, None], np.arange((width + 3) // 4)
        )
        keep_mask = random_bits.view(np.uint16)[:, :width] >= round(self.rate * 2**16)
        scaled_mask = keep_mask * x.dtype.type(1 / (1 - self.rate))
        return x * scaled_mask, lambda dy, gradient, propagate: dy * scaled_mask


@dataclass(frozen=True)
class Patches(Layer):
    """Splits square channels-first RGB inputs into patches, one output row per patch."""

    side: int
    patch: int

    def forward(self, params, x, keys):
        grid_size = self.side // self.patch
        grid = x.reshape(len(x), 3, grid_size, self.patch, grid_size, self.patch)
        return grid.transpose(0, 2, 4, 1, 3, 5).reshape(-1, 3 * self.patch**2), None


@dataclass(frozen=True)
class MeanPool(Layer):
    """Averages each channel over the `positions` patches or pixels of an example."""

    positions: int

    def forward(self, params, x, keys):
        def backward(dy, gradient, propagate):
            return np.repeat(dy / self.positions, self.positions, axis=0).reshape(
                x.shape
            )

        return x.reshape(-1, self.positions, x.shape[-1]).mean(axis=1), backward


@dataclass(frozen=True)
class Sequential(Layer):
    """Applies a sequence of layers in order."""

    layers: tuple[Layer, ...]

    @property
    def size(self) -> int:
        return sum(layer.size for layer in self.layers)

    def forward(self, params, x, keys):
        tape, start = [], 0
        for layer in self.layers:
            param_slice = slice(start, start + layer.size)
            x, backward_fn = layer.forward(params[param_slice], x, keys)
            tape.append((param_slice, backward_fn))
            start = param_slice.stop

        def backward(dy, gradient, propagate):
            for param_slice, backward_fn in reversed(tape):
                if propagate or param_slice.stop > 0:
                    dy = backward_fn(
                        dy, gradient[param_slice], propagate or param_slice.start > 0
                    )
            return dy

        return x, backward
