"""Networks as a sequence of layers and a flat parameter vector that Spark can sum and broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tablelearn.networks.layers import (
    Sequential,
    Dense,
    Dropout,
    Layer,
    MeanPool,
    Patches,
    Rescale,
)
from tablelearn.networks.losses import BatchLoss, LossFn


class LayerWeights(NamedTuple):
    """The storage format of a layer: one row of weights and one bias per unit."""

    activation: str
    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True, eq=False)
class Network:
    """A network that runs in the dtype of `parameters`, laid out per layer as weights then biases."""

    layers: tuple[Layer, ...]
    parameters: np.ndarray

    @classmethod
    def from_weights(
        cls, layers: Sequence[Layer], layer_weights: Sequence[LayerWeights]
    ) -> "Network":
        """Build a network from layers and their stored weights, upcast to float64."""
        expected_shapes = [
            (layer.units, layer.inputs) for layer in layers if layer.size
        ]
        actual_shapes = [layer.weights.shape for layer in layer_weights]
        if actual_shapes != expected_shapes:
            raise ValueError(
                f"expected layers of (units, inputs) {expected_shapes}, found {actual_shapes}"
            )
        flat_arrays = [
            array.ravel()
            for layer in layer_weights
            for array in (layer.weights, layer.bias)
        ]
        return cls(tuple(layers), np.concatenate(flat_arrays, dtype=np.float64))

    def weights(self) -> list[LayerWeights]:
        """Return the weights of each layer that has parameters, in order."""
        layer_weights, start = [], 0
        for layer in self.layers:
            if layer.size:
                params = self.parameters[start : start + layer.size]
                layer_weights.append(
                    LayerWeights(layer.activation, *layer.split(params))
                )
                start += layer.size
        return layer_weights

    @property
    def n_inputs(self) -> int:
        """The input dimension of the first weighted layer."""
        return self.weights()[0].weights.shape[1]

    @property
    def n_outputs(self) -> int:
        """The number of units in the last weighted layer."""
        return len(self.weights()[-1].bias)

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        """Return a network with the same layers and the given parameters, which are not copied."""
        return Network(self.layers, parameters)

    def astype(self, dtype: type) -> "Network":
        """Return a copy with the parameters cast to `dtype`."""
        return self.with_parameters(self.parameters.astype(dtype))

    def then(self, other: "Network") -> "Network":
        """Return a network that feeds this network's outputs into `other`."""
        parameters = np.concatenate([self.parameters, other.parameters])
        return Network(self.layers + other.layers, parameters)

    def on_pixels(self, low: float = 0.0, high: float = 1.0) -> "Network":
        """Return a network that accepts raw 0..255 pixels and rescales them to `low..high`."""
        # Extract patches while the pixels are still bytes, so each batch is upcast only once.
        insert_at = 1 if isinstance(self.layers[0], Patches) else 0
        rescale = Rescale(255 / (high - low), low)
        return Network(
            (*self.layers[:insert_at], rescale, *self.layers[insert_at:]),
            self.parameters,
        )

    def _forward(self, x: np.ndarray, keys: np.ndarray | None):
        return Sequential(self.layers).forward(self.parameters, x, keys)

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """Run inference on a batch of examples, with dropout disabled."""
        return self._forward(x, None)[0]

    def backpropagate(
        self,
        x: np.ndarray,
        labels: np.ndarray,
        loss_fn: LossFn,
        keys: np.ndarray | None,
    ) -> tuple[np.ndarray, BatchLoss]:
        """Return the gradient of the batch's mean loss and the per-example losses."""
        outputs, backward = self._forward(x, keys)
        batch_loss = loss_fn(outputs, labels)
        gradient = np.empty_like(self.parameters)
        backward(batch_loss.slopes / len(labels), gradient, False)
        return gradient, batch_loss


def build_dense_network(layer_weights: Sequence[LayerWeights]) -> Network:
    """Build a fully connected network, taking layer sizes and activations from stored weights."""
    sizes = [
        layer_weights[0].weights.shape[1],
        *(len(layer.bias) for layer in layer_weights),
    ]
    layers = [
        Dense(*dims, layer.activation)
        for dims, layer in zip(pairwise(sizes), layer_weights)
    ]
    return Network.from_weights(layers, layer_weights)


def init_random_network(
    sizes: Sequence[int], dropout: float = 0.0, seed: int = 0
) -> Network:
    """Initialize an MLP: ReLU hidden layers, each followed by dropout, and a linear output layer.

    Weights use Glorot uniform initialization (Glorot and Bengio, 2010), and biases start at zero.
    """
    if len(sizes) < 2 or min(sizes) < 1 or not 0 <= dropout < 1:
        raise ValueError(
            f"cannot build a network of sizes {sizes} with dropout {dropout}"
        )
    rng = np.random.default_rng(seed)
    layers, layer_weights = [], []
    for depth, (inputs, units) in enumerate(pairwise(sizes), start=1):
        activation = "relu" if depth < len(sizes) - 1 else "linear"
        limit = (6 / (inputs + units)) ** 0.5
        weights = rng.uniform(-limit, limit, (units, inputs))
        layer_weights.append(LayerWeights(activation, weights, np.zeros(units)))
        layers.append(Dense(inputs, units, activation))
        if dropout and activation == "relu":
            layers.append(Dropout(dropout, stream=depth))
    return Network.from_weights(layers, layer_weights)


def build_patch_backbone(patch_network: Network, side: int) -> Network:
    """Build a backbone that mean-pools `patch_network` over the patches of a square RGB photo."""
    patch_size = round((patch_network.n_inputs / 3) ** 0.5)
    if 3 * patch_size**2 != patch_network.n_inputs or side % patch_size:
        raise ValueError(
            f"{patch_network.n_inputs} inputs are no patch of a {side}-pixel photo"
        )
    layers = (
        Patches(side, patch_size),
        *patch_network.layers,
        MeanPool((side // patch_size) ** 2),
    )
    return Network(layers, patch_network.parameters)
