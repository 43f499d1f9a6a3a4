"""Check executor-side network math against finite differences and closed-form results."""

import tracemalloc

import numpy as np
import pytest

from tablelearn.networks.adam import Adam
from tablelearn.networks.layers import Dropout, example_keys
from tablelearn.networks.losses import softmax_cross_entropy, squared_error
from tablelearn.networks.network import build_patch_backbone, init_random_network
from tests.builders import make_noise


def with_head(backbone):
    return backbone.then(init_random_network((backbone.n_outputs, 3)))


@pytest.mark.parametrize(
    ("network", "width", "loss"),
    [
        pytest.param(
            init_random_network((6, 5, 4, 3), 0.3),
            6,
            softmax_cross_entropy,
            id="dropout",
        ),
        pytest.param(init_random_network((2, 4, 1)), 2, squared_error, id="regression"),
        pytest.param(
            with_head(build_patch_backbone(init_random_network((12, 5, 4)), 4)),
            3 * 4 * 4,
            softmax_cross_entropy,
            id="patches",
        ),
    ],
)
def test_gradients_match_finite_differences(network, width, loss):
    rng, eps = np.random.default_rng(0), 1e-8
    x = make_noise(5, width)
    labels = np.arange(5) % 3
    keys = example_keys(np.arange(5), 0, 0)
    base_params = network.parameters + rng.normal(0, 0.01, network.parameters.size)

    def grad_and_loss(parameters):
        model = network.with_parameters(parameters.copy()).on_pixels(-1, 1)
        gradient, result = model.backpropagate(x, labels, loss, keys)
        return gradient, result.losses.mean()

    for direction in rng.normal(size=(5, base_params.size)):
        loss_diff = (
            grad_and_loss(base_params + eps * direction)[1]
            - grad_and_loss(base_params - eps * direction)[1]
        )
        assert grad_and_loss(base_params)[0] @ direction == pytest.approx(
            loss_diff / (2 * eps), rel=1e-4, abs=1e-6
        )


def test_adam_matches_reference_values():
    x = np.arange(100.0)
    weight = np.zeros(1)
    history = []
    adam = Adam.fresh(weight)
    for _ in range(5):
        adam.update(weight, 2 * (weight - 2) * np.mean(x**2), rate=0.1)
        history.append(weight[0])
    assert history == pytest.approx(
        [0.1, 0.199834, 0.299377, 0.398495, 0.497044], abs=1e-6
    )


def test_adam_update_avoids_model_sized_allocations():
    small_grads = np.random.default_rng(0).normal(size=(3, 1000)).astype(np.float32)
    repeats = 1000
    small_params = np.zeros(1000, np.float32)
    large_params = np.zeros(1000 * repeats, np.float32)
    small_adam = Adam.fresh(small_params)
    large_adam = Adam.fresh(large_params)
    large_grads = np.tile(small_grads, repeats)
    tracemalloc.start()
    try:
        for small_grad, large_grad in zip(small_grads, large_grads):
            small_adam.update(small_params, small_grad, rate=0.1)
            large_adam.update(large_params, large_grad, rate=0.1)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < large_params.nbytes / 4
    assert small_params.all() and np.array_equal(
        large_params, np.tile(small_params, repeats)
    )


def test_dropout_is_training_only_and_independent_of_batch_composition():
    x = np.ones((400, 50))
    keys = example_keys(np.arange(400), 0, 1)
    dropped, _ = Dropout(0.2).forward(None, x, keys)
    assert set(dropped.ravel()) == {0, 1.25} and dropped.mean() == pytest.approx(
        1, abs=0.02
    )
    assert np.array_equal(
        Dropout(0.2).forward(None, x[7:9], keys[7:9])[0], dropped[7:9]
    )
    assert np.array_equal(Dropout(0.2).forward(None, x, None)[0], x)


@pytest.mark.parametrize("label", [-1, 3, 0.5])
def test_cross_entropy_rejects_invalid_class_labels(label):
    with pytest.raises(ValueError, match="outside 0..2"):
        softmax_cross_entropy(np.zeros((1, 3)), np.array([label]))
