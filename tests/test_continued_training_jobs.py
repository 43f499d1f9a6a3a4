"""Test that training from fixed initial weights numerically matches a single-machine loop."""

import numpy as np
import pytest

from tablelearn.plans import continued_training, transfer
from tablelearn.sources.models import load_weights
from tests import brute_force
from tests.comparing import assert_rows_equal


def assert_saved_weights_match(spark, folder, expected):
    for actual_param, expected_param in zip(
        brute_force.flatten_layers(load_weights(spark, str(folder))), expected
    ):
        assert actual_param == pytest.approx(expected_param, abs=1e-9)


def test_network_gradient(spark, tables):
    _, x, y = brute_force.load_digits(tables, "train")
    expected = brute_force.gradient(brute_force.network(tables, "digit_small"), x, y)
    assert_rows_equal(
        continued_training.network_gradient(spark, tables),
        brute_force.unit_rows(expected),
    )


def test_network_adam_steps(spark, tables, tmp_path):
    _, x, y = brute_force.load_digits(tables, "train")
    expected = brute_force.adam_trajectory(
        brute_force.network(tables, "digit_small"), [(x, y)] * 5
    )[-1]
    result = continued_training.network_adam_steps(spark, tables, str(tmp_path))
    assert_rows_equal(result, brute_force.unit_rows(expected), atol=1e-10)
    assert_saved_weights_match(spark, tmp_path, expected)


def test_empty_input_produces_zero_gradient_and_unchanged_weights(spark, empty_dir):
    initial_params = brute_force.network(empty_dir, "digit_small")
    zero_gradient = brute_force.unit_rows([0 * param for param in initial_params])
    assert_rows_equal(
        continued_training.network_gradient(spark, empty_dir), zero_gradient
    )
    result = continued_training.network_adam_steps(spark, empty_dir)
    assert_rows_equal(result, brute_force.unit_rows(initial_params))


def test_line_adam_steps(spark, tables):
    x, y = brute_force.load_finite_points(tables)
    x = x[:, None]
    trajectory = brute_force.adam_trajectory(
        brute_force.network(tables, "line_net"), [(x, y)] * 25
    )
    expected = [
        (step, ((brute_force.outputs(params, x)[:, 0] - y) ** 2).mean(), params[-1][0])
        for step, params in enumerate(trajectory)
    ]
    assert_rows_equal(continued_training.line_adam_steps(spark, tables), expected)


def test_resumed_training_equals_uninterrupted_training(spark, tables, tmp_path):
    _, x, y = brute_force.load_digits(tables, "train")
    batch_ids = 10 * np.arange(len(y)) // len(y)
    batches = [(x[batch_ids == b], y[batch_ids == b]) for b in range(10)]
    trajectory = brute_force.adam_trajectory(
        brute_force.network(tables, "digit_small"), batches * 5
    )
    test_data = brute_force.load_digits(tables, "test")[1:]
    expected = [
        (e, *brute_force.loss_and_accuracy(p, *test_data))
        for e, p in enumerate(trajectory[::10])
    ]

    continued_training.resumable_training_history(
        spark, tables, str(tmp_path), epochs=1
    )
    partial_checkpoint = tmp_path / "state" / "v000002-epoch2"
    partial_checkpoint.mkdir()
    # Simulate an interrupted write with a truncated checkpoint file.
    (partial_checkpoint / "part-00000.parquet").write_bytes(b"PAR1")
    result = continued_training.resumable_training_history(spark, tables, str(tmp_path))
    assert_rows_equal(result, expected)
    assert_saved_weights_match(spark, tmp_path / "model", trajectory[-1])


def test_averaged_shard_training(spark, tables, tmp_path):
    _, x, y = brute_force.load_digits(tables, "train")
    trajectory = [brute_force.network(tables, "digit_small")]
    for _ in range(3):
        averaged_params = [0] * 4
        for start in range(0, len(y), 512):
            stop = min(start + 512, len(y))
            batches = [(x[i : i + 32], y[i : i + 32]) for i in range(start, stop, 32)]
            shard_params = brute_force.adam_trajectory(trajectory[-1], batches)[-1]
            averaged_params = [
                acc + param * (stop - start) / len(y)
                for acc, param in zip(averaged_params, shard_params)
            ]
        trajectory.append(averaged_params)
    expected = [
        (i, *brute_force.loss_and_accuracy(params, x, y))
        for i, params in enumerate(trajectory)
    ]
    assert_rows_equal(
        continued_training.averaged_shard_training(spark, tables, str(tmp_path)),
        expected,
    )
    assert_saved_weights_match(spark, tmp_path, trajectory[-1])


def test_embedding_head_steps(spark, tables):
    rows = brute_force.usable_embeddings(tables)
    raw_labels = [row["label"] for row in rows]
    labels, y, counts = np.unique(raw_labels, return_inverse=True, return_counts=True)
    initial_params = [np.zeros((len(labels), 64)), np.zeros(len(labels))]
    x = np.array([row["embedding"] for row in rows])
    weights, bias = brute_force.adam_trajectory(initial_params, [(x, y)] * 10)[-1]
    expected = list(zip(labels, counts, bias, weights))
    assert_rows_equal(transfer.embedding_head_steps(spark, tables), expected, atol=1e-9)
