"""Tests that distributed training is independent of partitioning and task failures."""

import numpy as np
import pytest
from tablelearn.functions.scores import argmax
from tablelearn.networks.network import init_random_network
from tablelearn.operators import scoring
from tablelearn.training.examples import as_uncached_examples
from tablelearn.training.synchronous import compute_mean_gradient

INITIAL_NETWORK = init_random_network((6, 8, 3), dropout=0.2)
FAST_TRAINING_PARAMS = {
    "hidden": [16],
    "learningRate": 0.02,
    "epochs": 20,
    "epochsPerMerge": 10,
}


def compute_stats_and_gradient(df):
    stats, gradient = compute_mean_gradient(INITIAL_NETWORK, as_uncached_examples(df))
    return np.concatenate([stats, gradient])


def test_broadcast_parameters_rejects_oversized_network(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_PARAMETERS", 10)
    with pytest.raises(ValueError, match="at most 10 parameters"):
        scoring.broadcast_parameters(spark, INITIAL_NETWORK)
