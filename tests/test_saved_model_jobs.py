"""Tests that models loaded from disk reproduce the fitted models' predictions."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tablelearn.plans.logistic import digits_logistic_full
from tablelearn.plans.saved_models import saved_model_scoring
from tablelearn.sources.models import (
    load_model,
    save_model,
    save_weights,
    load_stored_networks,
)
from tablelearn.training.estimators import NetworkModel
from tablelearn.training.stages import PixelScaler
from tests import brute_force


def assert_predictions_match_weights(
    rows, weights: list[np.ndarray], tables: str
) -> None:
    rows_by_id = {row.image_id: row for row in rows}
    assert len(rows) == len(rows_by_id) == len(brute_force.well_formed(tables))
    ids, x, labels = brute_force.load_digits(tables)
    probabilities = np.exp(brute_force.log_softmax(brute_force.outputs(weights, x)))
    assert np.allclose([rows_by_id[i].probability for i in ids], probabilities)
    assert [rows_by_id[i][2::2] for i in ids] == list(
        zip(labels, probabilities.argmax(axis=1))
    )


def test_scores_with_saved_classifier_and_pipeline(spark, data_dir, tmp_path):
    rows = saved_model_scoring(spark, data_dir, str(tmp_path)).collect()
    pipeline_rows = [row for row in rows if row.model_name == "chain"]
    network = load_model(spark, f"{tmp_path}/chain").stages[-1].network
    assert_predictions_match_weights(
        pipeline_rows, brute_force.flatten_layers(network.weights()), data_dir
    )

    loaded_predictions = {
        row.image_id: row.prediction for row in rows if row.model_name == "logistic"
    }
    fitted_rows = digits_logistic_full(spark, data_dir).collect()
    assert all(
        loaded_predictions[row.image_id] == row.prediction for row in fitted_rows
    )
    test_ids = set(brute_force.load_digits(data_dir, "test")[0])
    for name in ("logistic", "chain"):
        test_rows = [
            row for row in rows if row.model_name == name and row.image_id in test_ids
        ]
        assert np.mean([row.prediction == row.label for row in test_rows]) >= 0.4


@pytest.mark.parametrize("kind", ["weights", "pixel_chain"])
def test_model_type_is_inferred_from_saved_directory(spark, odd_dir, tmp_path, kind):
    [network] = load_stored_networks(spark, odd_dir, ["digit_small"])
    if kind == "weights":
        save_weights(spark, network, f"{tmp_path}/{kind}")
    else:
        stages = [
            PixelScaler(inputCol="pixels", outputCol="features"),
            NetworkModel(network),
        ]
        save_model(spark, PipelineModel(stages), f"{tmp_path}/{kind}")
    rows = saved_model_scoring(spark, odd_dir, model=f"{tmp_path}/{kind}").collect()
    assert {row.model_name for row in rows} == {kind}
    assert_predictions_match_weights(
        rows, brute_force.network(odd_dir, "digit_small"), odd_dir
    )
