"""Tests for the row selection and holdout accuracy of the logistic regression jobs."""

from math import sqrt

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayes
from pyspark.ml.feature import VectorAssembler

from tablelearn.plans import logistic
from tablelearn.sources.models import load_model
from tablelearn.sources.tables import WIDE_PIXEL_COLUMNS
from tests import brute_force


def to_pandas(df):
    return df.toArrow().to_pandas()


def min_expected_accuracy(n_train: int) -> float:
    return 0.8 if n_train >= 1000 else 0.4 if n_train >= 100 else 0.0


def get_train_slice_labels(tables: str, percent: int) -> dict[int, int]:
    """Return labels by image ID for usable images in the first `percent`% of the training split."""
    train_ids = brute_force.split_ids(tables, "train")
    slice_ids = set(train_ids[: (len(train_ids) * percent + 50) // 100])
    ids, _, labels = brute_force.load_digits(tables, "train")
    return {i: label for i, label in zip(ids, labels) if i in slice_ids}


def check_holdout_result(pdf, id_col: str, labels: dict[int, int]) -> float:
    """Validate a holdout result's rows, train/test split and reported accuracy.

    Return the test accuracy, or 1.0 if the test set is empty.
    """
    assert sorted(zip(pdf[id_col], pdf.label)) == sorted(labels.items())
    test_pdf = pdf[pdf.side == "test"]
    assert set(pdf.side) <= {"train", "test"}
    assert abs(len(test_pdf) - len(pdf) / 5) <= 4 * sqrt(0.16 * len(pdf))
    assert pdf.prediction.between(0, 9).all()
    accuracy = (test_pdf.prediction == test_pdf.label).mean()
    assert pdf.test_accuracy.tolist() == pytest.approx(
        [accuracy] * len(pdf), nan_ok=True
    )
    return accuracy if len(test_pdf) else 1.0


def test_quick_job_uses_first_ten_percent(spark, tables):
    pdf = to_pandas(logistic.digits_logistic_quick(spark, tables))
    accuracy = check_holdout_result(pdf, "image_id", get_train_slice_labels(tables, 10))
    assert accuracy >= min_expected_accuracy((pdf.side == "train").sum())


def test_full_job_meets_accuracy_threshold_and_prints_report(spark, tables, capsys):
    pdf = to_pandas(logistic.digits_logistic_full(spark, tables))
    accuracy = check_holdout_result(
        pdf, "image_id", get_train_slice_labels(tables, 100)
    )
    n_train = (pdf.side == "train").sum()
    assert accuracy >= (0.88 if n_train >= 10_000 else min_expected_accuracy(n_train))
    stdout = capsys.readouterr().out
    assert "features|label|prediction|" in stdout and f"{100 * accuracy:.2f}%" in stdout
    assert stdout.count("...|") == 10


def test_reloaded_model_matches_fitted_model_predictions(
    spark, data_dir, odd_dir, tmp_path
):
    for tables in (odd_dir, data_dir):
        pdf = to_pandas(logistic.digits_logistic_reload(spark, tables, str(tmp_path)))
        accuracy = check_holdout_result(
            pdf, "image_id", get_train_slice_labels(tables, 10)
        )
        assert accuracy >= min_expected_accuracy((pdf.side == "train").sum())
        assert (pdf.fitted_prediction == pdf.prediction).all()
    loaded = load_model(spark, str(tmp_path))
    assert isinstance(loaded, LogisticRegressionModel) and loaded.numFeatures == 784


def test_training_on_noise_gives_chance_accuracy(spark, data_dir):
    pdf = to_pandas(logistic.noise_logistic_holdout(spark, data_dir)).sort_values(
        "example_id"
    )
    assert len(pdf) == max(1000, len(brute_force.rows(data_dir, "digit_images")))
    accuracy = check_holdout_result(pdf, "example_id", dict(enumerate(pdf.label)))
    counts = pdf[pdf.side == "train"].label.value_counts()
    [prediction] = set(pdf.prediction)
    assert counts[prediction] == counts.max()
    assert abs(accuracy - 0.1) <= 4 * sqrt(0.09 / (pdf.side == "test").sum())


def elastic_net_objective(weights, bias, x, y) -> float:
    scaled_weights = weights * x.std(axis=0, ddof=1)
    loss, _ = brute_force.loss_and_accuracy([weights, bias], x, y)
    return (
        loss + 0.005 * np.abs(scaled_weights).sum() + 0.0025 * (scaled_weights**2).sum()
    )


def minimize_objective(x, y) -> float:
    """Return the minimum of the elastic net objective.

    Uses accelerated proximal gradient descent on standardized features.
    """
    x = x[:, np.ptp(x, axis=0) > 0]
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    step = 2 * len(x) / np.linalg.norm(x, 2) ** 2
    weights, bias = lookahead = np.zeros((y.max() + 1, x.shape[1])), np.zeros(
        y.max() + 1
    )
    for k in range(1000):
        grads = brute_force.gradient(list(lookahead), x, y)
        prox_input = lookahead[0] - step * (grads[0] + 0.005 * lookahead[0])
        updated = (
            np.sign(prox_input) * np.maximum(abs(prox_input) - 0.005 * step, 0),
            lookahead[1] - step * grads[1],
        )
        lookahead = [
            new + k / (k + 3) * (new - old)
            for new, old in zip(updated, (weights, bias))
        ]
        weights, bias = updated
    return elastic_net_objective(weights, bias, x, y)


def test_coefficients_minimize_objective(spark, tables):
    pdf = to_pandas(logistic.logistic_coefficients(spark, tables)).sort_values("label")
    _, x, raw_labels = brute_force.load_digits(tables, "train")
    labels, y, counts = np.unique(raw_labels, return_inverse=True, return_counts=True)
    assert (pdf.label.tolist(), pdf.n_rows.tolist()) == (
        labels.tolist(),
        counts.tolist(),
    )
    weights = np.stack(pdf.coefficients)
    assert not weights[:, np.ptp(x, axis=0) == 0].any()
    objective = elastic_net_objective(weights, pdf.intercept.to_numpy(), x, y)
    assert pdf.objective.tolist() == pytest.approx([objective] * len(labels), rel=1e-9)
    assert objective <= 1.005 * minimize_objective(x, y)


def test_preset_comparison(spark, tables):
    pdf = to_pandas(logistic.logistic_preset_comparison(spark, tables))
    ids, _, labels = brute_force.load_digits(tables, "test")
    metrics = {}
    for preset, rows in pdf.groupby("preset"):
        assert sorted(zip(rows.image_id, rows.label)) == list(zip(ids, labels))
        [metrics[preset]] = set(zip(rows.test_accuracy, rows.n_nonzero))
        assert metrics[preset][0] == (rows.prediction == rows.label).mean()
    assert list(metrics) == ["logistic_full", "logistic_quick", "logistic_sparse"]
    if len(brute_force.load_digits(tables, "train")[0]) >= 1000:
        sparse_metrics = metrics.pop("logistic_sparse")
        for accuracy, n_nonzero in metrics.values():
            assert (
                accuracy >= 0.8
                and accuracy > sparse_metrics[0]
                and n_nonzero > sparse_metrics[1]
            )


def test_learning_curve(spark, tables):
    rows = logistic.logistic_learning_curve(spark, tables).collect()
    n_test = len(brute_force.load_digits(tables, "test")[0])
    sizes = [
        (percent, len(get_train_slice_labels(tables, percent)), n_test)
        for percent in (10, 50, 100)
    ]
    assert sorted(row[:3] for row in rows) == sizes
    for row in rows:
        assert (
            row.test_accuracy
            == row.n_correct / n_test
            >= min_expected_accuracy(row.n_train)
        )


def test_only_the_derived_embedding_target_is_learned(spark, tables):
    pdf = to_pandas(logistic.embedding_logistic_holdout(spark, tables))
    rows = [row for row in brute_force.usable_embeddings(tables) if row["label"] < 10]
    labels = {
        "stored": {row["vec_id"]: row["label"] for row in rows},
        "derived": {row["vec_id"]: np.argmax(row["embedding"][:10]) for row in rows},
    }
    stored_accuracy, derived_accuracy = (
        check_holdout_result(pdf[pdf.target == name], "vec_id", labels[name])
        for name in labels
    )
    assert (pdf.groupby("vec_id").side.nunique() == 1).all()
    if len(rows) >= 400:
        assert derived_accuracy >= 0.65 and stored_accuracy <= 0.25


def test_saved_pipeline_scores_images_from_another_table(spark, tables):
    rows = logistic.fitted_stage_chain(spark, tables).collect()
    test_rows = [
        row for row in brute_force.well_formed(tables) if row["split"] == "test"
    ]
    assert sorted(row[:2] for row in rows) == [
        (row["image_id"], row["label"]) for row in test_rows
    ]
    if len(brute_force.wide_labels(tables)) >= 300:
        assert (
            np.mean([r.prediction == r.label for r in rows if r.label in range(10)])
            >= 0.7
        )


def test_pipeline_accepts_custom_stages(spark, odd_dir, tmp_path):
    assembler = VectorAssembler(inputCols=WIDE_PIXEL_COLUMNS[::7], outputCol="features")
    stages = [assembler, NaiveBayes()]
    rows = logistic.fitted_stage_chain(spark, odd_dir, str(tmp_path), stages).collect()
    assert np.mean([row.prediction == row.label for row in rows]) >= 0.8
    assert load_model(spark, str(tmp_path)).stages[1].numFeatures == 112
