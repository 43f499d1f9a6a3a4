"""Tests for the accuracy and saved models of jobs that train from randomly initialized weights."""

import numpy as np
import pytest

from tablelearn.plans import network_training, transfer
from tablelearn.sources.digits import filter_usable_wide_digits
from tablelearn.sources.models import load_labels, load_model, load_weights
from tablelearn.sources.tables import WIDE_LABEL_COLUMNS, read_input, read_table
from tests import brute_force


def load_flat_weights(spark, folder):
    return brute_force.flatten_layers(load_weights(spark, str(folder)))


def test_deep_network_learns_without_label_leakage(spark, tables, tmp_path):
    rows = sorted(
        network_training.wide_deep_network(spark, tables, str(tmp_path)).collect()
    )
    assert [row[:2] for row in rows] == sorted(brute_force.wide_labels(tables).items())
    assert np.mean([row.prediction == row.label for row in rows]) >= 0.85

    wide_df = filter_usable_wide_digits(read_input(spark, tables, "digit_wide"))
    unlabelled_df = wide_df.drop(*WIDE_LABEL_COLUMNS)
    rescored_df = (
        load_model(spark, str(tmp_path))
        .transform(unlabelled_df)
        .select("row_id", "prediction")
    )
    assert sorted(rescored_df.collect()) == [
        (row.row_id, row.prediction) for row in rows
    ]


def test_dropout_network_returns_probabilities_for_every_example(spark, tables, capsys):
    rows = sorted(network_training.archive_dropout_network(spark, tables).collect())
    examples = [
        e for e in brute_force.archive_examples(tables, "train") if e[2] in range(10)
    ]
    examples.sort(key=lambda example: example[:2])
    assert [row[:3] for row in rows] == [example[:3] for example in examples]
    probability_by_image = {}
    for row, example in zip(rows, examples):
        assert len(row.probability) == 10 and sum(row.probability) == pytest.approx(1)
        assert row.prediction == np.argmax(row.probability)
        assert (
            probability_by_image.setdefault(example[3].tobytes(), row.probability)
            == row.probability
        )
    if len(rows) >= 300:
        assert np.mean([row.prediction == row.label for row in rows]) >= 0.7
    assert capsys.readouterr().out.count("...|") == 5


def test_saved_network_reproduces_final_validation_metrics(spark, tables, tmp_path):
    rows = sorted(
        network_training.digits_validated_network(
            spark, tables, str(tmp_path)
        ).collect()
    )
    _, _, train_labels = brute_force.load_digits(tables, "train")
    _, x, y = brute_force.load_digits(tables, "test")
    n_train = len(train_labels)
    assert [row[:3] for row in rows] == [
        (epoch, n_train, len(y)) for epoch in range(1, 6)
    ]
    first, last = rows[0], rows[-1]
    assert last.train_loss < first.train_loss
    if set(y) <= set(train_labels):
        assert last.val_loss < first.val_loss
    assert last.val_accuracy >= (0.8 if n_train >= 1000 else 0.5)
    expected_metrics = brute_force.loss_and_accuracy(
        load_flat_weights(spark, tmp_path), x, y
    )
    assert (last.val_loss, last.val_accuracy) == pytest.approx(
        expected_metrics, rel=1e-12
    )


def test_regression_history_matches_its_parameters(spark, tables, tmp_path, capsys):
    rows = sorted(
        network_training.line_regression_network(spark, tables, str(tmp_path)).collect()
    )
    assert (
        f"Input rows: {len(brute_force.rows(tables, 'line_points'))}"
        in capsys.readouterr().out
    )
    x, y = brute_force.load_finite_points(tables)
    assert [row[:2] for row in rows] == [(epoch, len(x)) for epoch in range(1, 6)]
    for row in rows:
        hidden, hidden_bias, output, output_bias = np.split(
            np.array(row.parameters), [10, 20, 30]
        )
        y_pred = np.maximum(np.outer(x, hidden) + hidden_bias, 0) @ output + output_bias
        assert row.mse == pytest.approx(((y_pred - y) ** 2).mean(), rel=1e-12)
    assert rows[-1].mse < rows[0].mse
    assert np.abs(np.diff([row.parameters for row in rows], axis=0)).max() <= 0.02
    assert (
        np.concatenate(load_flat_weights(spark, tmp_path), axis=None).tolist()
        == rows[-1].parameters
    )


def test_minibatch_regression_mse_is_close_to_least_squares(spark, tables, tmp_path):
    metrics_df = network_training.line_regression_holdout(spark, tables, str(tmp_path))
    test, train = sorted(metrics_df.collect())
    x, y = brute_force.load_finite_points(tables)
    errors = (
        brute_force.outputs(load_flat_weights(spark, tmp_path), x[:, None])[:, 0] - y
    )
    assert test.n_points + train.n_points == len(x)
    assert test.n_points * test.mse + train.n_points * train.mse == pytest.approx(
        errors @ errors
    )
    if len(x) >= 1000:
        assert test.mse <= 1.1 * test.line_mse < y.var() / 4


def test_preset_comparison(spark, data_dir):
    pdf = (
        network_training.network_preset_comparison(spark, data_dir)
        .toArrow()
        .to_pandas()
    )
    ids, _, labels = brute_force.load_digits(data_dir, "test")
    has_enough_data = len(brute_force.load_digits(data_dir, "train")[0]) >= 1000
    assert len(pdf) == 3 * len(ids)
    for preset, min_accuracy in {
        "mlp_deep": 0.8,
        "mlp_dropout": 0.65,
        "mlp_validated": 0.8,
    }.items():
        rows = pdf[pdf.preset == preset]
        assert sorted(zip(rows.image_id, rows.label)) == list(zip(ids, labels))
        [accuracy] = set(rows.test_accuracy)
        assert (
            accuracy
            == (rows.prediction == rows.label).mean()
            >= (min_accuracy if has_enough_data else 0.4)
        )


def get_labelled_photos(tables: str) -> list[dict]:
    train_photos = [
        photo for photo in brute_force.photos(tables) if photo["split"] == "train"
    ]
    return [
        photo
        for photo in train_photos
        if photo["label"] is not None and photo["label"] >= 0
    ]


def test_fine_tuning_updates_every_layer(spark, tables, tmp_path, capsys):
    rows = sorted(transfer.plant_finetuning(spark, tables, str(tmp_path)).collect())
    photos = get_labelled_photos(tables)
    labels = sorted({photo["label"] for photo in photos})
    n_train = len(photos) * 4 // 5
    sizes = n_train, len(photos) - n_train, len(labels)
    assert [row[:4] for row in rows] == [(epoch, *sizes) for epoch in range(1, 11)]
    assert rows[-1].train_loss < rows[0].train_loss
    assert rows[-1].val_accuracy_pct >= (50 if n_train >= 100 else 0)
    stdout = capsys.readouterr().out
    assert (
        f"{rows[-1].val_loss:.4f}" in stdout
        and f"{rows[-1].val_accuracy_pct:.2f}%" in stdout
    )

    tuned_weights = load_flat_weights(spark, tmp_path / "model")
    assert load_labels(spark, f"{tmp_path}/model") == labels
    assert tuned_weights[4].shape == (len(labels), 512)
    for after, before in zip(
        tuned_weights, brute_force.network(tables, "photo_backbone")
    ):
        assert 1e-4 < np.abs(after - before).max() < 1


def test_saved_head_reproduces_predictions_on_frozen_backbone(spark, tables, tmp_path):
    rows = sorted(transfer.plant_head_training(spark, tables, str(tmp_path)).collect())
    photos = sorted(get_labelled_photos(tables), key=lambda photo: photo["photo_id"])
    assert [row[:2] for row in rows] == [
        (photo["photo_id"], photo["label"]) for photo in photos
    ]
    validation_rows = [row for row in rows if row.side == "validation"]
    assert len(rows) - len(validation_rows) == len(rows) * 4 // 5

    embeddings = np.array(
        [brute_force.photo_embedding(tables, photo["rgb"]) for photo in photos]
    )
    class_indices = brute_force.outputs(
        load_flat_weights(spark, tmp_path / "model"), embeddings
    ).argmax(axis=1)
    labels = load_labels(spark, f"{tmp_path}/model")
    assert [row.prediction for row in rows] == [labels[i] for i in class_indices]


def test_fine_tuning_on_1000_photos_reaches_80_percent_validation_accuracy(
    spark, large_dir
):
    last = max(transfer.plant_finetuning(spark, large_dir).collect())
    assert last.n_train >= 1000 and last.val_accuracy_pct >= 80


@pytest.mark.parametrize(
    "job", [transfer.plant_head_training, transfer.residual_head_training]
)
def test_head_training_on_1000_photos_reaches_70_percent_validation_accuracy(
    spark, large_dir, job
):
    rows = job(spark, large_dir).collect()
    is_correct = [
        row.prediction == row.label for row in rows if row.side == "validation"
    ]
    assert len(rows) - len(is_correct) >= 1000 and np.mean(is_correct) >= 0.7


def test_unreadable_training_photos_are_reported(spark, odd_dir, tmp_path):
    transfer.plant_finetuning(spark, odd_dir, str(tmp_path), epochs=1)
    unreadable_rows = read_table(spark, f"{tmp_path}/unreadable").collect()
    assert [row.path for row in unreadable_rows] == ["train/broken/same.png"] * 6
