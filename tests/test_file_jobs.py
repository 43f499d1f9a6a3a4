"""Test archive and photo jobs against brute-force reference implementations."""

import numpy as np

from tablelearn.plans import photos, scoring
from tablelearn.sources.tables import read_table
from tests import brute_force
from tests.builders import make_channel_mean_onnx
from tests.comparing import assert_rows_equal, collect_records


def test_archive_test_accuracy(spark, tables):
    network = brute_force.network(tables, "digit_small")
    hits_by_archive = {
        row["archive_id"]: [] for row in brute_force.rows(tables, "digit_archives")
    }
    for archive_id, _, label, pixels in brute_force.archive_examples(tables, "test"):
        if label in range(10):
            hits_by_archive[archive_id].append(
                brute_force.outputs(network, pixels / 255).argmax() == label
            )
    expected = [
        (i, len(h), int(sum(h)), np.mean(h) if h else None)
        for i, h in hits_by_archive.items()
    ]
    assert_rows_equal(scoring.archive_test_accuracy(spark, tables), expected)


def test_photo_resize(spark, tables):
    rows_by_id = {
        row["photo_id"]: row
        for row in collect_records(photos.photo_resize(spark, tables))
    }
    assert len(rows_by_id) == len(brute_force.photos(tables))
    for photo in brute_force.photos(tables):
        row = rows_by_id[photo["photo_id"]]
        assert (row["source_height"], row["source_width"]) == photo["rgb"].shape[:2]
        pixels = np.frombuffer(row["pixels"], np.uint8).reshape(128, 128, 3)
        assert np.abs(pixels - brute_force.resize(photo["rgb"])).max() <= 0.501


def test_photo_channels_first(spark, tables):
    expected = [
        (
            photo["photo_id"],
            *photo["rgb"].shape[:2],
            brute_force.tensor(photo["rgb"]).flatten(),
        )
        for photo in brute_force.photos(tables)
    ]
    assert_rows_equal(photos.photo_channels_first(spark, tables), expected, atol=1e-7)


def test_photo_tensor_table_accounts_for_every_file(spark, tables, tmp_path):
    expected = []
    for photo in brute_force.photos(tables):
        tensor = brute_force.tensor(brute_force.resize(photo["rgb"]))
        means = [tensor.mean(axes) for axes in [(1, 2), (0, 2), (0, 1)]]
        expected.append((photo["photo_id"], photo["split"], photo["label"], *means))
    assert_rows_equal(
        photos.photo_tensor_table(spark, tables, str(tmp_path)), expected, atol=1e-7
    )
    quarantined_ids = [
        row.photo_id for row in read_table(spark, f"{tmp_path}/unreadable").collect()
    ]
    all_ids = [row["photo_id"] for row in brute_force.rows(tables, "plant_photos")]
    assert sorted(quarantined_ids + [row[0] for row in expected]) == sorted(all_ids)


def test_photo_embeddings(spark, tables):
    expected = [
        (
            photo["photo_id"],
            photo["label"],
            brute_force.photo_embedding(tables, photo["rgb"]),
        )
        for photo in brute_force.photos(tables)
    ]
    assert_rows_equal(photos.photo_embeddings(spark, tables), expected)


def test_photo_embeddings_accepts_custom_model_and_overwrites_table(
    spark, odd_dir, tmp_path
):
    photos.photo_embeddings(spark, odd_dir, str(tmp_path))
    photos.photo_embeddings(
        spark, odd_dir, str(tmp_path), lambda: lambda x: x[:, :, 0, 5], 4
    )
    expected = [
        (
            p["photo_id"],
            p["label"],
            brute_force.tensor(brute_force.resize(p["rgb"]))[:, 0, 5],
        )
        for p in brute_force.photos(odd_dir)
    ]
    assert_rows_equal(read_table(spark, str(tmp_path)), expected)


def test_photo_embeddings_runs_onnx_model(spark, odd_dir, tmp_path):
    (tmp_path / "model.onnx").write_bytes(make_channel_mean_onnx())
    result = photos.photo_embeddings(
        spark, odd_dir, batch_size=4, onnx=f"{tmp_path}/model.onnx"
    )
    expected = [
        (
            p["photo_id"],
            p["label"],
            brute_force.tensor(brute_force.resize(p["rgb"])).mean((1, 2)),
        )
        for p in brute_force.photos(odd_dir)
    ]
    assert_rows_equal(result, expected, atol=1e-4)


def test_photo_species_scoring(spark, tables):
    predictions = {}
    for photo in brute_force.photos(tables):
        embedding = brute_force.photo_embedding(tables, photo["rgb"])
        logits = brute_force.outputs(
            brute_force.network(tables, "photo_head"), embedding
        )
        predictions[photo["photo_id"]] = logits.argmax(), np.exp(
            brute_force.log_softmax(logits).max()
        )
    expected = [
        (row["photo_id"], row["label"], *predictions.get(row["photo_id"], (None, None)))
        for row in brute_force.rows(tables, "plant_photos")
    ]
    assert_rows_equal(photos.photo_species_scoring(spark, tables), expected)
