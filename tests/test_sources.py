"""Tests for reading and writing files, tables and models."""

from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, raise_error, when

from tablelearn import storage
from tablelearn.networks.network import build_dense_network, init_random_network
from tablelearn.operators.images import decode_images
from tablelearn.plans import photos, scoring
from tablelearn.sources import models
from tablelearn.sources.digits import read_digits, read_split, write_split_store
from tablelearn.sources.photos import (
    MAX_INLINE_CLASSES,
    read_images,
    with_folder_classes,
)
from tablelearn.sources.png import decode_png
from tablelearn.sources.tables import read_table, overwrite_table
from tablelearn.training.synchronous import TrainingState
from tests import brute_force
from tests.builders import make_noise, png, write_files
from tests.comparing import assert_rows_equal


@settings(max_examples=60, deadline=None, database=None)
@given(
    shape=st.tuples(st.integers(1, 9), st.integers(1, 9), st.integers(1, 4)),
    filters=st.lists(st.integers(0, 4), min_size=1, max_size=5),
    chunk_size=st.integers(1, 400),
)
def test_png_round_trip_preserves_rgb_samples(shape, filters, chunk_size):
    samples = make_noise(*shape, seed=chunk_size)
    expected = samples[:, :, [0, 1, 2] if shape[2] >= 3 else [0, 0, 0]]
    assert np.array_equal(decode_png(png(samples, filters, chunk_size)), expected)


def test_decode_png_rejects_truncated_or_corrupt_files():
    # Simulate truncation and a single bit flip at every byte offset.
    valid_png = png(make_noise(3, 3, 3))
    for i in range(len(valid_png)):
        assert decode_png(valid_png[:i]) is None
        assert (
            decode_png(valid_png[:i] + bytes([valid_png[i] ^ 1]) + valid_png[i + 1 :])
            is None
        )


def test_class_folders_are_read_as_rgb(spark, tmp_path):
    rgb = make_noise(2, 3, 3)
    gray = make_noise(4, 1, 1)
    rgba = make_noise(2, 2, 4)
    files = {"b c/1.png": png(rgb), "Z+%20/1.png": png(gray), "b c/2.png": png(rgba)}
    # Synthetic invalid images: a text file and an empty file.
    invalid_files = {"a/1.png": b"not a picture", "a/2.png": b""}
    write_files(tmp_path, files | invalid_files | {"_d/.1.png": png(gray)})
    images_df = with_folder_classes(read_images(spark, str(tmp_path)), "file")
    assert sorted(decode_images(images_df, "image").collect()) == [
        ("Z+%20/1.png", "Z+%20", 0, 4, 1, gray.repeat(3).tobytes()),
        ("_d/.1.png", "_d", 1, 4, 1, gray.repeat(3).tobytes()),
        ("a/1.png", "a", 2, None, None, None),
        ("a/2.png", "a", 2, None, None, None),
        ("b c/1.png", "b c", 3, 2, 3, rgb.tobytes()),
        ("b c/2.png", "b c", 3, 2, 2, rgba[:, :, :3].tobytes()),
    ]


def test_hidden_image_files_decode_like_regular_files(spark, tmp_path):
    rgb, jvm = make_noise(3, 5, 3), spark._jvm
    write_files(tmp_path, {"photo": png(rgb)})
    file = jvm.java.io.File(f"{tmp_path}/photo")
    assert jvm.javax.imageio.ImageIO.write(
        jvm.javax.imageio.ImageIO.read(file), "bmp", file
    )
    valid_paths = [
        "train/a/1.bmp",
        "train/a/_1.bmp",
        "train/_b c/1.bmp",
        "train/a/.1.BMP",
    ]
    # Synthetic invalid images: a text file and an empty file.
    invalid_files = {"train/a/._1.bmp": b"not a picture", "train/a/_2.bmp": b""}
    files = dict.fromkeys(
        [*valid_paths, "test/a/_1.bmp"], (tmp_path / "photo").read_bytes()
    )
    write_files(tmp_path / "photos", files | invalid_files)
    actual = decode_images(
        read_images(spark, f"{tmp_path}/photos", "train"), "image"
    ).collect()
    expected = [(name, 3, 5, rgb.tobytes()) for name in valid_paths]
    assert sorted(actual) == sorted(
        expected + [(name, None, None, None) for name in invalid_files]
    )


def test_photo_folder_examples_infers_labels_from_paths(spark, tmp_path):
    rgb = make_noise(9, 14, 3)
    valid_png = png(rgb, (4, 3))
    means = brute_force.tensor(brute_force.resize(rgb)).mean((1, 2))
    # Includes two synthetic invalid images: one empty and one truncated.
    files = [
        ("train/fern/1.png", valid_png, 2),
        ("train/fern/.2.png", b"", 2),
        ("train/Moss: ñ/1.png", valid_png, 0),
        ("train/_misc/_1.jpg", valid_png, 1),
        ("train/broken/1.png", valid_png[:-1], None),
        ("Train/aster/1.png", valid_png, None),
        ("test/fern/1.png", valid_png, 2),
    ]
    write_files(tmp_path / "photos", {path: content for path, content, _ in files})
    expected = [
        (
            path,
            *path.split("/")[:2],
            content == valid_png,
            label,
            means if content == valid_png else None,
        )
        for path, content, label in files
    ]
    result_df = photos.photo_folder_examples(spark, str(tmp_path), f"{tmp_path}/output")
    assert_rows_equal(result_df, expected, atol=1e-6)
    classes = read_table(spark, f"{tmp_path}/output/classes").collect()
    assert sorted(classes) == [("Moss: ñ", 0), ("_misc", 1), ("fern", 2)]


def test_class_indices_follow_name_order_above_inline_limit(spark):
    n_classes = MAX_INLINE_CLASSES + 50
    folder = when(col("id") < n_classes, col("id")).otherwise(7)
    path = when(col("id") >= 0, format_string("%d/%d.png", folder, "id")).otherwise(
        "0.png"
    )
    paths_df = spark.range(-1, 2 * n_classes).select(path.alias("path"))
    rows = with_folder_classes(paths_df, "path").collect()
    ranks = {name: rank for rank, name in enumerate(sorted(map(str, range(n_classes))))}
    assert len(rows) == 2 * n_classes + 1
    assert all(row.class_index == ranks.get(row.class_name) for row in rows)


def test_photo_folder_read_includes_every_photo(spark, data_dir, tmp_path):
    photo_rows = brute_force.rows(data_dir, "plant_photos")
    write_files(tmp_path, {row["path"]: row["content"] for row in photo_rows})
    result_df = photos.photo_folder_read(spark, data_dir, str(tmp_path))
    assert_rows_equal(result_df, brute_force.photo_descriptions(data_dir))


def test_read_split_prunes_other_partitions(spark, odd_dir, tmp_path):
    write_split_store(read_digits(spark, odd_dir), str(tmp_path))
    n_stored = read_table(spark, str(tmp_path)).count()
    assert n_stored == len(brute_force.rows(odd_dir, "digit_images"))
    # Corrupt the test split's partition so that any scan of it fails.
    for file in tmp_path.glob("*/split_folder=test/*.parquet"):
        file.write_bytes(b"damaged")
    for split in ("train", "Train", "test ", "", "a/b=c", "absent"):
        actual = (
            read_split(spark, str(tmp_path), split)
            .select("image_id", "split")
            .collect()
        )
        assert sorted(actual) == [
            (i, split) for i in brute_force.split_ids(odd_dir, split)
        ]


def test_failed_overwrite_preserves_previous_table_version(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder)
    overwrite_table(spark.range(3), folder)
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_table(
            spark.range(1).select(raise_error("made-up failure").cast("int")), folder
        )
    assert read_table(spark, folder).count() == 3
    overwrite_table(spark.range(2), folder)
    assert read_table(spark, folder).count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        storage.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_cluster_session({}))


def test_save_weights_fully_overwrites_deeper_network(spark, tmp_path):
    shallow = init_random_network((3, 2))
    models.save_weights(spark, init_random_network((3, 5, 4, 2)), str(tmp_path))
    models.save_weights(spark, shallow, str(tmp_path), labels=[7, 9])
    loaded = build_dense_network(models.load_weights(spark, str(tmp_path)))
    assert loaded.layers == shallow.layers and np.array_equal(
        loaded.parameters, shallow.parameters
    )
    assert models.load_labels(spark, str(tmp_path)) == [7, 9]


def test_training_and_saving_reject_network_above_input_limit(spark, tmp_path):
    oversized_network = init_random_network((models.MAX_INPUTS + 1, 2))
    with pytest.raises(ValueError, match="at most"):
        TrainingState.start(oversized_network)
    with pytest.raises(ValueError, match="at most"):
        models.save_weights(spark, oversized_network, str(tmp_path))


@pytest.mark.parametrize("kept", ["layer > 1", "unit <> 1", "false"])
def test_fetch_layers_rejects_incomplete_network(spark, kept):
    units_df = spark.createDataFrame(
        models.to_unit_table(init_random_network((3, 5, 4)))
    )
    with pytest.raises(ValueError):
        models.fetch_layers(units_df.where(kept))


def test_scoring_jobs_accept_model_folder_and_validate_model(spark, odd_dir, tmp_path):
    [network] = models.load_stored_networks(spark, odd_dir, ["digit_linear"])
    models.save_weights(spark, network, str(tmp_path))
    result_df = scoring.class_confusion(spark, odd_dir, str(tmp_path))
    assert_rows_equal(result_df, scoring.class_confusion(spark, odd_dir).collect())
    with pytest.raises(ValueError, match="takes 1 features, not 784"):
        scoring.logistic_batch_scoring(spark, odd_dir, model="line_net")
    with pytest.raises(LookupError, match="unknown"):
        scoring.logistic_batch_scoring(spark, odd_dir, model="unknown")
