"""Rows that are much larger once decoded must not inflate shuffle, cache or task sizes."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from tablelearn import session
from tablelearn.networks.network import build_patch_backbone, init_random_network
from tablelearn.operators import embedding
from tablelearn.operators.images import PHOTO_SIDE, expand_image_bytes, to_image_bytes
from tablelearn.plans import logistic, network_training, saved_models, transfer
from tablelearn.plans import photos as photo_jobs
from tablelearn.training import recipes
from tests.builders import (
    make_channel_mean_onnx,
    make_digit_image,
    make_noise,
    png,
    write_empty_tables,
    write_table,
)

PHOTO_BYTES = 3 * PHOTO_SIDE**2


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def spy_on_calls(monkeypatch, target, name: str, capture) -> list:
    """Spy on a function and return a list that records `capture(*args)` for each call.

    The original function still runs.
    """
    captured, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        captured.append(capture(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return captured


@pytest.fixture(scope="module")
def small_photos(tmp_path_factory, data_dir) -> str:
    input_dir = tmp_path_factory.mktemp("small_photos")
    write_empty_tables(input_dir, data_dir)
    files = [png(make_noise(4, 5, 3, seed=i)) for i in range(200)]
    rows = [
        (i, "train", f"kind{i % 2}/{i}.png", file, i % 2)
        for i, file in enumerate(files)
    ]
    write_table(input_dir, data_dir, "plant_photos", rows)
    return str(input_dir)


def test_compact_photos_expand_to_the_same_features(spark):
    # Synthetic test data: plain text stands in for an invalid image.
    files = [
        png(make_noise(3, 4, 3)),
        png(make_noise(40, 30, 3)),
        b"not a picture",
        None,
    ]
    photos_df = spark.createDataFrame(
        list(enumerate(files)), "id long, content binary"
    ).coalesce(1)
    compact_df = to_image_bytes(photos_df, side=16, compact=True)
    sizes = [size for [size] in compact_df.select(length("features")).collect()]
    assert sizes == [len(files[0]), 3 * 16 * 16, None, None]
    assert (
        expand_image_bytes(compact_df, 16).collect()
        == to_image_bytes(photos_df, side=16).collect()
    )


def test_small_photos_are_shuffled_before_upscaling(spark, small_photos, monkeypatch):
    def max_feature_bytes(df) -> int:
        return df.agg(F.max(length("features"))).first()[0]

    shuffled_sizes = spy_on_calls(
        monkeypatch, recipes, "random_shards", max_feature_bytes
    )
    assert (
        transfer.finetuned_photo_predictions(spark, small_photos, epochs=1).count()
        == 200
    )
    assert shuffled_sizes and max(shuffled_sizes) < 1000


def test_partition_count_scales_with_photo_count(spark, small_photos, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_BYTES", 2 * PHOTO_BYTES)
    partition_counts = spy_on_calls(
        monkeypatch, recipes, "evaluate", lambda _, photos, loss: photos.partitions
    )
    history_df = transfer.plant_finetuning(spark, small_photos, epochs=1)
    assert history_df.first().n_validation == 40
    assert partition_counts and min(partition_counts) >= 20


def test_resized_photos_are_cached_on_disk_in_small_batches(
    spark, small_photos, monkeypatch
):
    def get_cache_stats(state, shards, *args) -> tuple[bool, float]:
        cache = shards.rows._jdf.queryExecution().withCachedData().cacheBuilder()
        batch_rows = shards.rows.count() / cache.cachedColumnBuffers().count()
        return shards.rows.storageLevel.useMemory, batch_rows * PHOTO_BYTES

    cache_stats = spy_on_calls(monkeypatch, recipes, "average_shards", get_cache_stats)
    original_conf = spark.conf.getAll
    transfer.plant_finetuning(spark, small_photos, epochs=1)
    [(in_memory, batch_bytes)] = cache_stats
    assert not in_memory and batch_bytes <= 1 << 20
    assert spark.conf.getAll == original_conf


@pytest.fixture
def many_digits(spark, data_dir, tmp_path, monkeypatch) -> str:
    """Write 60 digit images per core and set the target partition size to 20 rows."""
    monkeypatch.setattr(session, "PARTITION_BYTES", 20 * logistic.VECTOR_BYTES)
    ids = range(60 * session.parallelism(spark))
    rows = [(i, 0, "train", make_digit_image(i % 3, i).tolist(), i % 3) for i in ids]
    write_empty_tables(tmp_path, data_dir)
    write_table(tmp_path, data_dir, "digit_images", rows)
    return str(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        logistic.logistic_preset_comparison,
        logistic.digits_logistic_full,
        logistic.logistic_coefficients,
        saved_models.saved_model_scoring,
    ],
)
def test_logistic_fits_read_bounded_partitions(spark, many_digits, monkeypatch, job):
    sizes = spy_on_calls(
        monkeypatch, logistic, "fit_logistic", lambda df, *_: max_partition_rows(df)
    )
    job(spark, many_digits)
    assert sizes and max(sizes) <= 40


def test_test_split_photos_are_scored_in_small_batches(
    spark, data_dir, tmp_path, monkeypatch
):
    def replace_label_with_batch_size(batches):
        for batch in batches:
            yield batch.set_column(
                0, "label", pa.array([batch.nbytes] * len(batch), pa.int32())
            )

    def embed_with_batch_size_labels(df, predictor):
        return original_embed(
            df.coalesce(1).mapInArrow(replace_label_with_batch_size, df.schema),
            predictor,
        )

    file = png(make_noise(200, 200, 3))
    splits = ["train"] * 5 + ["test"] * 50
    rows = [(i, split, f"kind/{i}.png", file, 0) for i, split in enumerate(splits)]
    write_empty_tables(tmp_path, data_dir)
    write_table(tmp_path, data_dir, "plant_photos", rows)
    transfer.plant_finetuning(spark, str(tmp_path), str(tmp_path / "tuned"), epochs=1)

    original_embed = transfer.embed_images
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(transfer, "embed_images", embed_with_batch_size_labels)
    model_path = str(tmp_path / "tuned" / "model")
    results = transfer.finetuned_species_accuracy(
        default_session, str(tmp_path), model_path
    ).collect()
    assert (
        sum(row.n_scored for row in results) == 50
        and max(row.label for row in results) < 3 << 20
    )


def test_photo_batch_is_cast_to_float_only_once():
    backbone = build_patch_backbone(init_random_network((768, 4)), PHOTO_SIDE)
    photos = make_noise(8, PHOTO_BYTES)
    tracemalloc.start()
    try:
        outputs = backbone.on_pixels(-1.0, 1.0).outputs(photos)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * 8 * photos.size
    assert np.array_equal(outputs, backbone.outputs(photos / 127.5 - 1))


@pytest.mark.parametrize(
    ("jobs", "name"),
    [(network_training, "wide_deep_network"), (logistic, "fitted_stage_chain")],
)
def test_wide_fits_read_bounded_partitions(
    spark, data_dir, tmp_path, monkeypatch, jobs, name
):
    class FitIntercepted(Exception):
        pass

    def intercept_fit(wide_df, stages):
        raise FitIntercepted(max_partition_rows(wide_df))

    ids = range(60 * session.parallelism(spark))
    write_table(tmp_path, data_dir, "digit_wide", [(i, 1.0, *[0.0] * 793) for i in ids])
    monkeypatch.setattr(session, "PARTITION_BYTES", 20 * logistic.VECTOR_BYTES)
    monkeypatch.setattr(jobs, "fit_stages", intercept_fit)
    with pytest.raises(FitIntercepted) as exc_info:
        getattr(jobs, name)(spark, str(tmp_path))
    assert exc_info.value.args[0] <= 40


@pytest.fixture
def uneven_photo_files(spark, tmp_path):
    """Write skewed Parquet input: many single-photo files and one with 25 photos per core.

    Return a session that reads each file into its own partition, and the input directory.
    """
    cores = session.parallelism(spark)
    file = png(make_noise(4, 5, 3))
    rows = [
        {"photo_id": i, "split": "train", "path": f"kind/{i}.png", "content": file}
        for i in range(27 * cores)
    ]
    table = pa.Table.from_pylist(rows).append_column(
        "label", pa.array([0] * len(rows), pa.int32())
    )
    table_dir = tmp_path / "plant_photos.parquet"
    table_dir.mkdir()
    for i in range(2 * cores):
        pq.write_table(table.slice(i, 1), table_dir / f"{i}.parquet")
    pq.write_table(table.slice(2 * cores), table_dir / "rest.parquet")
    (tmp_path / "model.onnx").write_bytes(make_channel_mean_onnx())
    per_file_session = spark.newSession()
    per_file_session.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))
    return per_file_session, str(tmp_path)


def test_embedding_partitions_are_bounded_with_skewed_files(
    uneven_photo_files, monkeypatch
):
    spark, input_dir = uneven_photo_files
    monkeypatch.setattr(embedding, "PHOTOS_PER_TASK", 7, raising=False)
    sizes = spy_on_calls(
        monkeypatch, photo_jobs, "embed_images", lambda df, _: max_partition_rows(df)
    )
    result_df = photo_jobs.residual_network_embeddings(
        spark, input_dir, onnx=f"{input_dir}/model.onnx"
    )
    assert result_df.count() == 27 * session.parallelism(spark)
    assert sizes and max(sizes) <= 18


def test_frozen_backbone_partitions_are_bounded_with_skewed_files(
    uneven_photo_files, monkeypatch
):
    spark, input_dir = uneven_photo_files
    monkeypatch.setattr(embedding, "PHOTOS_PER_TASK", 7, raising=False)
    sizes = spy_on_calls(
        monkeypatch, transfer, "embed_images", lambda df, _: max_partition_rows(df)
    )
    result_df = transfer.residual_head_training(
        spark, input_dir, onnx=f"{input_dir}/model.onnx"
    )
    assert result_df.count() == 27 * session.parallelism(spark)
    assert sizes and max(sizes) <= 18
