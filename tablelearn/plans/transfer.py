"""Transfer learning jobs for the plant photos and precomputed embeddings.

Photos are read from the `plant_photos` table, or from the `photos` folder if given. That folder
uses the layout `<split>/<class>/<file>`, also supports JPEG, and supplies class names as labels.
Class names are saved with the model, so inference does not depend on which class folders exist.
"""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, xxhash64

from tablelearn.functions.columns import array_literal
from tablelearn.functions.scores import argmax, softmax
from tablelearn.functions.validity import is_valid_vector
from tablelearn.networks.network import LayerWeights, build_dense_network
from tablelearn.operators.embedding import (
    PredictFn,
    repartition_photos,
    embed_images,
    network_predictor,
)
from tablelearn.operators.features import LabelIndex
from tablelearn.operators.images import PHOTO_SIDE, expand_image_bytes, to_image_bytes
from tablelearn.operators.metrics import accuracy
from tablelearn.operators.splits import ExactSplit, exact_split
from tablelearn.plans.inputs import load_residual_network, load_backbone
from tablelearn.plans.reports import report_epoch
from tablelearn.session import (
    SMALL_BATCH_CONF,
    cached,
    cached_on_disk,
    repartition_across_cores,
    temporary_defaults,
)
from tablelearn.sources.models import save_weights
from tablelearn.sources.photos import folder_class, read_images
from tablelearn.sources.tables import (
    EMBEDDING_SIZE,
    read_input,
    overwrite_table,
    create_small_df,
)
from tablelearn.storage import join, materialize, resolve_output_folder
from tablelearn.training.examples import FeatureExpansion, select_example_columns, held
from tablelearn.training.recipes import NETWORK_PRESETS
from tablelearn.training.synchronous import TrainingState, train_step
from tablelearn.training.transfer import fine_tune, fit_head, load_fine_tuned

# Fraction of the labelled training photos used for training; the rest are used for validation.
TRAIN_FRACTION = 0.8

# Resizing can make a photo many times larger, so defer it until it reaches its training partition.
FULL_SIZE_EXPANSION = FeatureExpansion(expand_image_bytes, 3 * PHOTO_SIDE**2)


def _read_labelled_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    split: str,
    by_name: bool = False,
) -> DataFrame:
    """Read `id`, `path`, `label` and `content` for the labelled photos in one split."""
    if folder:
        images_df = read_images(spark, folder, split).where(col("file").like("%/%/%"))
        columns = xxhash64("file"), "file", folder_class("file"), "image"
        return images_df.select(*columns).toDF("id", "path", "label", "content")
    photos_df = read_input(spark, data_dir, "plant_photos").where(col("split") == split)
    if by_name:
        photos_df = photos_df.withColumn("label", folder_class("path")).dropna(
            subset="label"
        )
    else:
        photos_df = photos_df.where(col("label") >= 0)
    labelled_df = repartition_across_cores(photos_df, "photo_id")
    return labelled_df.select(col("photo_id").alias("id"), "path", "label", "content")


def _with_readable_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("readable", col("features").isNotNull())


def _split_readable_photos(
    photos: DataFrame, folder: str
) -> tuple[ExactSplit, LabelIndex]:
    """List unreadable photos in `unreadable` and split the rest. Expects `photos` to be cached."""
    unreadable_df = photos.where(~col("readable")).select(
        col("id").alias("photo_id"), "path"
    )
    overwrite_table(unreadable_df, join(folder, "unreadable"))
    readable_df = select_example_columns(photos.where("readable"), "id", "features")
    return exact_split(readable_df, TRAIN_FRACTION), LabelIndex(readable_df)


def _fine_tune_and_save(
    files_df: DataFrame, data_dir: str, folder: str, epochs: int
) -> DataFrame:
    spark = files_df.sparkSession
    network = load_backbone(spark, data_dir)
    config = replace(NETWORK_PRESETS["transfer_full"], epochs=epochs)
    history = []
    prepared_df = _with_readable_flag(to_image_bytes(files_df, compact=True))
    with temporary_defaults(spark, SMALL_BATCH_CONF), cached_on_disk(
        prepared_df, FULL_SIZE_EXPANSION.row_bytes
    ):
        split, label_index = _split_readable_photos(prepared_df, folder)
        sizes = split.n_train, split.n_validation, len(label_index)
        train_df = split.side("train")
        val_df = split.side("validation")
        for epoch_result in fine_tune(
            network, train_df, val_df, label_index, config, FULL_SIZE_EXPANSION
        ):
            report_epoch(epoch_result, epochs)
            epoch, network, train_metrics, val_metrics = epoch_result
            val_accuracy_pct = (
                100 * val_metrics.n_correct / val_metrics.n_rows
                if val_metrics.n_rows
                else None
            )
            history.append(
                (
                    epoch,
                    *sizes,
                    train_metrics.mean_loss,
                    val_metrics.mean_loss,
                    val_accuracy_pct,
                )
            )
    save_weights(spark, network, join(folder, "model"), label_index.labels)
    return create_small_df(
        spark,
        history,
        "epoch int, n_train long, n_validation long, n_classes int, train_loss double, "
        "val_loss double, val_accuracy_pct double",
    )


def plant_finetuning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 10,
    photos: str | None = None,
) -> DataFrame:
    """Fine-tune all layers of the stored backbone with a new head, validating after each epoch.

    Exactly 80% of the readable, labelled training photos are used for training and the rest for
    validation. Unreadable files are listed in `unreadable`. All layers and the labels are saved to
    `model`. Returns one row of metrics per epoch.
    """
    folder = resolve_output_folder(spark, output, "plant_finetuning")
    files_df = _read_labelled_files(spark, data_dir, photos, "train")
    return _fine_tune_and_save(files_df, data_dir, folder, epochs)


def _require_class_names(labels: list[int | str], model: str) -> None:
    if not all(isinstance(label, str) for label in labels):
        raise ValueError(
            f"{model} was trained on numbered labels, and knows no class names"
        )


def finetuned_species_accuracy(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    photos: str | None = None,
) -> DataFrame:
    """Compute a fine-tuned model's per-species accuracy on the held-out test photos.

    `model` is the path of a model saved by a fine-tuning job. If omitted, the stored backbone is
    fine-tuned first. Overall validation accuracy can hide poor performance on rare species.
    """
    if model is None:
        output = resolve_output_folder(spark, None, "plant_finetuning")
        plant_finetuning(spark, data_dir, output, photos=photos)
        model = join(output, "model")
    network, labels = load_fine_tuned(spark, model, PHOTO_SIDE)
    if photos:
        _require_class_names(labels, model)
    by_name = any(isinstance(label, str) for label in labels)
    files_df = _read_labelled_files(spark, data_dir, photos, "test", by_name).select(
        "label", "content"
    )
    scored_df = embed_images(files_df, network_predictor(spark, network))
    predicted_label = get(
        array_literal(labels, dict(files_df.dtypes)["label"]), argmax("embedding")
    )
    with temporary_defaults(spark, SMALL_BATCH_CONF):
        return materialize(
            accuracy(scored_df.withColumn("prediction", predicted_label), by=["label"])
        )


def finetuned_photo_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    photos: str | None = None,
    epochs: int = 10,
) -> DataFrame:
    """Predict the species name for every photo, in any split or folder, and write `predictions`.

    `model` is the path of a model saved with class names. If omitted, the stored backbone is first
    fine-tuned using the training photos' folder names as labels, and saved to `model` under
    `output`. `probability` is ordered by class name, depends only on the file's content, and is
    null for unreadable files. Files read from `photos` are keyed by `path`.
    """
    folder = resolve_output_folder(spark, output, "finetuned_photo_predictions")
    if model is None:
        train_df = _read_labelled_files(spark, data_dir, photos, "train", by_name=True)
        _fine_tune_and_save(train_df, data_dir, folder, epochs)
        model = join(folder, "model")
    network, class_names = load_fine_tuned(spark, model, PHOTO_SIDE)
    _require_class_names(class_names, model)
    if photos:
        key_col = "path"
        files_df = read_images(spark, photos).toDF("path", "content")
    else:
        key_col = "photo_id"
        files_df = repartition_across_cores(
            read_input(spark, data_dir, "plant_photos"), "photo_id"
        )
    files_df = files_df.select(key_col, folder_class("path"), "content")
    predictions_df = embed_images(
        files_df, network_predictor(spark, network), batch_size=1
    ).select(
        key_col,
        "class_name",
        col("embedding").isNotNull().alias("readable"),
        softmax("embedding").alias("probability"),
        get(array_literal(class_names, "string"), argmax("embedding")).alias(
            "predicted_name"
        ),
    )
    return overwrite_table(predictions_df, join(folder, "predictions"))


def _read_head_training_files(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    files_df = _read_labelled_files(spark, data_dir, folder, "train")
    # Skip repartitioning for folder input: counting the photos would read every file a second time.
    return files_df if folder else repartition_photos(files_df, "id")


def _train_head(
    files_df: DataFrame, backbone: Callable[[], PredictFn], preset: str, folder: str
) -> DataFrame:
    embeddings_df = embed_images(files_df, backbone, batch_size=1)
    with cached(
        _with_readable_flag(embeddings_df.withColumnRenamed("embedding", "features"))
    ) as prepared_df:
        split, label_index = _split_readable_photos(prepared_df, folder)
        embedding_size = split.rows.agg(F.max(size("features"))).first()[0]
        head = fit_head(
            split.side("train"),
            embedding_size or 1,
            label_index,
            NETWORK_PRESETS[preset],
        )
        save_weights(
            files_df.sparkSession,
            head.network,
            join(folder, "model"),
            label_index.labels,
        )
        predictions_df = materialize(head.predict(split.rows).drop("features"))
    return predictions_df.withColumnRenamed("id", "photo_id")


def plant_head_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    photos: str | None = None,
) -> DataFrame:
    """Train a new classification head on the frozen backbone's embeddings and save it to `model`.

    The backbone runs once per photo, so this is much cheaper than fine-tuning. Photos are selected
    and split as in `plant_finetuning`. Returns each photo's split (`side`) and predicted species.
    """
    backbone = network_predictor(spark, load_backbone(spark, data_dir))
    files_df = _read_head_training_files(spark, data_dir, photos)
    folder = resolve_output_folder(spark, output, "plant_head_training")
    return _train_head(files_df, backbone, "transfer_head", folder)


def residual_head_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    photos: str | None = None,
    onnx: str | None = None,
) -> DataFrame:
    """Train a new head on a frozen, user-supplied residual network, as in `plant_head_training`.

    The network is loaded from the `onnx` file if given, otherwise from the `residual_model` table.
    """
    backbone = load_residual_network(spark, data_dir, onnx)
    files_df = _read_head_training_files(spark, data_dir, photos)
    folder = resolve_output_folder(spark, output, "residual_head_training")
    return _train_head(files_df, backbone, "residual_head", folder)


def embedding_head_steps(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Fit a linear layer with one output per label on stored embeddings, using full-batch steps.

    The layer is zero-initialized, so the result is deterministic. Returns one row per label.
    """
    is_usable = (col("label") >= 0) & is_valid_vector("embedding", EMBEDDING_SIZE)
    embeddings_df = read_input(spark, data_dir, "embeddings").where(is_usable)
    label_index = LabelIndex(embeddings_df)
    n_units = max(1, len(label_index))
    initial_weights = LayerWeights(
        "linear", np.zeros((n_units, EMBEDDING_SIZE)), np.zeros(n_units)
    )
    state = TrainingState.start(build_dense_network([initial_weights]))
    with held(
        select_example_columns(
            embeddings_df, "vec_id", "embedding", label_index.index_of("label")
        )
    ) as examples:
        for _ in range(steps):
            state, _ = train_step(state, examples)
    [layer] = state.network.weights()
    rows = zip(
        label_index.labels, label_index.counts.values(), layer.bias, layer.weights
    )
    return create_small_df(
        spark, rows, "label int, n_rows long, bias double, weights array<double>"
    )
