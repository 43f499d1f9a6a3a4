"""Jobs that preprocess, embed and classify the plant photos."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tablelearn.networks.network import build_patch_backbone
from tablelearn.operators.embedding import (
    PredictFn,
    repartition_photos,
    embed_images,
    network_predictor,
    onnx_predictor,
    read_model_file,
)
from tablelearn.operators.images import (
    PHOTO_SIDE,
    to_image_tensors,
    to_packed_tensors,
    filter_readable_images,
    resize_images,
    tensor_means,
)
from tablelearn.operators.scoring import prediction_confidence, with_prediction
from tablelearn.plans.inputs import load_residual_network, load_backbone
from tablelearn.session import repartition_across_cores
from tablelearn.sources.models import load_stored_networks
from tablelearn.sources.photos import audit_photos, read_images, with_folder_classes
from tablelearn.sources.tables import read_input, overwrite_table
from tablelearn.storage import join, resolve_output_folder

# Spark reads up to 4,096 rows of a row group per batch, and each tensor is 192 KB, so small row
# groups keep reader memory low. Tensors rarely repeat, so dictionary encoding only adds overhead.
TENSOR_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.block.row.count.limit": "64",
    "parquet.page.size.row.check.min": "4",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#tensor": "false",
}


def _read_photo_files(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    photos = read_input(spark, data_dir, "plant_photos")
    return repartition_across_cores(
        photos.select("photo_id", *columns, "content"), "photo_id"
    )


def photo_folder_read(
    spark: SparkSession,
    data_dir: str,
    photos: str | None = None,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Read and audit the photo files in class folders, by default under `photos`.

    Classes are indexed in folder name order. Returns a row for every photo in the table, so missing
    and corrupt files are reported too. Readable photos include their size and RGB channel sums.
    For files stored under other names, pass a `catalog` with `photo_id`, `path` and `file`.
    """
    if catalog is None:
        catalog = read_input(spark, data_dir, "plant_photos").withColumn(
            "file", col("path")
        )
    audit_df = audit_photos(catalog, photos or join(data_dir, "photos"), "file")
    id_cols = ["photo_id", "class_name", "class_index"]
    audit_cols = ["readable", "height", "width", "red_sum", "green_sum", "blue_sum"]
    return audit_df.select(*id_cols, *audit_cols)


def photo_folder_examples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    photos: str | None = None,
) -> DataFrame:
    """Ingest a folder of PNG files, by default `photos`, into `examples` and `classes` tables.

    The folder is the only input and must use a SPLIT/CLASS/FILE layout. Classes with a readable
    training file are indexed in name order, and those labels apply to every split. Each example
    holds the same tensor that `photo_tensor_table` writes, or null if its file is not `readable`.
    Returns one row per file, with the channel means of its stored tensor.
    """
    source_dir = photos or join(data_dir, "photos")
    output_dir = resolve_output_folder(spark, output, "examples")
    train_df = filter_readable_images(
        read_images(spark, source_dir, "train", jvm_formats=()), "image"
    )
    tensors_df = to_packed_tensors(
        read_images(spark, source_dir, jvm_formats=()), "image"
    )
    labelled_df = with_folder_classes(tensors_df, "file", fit_on=train_df).select(
        col("file").alias("path"),
        substring_index("file", "/", 1).alias("split"),
        "class_name",
        col("tensor").isNotNull().alias("readable"),
        col("class_index").alias("label"),
        "tensor",
    )
    written_df = overwrite_table(
        labelled_df, join(output_dir, "examples"), **TENSOR_WRITE_OPTIONS
    )
    overwrite_table(
        written_df.select("class_name", "label").dropna().distinct(),
        join(output_dir, "classes"),
    )
    return tensor_means(written_df).drop("row_means", "column_means")


def photo_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize every readable photo to 128x128 RGB bytes, ignoring its aspect ratio."""
    return resize_images(_read_photo_files(spark, data_dir)).where(
        col("source_height").isNotNull()
    )


def photo_channels_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every readable photo to a channels-first tensor in [-1, 1], without resizing."""
    return to_image_tensors(_read_photo_files(spark, data_dir)).where(
        col("height").isNotNull()
    )


def photo_tensor_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write photos as 3x128x128 `tensors`, record failures in `unreadable`, and profile the output.

    Tensors are stored as binary float32 data; decode them with `operators.images.unpack_tensor`.
    Returns each stored tensor's per-channel, per-row and per-column means as a sanity check.
    """
    output_dir = resolve_output_folder(spark, output, "photo_tensor_table")
    tensors_df = to_packed_tensors(_read_photo_files(spark, data_dir, "split", "label"))
    readable_df = tensors_df.where(col("tensor").isNotNull())
    written_df = overwrite_table(
        readable_df, join(output_dir, "tensors"), **TENSOR_WRITE_OPTIONS
    )
    catalog = read_input(spark, data_dir, "plant_photos").drop("content")
    overwrite_table(
        catalog.join(written_df, "photo_id", "left_anti"),
        join(output_dir, "unreadable"),
    )
    return tensor_means(written_df)


def photo_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    make_predict_fn: Callable[[], PredictFn] | None = None,
    batch_size: int = 1,
    onnx: str | None = None,
) -> DataFrame:
    """Write an embedding for every readable photo, using a custom network or the stored backbone.

    New heads can then be trained without rerunning the network. Pass a custom network as an `onnx`
    file or a `make_predict_fn` (see `operators.embedding`). It gets `batch_size` photos per call.
    """
    if onnx:
        make_predict_fn = onnx_predictor(read_model_file(spark, onnx))
    elif make_predict_fn is None:
        make_predict_fn = network_predictor(spark, load_backbone(spark, data_dir))
    files = repartition_photos(_read_photo_files(spark, data_dir, "label"), "photo_id")
    embeddings_df = embed_images(files, make_predict_fn, batch_size=batch_size)
    readable_df = embeddings_df.where(col("embedding").isNotNull())
    return overwrite_table(
        readable_df, resolve_output_folder(spark, output, "photo_embeddings")
    )


def residual_network_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    onnx: str | None = None,
) -> DataFrame:
    """Write every readable photo's 512-dimensional embedding from a pretrained residual network.

    Uses the `onnx` file if given, otherwise the model in the `residual_model` table.
    """
    return photo_embeddings(
        spark, data_dir, output, load_residual_network(spark, data_dir, onnx), 4
    )


def photo_species_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each photo's species as predicted by the saved backbone and head; null if unreadable.

    `confidence` is the probability of the predicted class.
    """
    patch_network, head = load_stored_networks(
        spark, data_dir, ["photo_backbone", "photo_head"]
    )
    classifier = network_predictor(
        spark, build_patch_backbone(patch_network, PHOTO_SIDE).then(head)
    )
    logits_df = embed_images(
        _read_photo_files(spark, data_dir, "label"), classifier, batch_size=1
    )
    scored_df = with_prediction(logits_df.withColumnRenamed("embedding", "logits"))
    predictions = scored_df.select(
        "photo_id", "label", "prediction", prediction_confidence()
    )
    return overwrite_table(
        predictions, resolve_output_folder(spark, output, "photo_species_scoring")
    )
