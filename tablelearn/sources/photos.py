"""Readers for photo files stored in one folder per class."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    nullifzero,
    pmod,
    struct,
    substring_index,
    try_element_at,
    xxhash64,
)

from tablelearn.functions.columns import array_literal
from tablelearn.operators.images import channel_sums
from tablelearn.operators.ranking import rank_by
from tablelearn.sources.files import (
    relative_file_path,
    list_files,
    copy_with_safe_names,
    read_files,
    file_skip_reason,
    with_contents,
)
from tablelearn.storage import materialize

# Up to this many class names are inlined in the query plan; larger sets are indexed with a join.
MAX_INLINE_CLASSES = 1024

# Salt buckets per class for that join, to limit skew when one class contains most of the photos.
NUM_CLASS_SALTS = 256

# File extensions decoded by Spark's image source.
JVM_FORMATS = ("jpg", "jpeg", "bmp", "gif", "JPG", "JPEG", "BMP", "GIF")


def _index_classes_by_join(
    df: DataFrame, classes_df: DataFrame, path_col: str
) -> DataFrame:
    sorted_df = classes_df.orderBy("class_name").withColumn(
        "order", monotonically_increasing_id()
    )
    class_index_df = rank_by(materialize(sorted_df), "order").numbered("class_index")
    salted_df = df.withColumn("_salt", pmod(xxhash64(path_col), lit(NUM_CLASS_SALTS)))
    join_keys = ["class_name", "_salt"]
    lookup_df = (
        salted_df.select(join_keys).distinct().join(class_index_df, "class_name")
    )
    return salted_df.join(
        lookup_df.select(*join_keys, "class_index"), join_keys, "left"
    ).select(*df.columns, col("class_index").cast("int"))


def folder_class(path_col: str) -> Column:
    """Return a file's parent folder name as `class_name`, or null if the path has no parent."""
    return try_element_at(F.split(path_col, "/"), lit(-2)).alias("class_name")


def with_folder_classes(
    df: DataFrame, path_col: str, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add `class_name` (see `folder_class`) and `class_index`, its rank in code point order.

    The index is built from the classes in `fit_on`, which defaults to `df`. Unseen classes get a
    null index.
    """
    labelled_df = df.withColumn("class_name", folder_class(path_col))
    classes_df = (
        (df if fit_on is None else fit_on)
        .select(folder_class(path_col))
        .dropna()
        .distinct()
    )
    class_rows = classes_df.take(MAX_INLINE_CLASSES + 1)
    if len(class_rows) > MAX_INLINE_CLASSES:
        return _index_classes_by_join(labelled_df, classes_df, path_col)
    sorted_classes = array_literal(
        sorted(row.class_name for row in class_rows), "string"
    )
    class_index = nullifzero(array_position(sorted_classes, col("class_name"))) - 1
    return labelled_df.withColumn("class_index", class_index.cast("int"))


def _decode_with_spark(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    images_df = spark.read.format("image").load(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    image = col("image").dropFields("origin", "mode").alias("image")
    return images_df.select(
        relative_file_path(spark, folder, "_metadata.file_path"), image
    )


def read_images(
    spark: SparkSession,
    folder: str,
    split: str | None = None,
    jvm_formats: tuple[str, ...] = JVM_FORMATS,
) -> DataFrame:
    """Read every file under a folder, or under its `split` subfolder, as `file` and `image`.

    The operators in `operators.images` accept the `image` column and return null for unreadable
    files. Files with an extension in `jvm_formats` are decoded by Spark's image source. It skips
    names that start with a dot or an underscore, so those files are first copied to safe names.
    """
    in_split = col("file").startswith(f"{split}/" if split else "")
    listing_df = list_files(spark, folder).where(in_split)
    use_jvm = substring_index("file", ".", -1).isin(*jvm_formats) & (col("size") > 0)
    shape_fields = "height", "width", "nChannels"
    undecoded = struct(
        *(lit(0).alias(name) for name in shape_fields), col("content").alias("data")
    )
    images_df = with_contents(listing_df.where(~use_jvm), folder).select(
        "file", undecoded.alias("image")
    )
    jvm_files_df = listing_df.where(use_jvm)
    is_hidden = file_skip_reason().isNotNull()
    n_visible, n_hidden = jvm_files_df.agg(
        count_if(~is_hidden), count_if(is_hidden)
    ).first()
    if n_visible:
        pattern = "*.{" + ",".join(jvm_formats) + "}"
        images_df = images_df.union(
            _decode_with_spark(spark, folder, pattern).where(in_split)
        )
    if n_hidden:
        copy_folder, name_mapping_df = copy_with_safe_names(
            jvm_files_df.where(is_hidden), folder
        )
        decoded_df = _decode_with_spark(spark, copy_folder).withColumnRenamed(
            "file", "copy"
        )
        # Avoid a broadcast join: Spark estimates from file size, but decoded photos are far larger.
        joined_df = name_mapping_df.hint("shuffle_hash").join(decoded_df, "copy")
        images_df = images_df.union(joined_df.select("file", "image"))
    return images_df


def audit_photos(
    catalog_df: DataFrame, folder: str, file_col: str = "path"
) -> DataFrame:
    """Check a catalog of photos against the PNG files in a folder.

    Adds to each catalog row the class derived from `path`, a `readable` flag, and the image's
    dimensions and channel sums. `file_col` holds the path relative to the folder. Missing or empty
    files count as unreadable. Files are summarized before the join to avoid shuffling pixel data.
    """
    stats_df = channel_sums(read_files(catalog_df.sparkSession, folder))
    return (
        with_folder_classes(catalog_df, "path")
        .join(stats_df.withColumnRenamed("file", file_col), file_col, "left")
        .withColumn("readable", col("height").isNotNull())
    )
