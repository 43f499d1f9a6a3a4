"""Jobs that subset, split and batch the digit images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, lit

from tablelearn.functions.arrays import rescale
from tablelearn.operators.batches import assign_batches, repeat_epochs, stack_batches
from tablelearn.operators.splits import (
    HOLDOUT_SEED,
    approx_head_cutoffs,
    exact_split,
    numbered_head,
    random_split,
)
from tablelearn.sources.digits import read_digits, filter_usable_digits


def train_head_slice(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return the first `fraction` of the training split, ordered by ID, for cheaper experiments.

    The size is rounded to the nearest row. Images are not validated, so malformed ones count too.
    """
    train_df = read_digits(spark, data_dir, "train").select("image_id", "label")
    return numbered_head(train_df, fraction, "image_id").select(
        "image_id", "position", "label"
    )


def approx_head_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate image ID deciles (10% to 90%) of each split in a single pass.

    Filtering on IDs up to `last_image_id` then selects a head slice without ranking the table.
    """
    images_df = read_digits(spark, data_dir, "train", "test")
    cutoffs_df = approx_head_cutoffs(
        images_df, range(10, 100, 10), "image_id", by=["split"]
    )
    return cutoffs_df.withColumnRenamed("last_id", "last_image_id")


def seeded_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Reproducibly assign each image to 'train' with probability 0.8, otherwise to 'test'.

    The assignment depends only on the seed and the image ID, so it is stable as data is added.
    """
    images_df = read_digits(spark, data_dir).select("image_id", "label")
    return random_split(images_df, seed=seed, id_col="image_id")


def exact_size_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly split the training images into exactly 80% 'train' and the rest 'validation'.

    The training set size is rounded down. Every row includes the sizes of both sets.
    """
    ids_df = read_digits(spark, data_dir, "train").select("image_id")
    split_df, n_train, n_validation = exact_split(ids_df, 0.8, seed, "image_id")
    return split_df.withColumns(
        {
            "n_train": lit(n_train).cast("long"),
            "n_validation": lit(n_validation).cast("long"),
        }
    )


def ordered_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 32
) -> DataFrame:
    """Group the usable test images, ordered by ID, into mini-batches for network input.

    Each row is one batch, with its images' scaled pixels concatenated. The last may be partial.
    """
    test_df = read_digits(spark, data_dir, "test")
    examples_df = filter_usable_digits(test_df).select("image_id", "label", "pixels")
    batched_df = assign_batches(
        examples_df, batch_size, shuffle=False, id_col="image_id", guide=test_df
    )
    return stack_batches(batched_df, "image_id", "label", "pixels").select(
        "batch_no",
        "n_rows",
        col("image_id").alias("image_ids"),
        col("label").alias("labels"),
        rescale(flatten("pixels")).alias("features"),
    )


def shuffled_epoch_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 10,
    batch_size: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Assign the training split to mini-batches for `epochs` epochs, reshuffling each epoch.

    Returns the batch schedule: the position and batch number of every image in every epoch.
    """
    ids_df = read_digits(spark, data_dir, "train").select("image_id")
    schedule_df = repeat_epochs(
        ids_df, epochs, batch_size, seed=seed, id_col="image_id"
    )
    return schedule_df.select("epoch", "image_id", "position", "batch_no")


def capped_epoch_replay(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 5,
    steps_per_epoch: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample `steps_per_epoch` batches of 32 images per epoch from the full training split.

    These are the first batches of `shuffled_epoch_batches`, for datasets too large for full epochs.
    """
    train_df = read_digits(spark, data_dir, "train").select("image_id", "label")
    schedule_df = repeat_epochs(train_df, epochs, 32, steps_per_epoch, seed, "image_id")
    return schedule_df.select("epoch", "batch_no", "slot", "image_id", "label")
