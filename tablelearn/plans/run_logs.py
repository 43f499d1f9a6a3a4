"""Metrics and reports computed from the score log of training runs.

The log may contain duplicate entries, which are counted once. An entry is *usable* if it has ten
finite logits and a label in 0..9. Jobs skip unusable entries unless documented otherwise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from tablelearn.functions.scores import argmax, clip_log_loss, logit_margin, softmax
from tablelearn.functions.validity import all_finite
from tablelearn.operators.metrics import epoch_loss, accuracy_aggregates, metrics_report
from tablelearn.sources.score_log import (
    nullify_unusable_logits,
    deduplicate_entries,
    is_correct_entry,
    entry_loss,
    filter_usable_entries,
)
from tablelearn.sources.tables import read_input

EPOCH_GROUP_KEYS = ["run_id", "epoch", "phase"]

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# The theta sketch keeps 2**14 hashes: distinct counts are exact up to that, with ~0.8% error above.
SKETCH_BITS = 14


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "score_log")


def logit_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's probabilities and predicted class; null unless all logits are finite."""
    finite_logits = when(all_finite("logits"), col("logits")).alias("logits")
    return deduplicate_entries(_read_score_log(spark, data_dir), finite_logits).select(
        "entry_id",
        softmax("logits").alias("probability"),
        argmax("logits").alias("prediction"),
    )


def epoch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the number of skipped entries per run, epoch and phase."""
    n_scored, n_correct, accuracy = accuracy_aggregates("hit")
    return (
        deduplicate_entries(
            nullify_unusable_logits(_read_score_log(spark, data_dir)),
            *EPOCH_GROUP_KEYS,
            is_correct_entry()
        )
        .groupBy(*EPOCH_GROUP_KEYS)
        .agg(n_scored, count_if(isnull("hit")).alias("n_skipped"), n_correct, accuracy)
    )


def _read_entry_losses(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return deduplicate_entries(
        filter_usable_entries(_read_score_log(spark, data_dir)), *keys, entry_loss()
    )


def run_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean log loss per run and phase, both from logits and from clipped probabilities.

    Clipping caps the per-entry loss, so a gap between the two indicates high-confidence errors.
    """
    return (
        _read_entry_losses(spark, data_dir, "run_id", "phase")
        .groupBy("run_id", "phase")
        .agg(
            count("*").alias("n_scored"),
            avg("loss").alias("logit_loss"),
            avg(clip_log_loss("loss")).alias("probability_loss"),
        )
    )


def epoch_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute epoch loss as the mean of batch means, as training loops do, and as a per-entry mean."""
    return epoch_loss(
        _read_entry_losses(spark, data_dir, *EPOCH_GROUP_KEYS, "batch_no"),
        by=EPOCH_GROUP_KEYS,
    )


def epoch_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's per-epoch text report of training loss, validation loss and accuracy.

    Returns one row per logged epoch, headed like 'Epoch 3/10'. Metrics with no entries are null.
    """
    log_df = nullify_unusable_logits(_read_score_log(spark, data_dir))
    entries = deduplicate_entries(
        log_df, *EPOCH_GROUP_KEYS, "batch_no", entry_loss(), is_correct_entry()
    )
    return metrics_report(entries, by=["run_id"])


def writer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy per writer to show whose handwriting the models misclassify.

    Entries with an unknown writer are grouped under a null `writer_id`. Entries are pre-aggregated
    per image so that frequently scored images do not skew the join.
    """
    validation_df = filter_usable_entries(
        _read_score_log(spark, data_dir), "validation"
    )
    entries = deduplicate_entries(validation_df, "image_id", is_correct_entry())
    image_metrics = entries.groupBy("image_id").agg(*accuracy_aggregates("hit"))
    writers = read_input(spark, data_dir, "digit_images").select(
        "image_id", "writer_id"
    )
    return (
        image_metrics.join(writers, "image_id", "left")
        .groupBy("writer_id")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            count("image_id").alias("n_images"),
            F.sum("n_correct").alias("n_correct"),
        )
        .withColumn("accuracy", col("n_correct") / col("n_scored"))
    )


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best (earliest on ties) and last epoch, with their validation accuracy."""
    validation_df = filter_usable_entries(
        _read_score_log(spark, data_dir), "validation"
    )
    entries = deduplicate_entries(validation_df, "run_id", "epoch", is_correct_entry())
    epoch_metrics = entries.groupBy("run_id", "epoch").agg(*accuracy_aggregates("hit"))
    return epoch_metrics.groupBy("run_id").agg(
        min_by("epoch", struct(-col("accuracy"), "epoch")).alias("best_epoch"),
        F.max("accuracy").alias("best_accuracy"),
        F.max("epoch").alias("last_epoch"),
        max_by("accuracy", "epoch").alias("last_accuracy"),
    )


def worst_prediction_preview(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return the most confident misclassifications from each run's last validated epoch.

    Each epoch is first limited to its top rows, which Spark also does before the shuffle. Correct
    predictions are ranked last, not dropped, so a last epoch with no errors still counts as last.
    """
    validation_df = filter_usable_entries(
        _read_score_log(spark, data_dir), "validation"
    )
    score_cols = argmax("logits").alias("prediction"), logit_margin(
        "logits", "label"
    ).alias("margin")
    entries = deduplicate_entries(
        validation_df, "run_id", "epoch", "image_id", "label", *score_cols
    )
    is_correct = col("prediction") == col("label")
    rank_window = Window.partitionBy("run_id", "epoch").orderBy(
        is_correct, desc("margin"), "entry_id"
    )
    return (
        entries.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= rows)
        .withColumn("last_epoch", F.max("epoch").over(Window.partitionBy("run_id")))
        .where((col("epoch") == col("last_epoch")) & ~is_correct)
        .select(
            "run_id",
            "place",
            "epoch",
            "entry_id",
            "image_id",
            "label",
            "prediction",
            "margin",
        )
    )


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's loss distribution, since a few outliers can dominate the mean.

    Returns the approximate median, 90th and 99th percentiles per run and phase.
    """
    quantiles = percentile_approx("loss", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    quantile_cols = [
        quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])
    ]
    losses = _read_entry_losses(spark, data_dir, "run_id", "phase")
    return losses.groupBy("run_id", "phase").agg(
        count("*").alias("n_scored"), *quantile_cols
    )


def approx_examples_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct images that each run trained and validated on.

    Includes unusable entries. No deduplication is needed because the sketch ignores duplicates.
    """
    n_images = theta_sketch_estimate(theta_sketch_agg("image_id", SKETCH_BITS))
    return (
        _read_score_log(spark, data_dir)
        .groupBy("run_id", "phase")
        .agg(F.max("epoch").alias("last_epoch"), n_images.alias("n_images"))
    )
