"""Structured Streaming jobs.

Each job processes all available files in its `landing` folder (by default, its input table) and
then terminates. Rerunning it with the same `output` resumes from the checkpoint.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from tablelearn.functions.columns import utc_date
from tablelearn.functions.pixels import pack_pixels, pixel_sum
from tablelearn.operators.scoring import score_network
from tablelearn.plans.inputs import load_digit_network
from tablelearn.sources.digits import NUM_DIGIT_CLASSES, NUM_PIXELS, is_usable_record
from tablelearn.sources.tables import read_input, create_small_df, stream_input
from tablelearn.storage import join, resolve_output_folder
from tablelearn.streaming.ingest import ingest_archives, upsert_feed
from tablelearn.streaming.learning import fit_stream, update_daily
from tablelearn.streaming.monitoring import (
    score_feed,
    track_daily_accuracy,
    track_epoch_metrics,
)
from tablelearn.training.examples import select_example_columns
from tablelearn.training.recipes import NETWORK_PRESETS

# Online training merges its shards after this many bytes of input, regardless of cluster size.
ONLINE_BATCH_BYTES = 4 << 30


def _feed_to_examples(feed_df: DataFrame) -> DataFrame:
    """Convert usable feed rows to training examples.

    Record IDs are not unique, so each row is keyed by a hash of its file name and row index.
    """
    delivery_id = xxhash64("_metadata.file_name", "_metadata.row_index")
    usable_df = feed_df.withColumn("delivery", delivery_id).where(is_usable_record())
    arrival_date = utc_date("arrived_at").alias("day")
    return select_example_columns(
        usable_df, "delivery", pack_pixels("pixels"), "label", "record_id", arrival_date
    )


def feed_online_network(
    spark: SparkSession, data_dir: str, output: str | None = None, epochs: int = 10
) -> DataFrame:
    """Train a new digit network online on all available feed data, save it, and score the feed.

    The first epoch trains on usable rows as they arrive, including duplicates. The remaining epochs
    replay the whole feed. `n_fed` counts the examples processed across all epochs and is unaffected
    by job restarts. The network is saved to `model`.
    """
    config = replace(NETWORK_PRESETS["mlp_online"], epochs=epochs)
    initial_network = config.new_network(NUM_PIXELS, NUM_DIGIT_CLASSES).on_pixels()
    folder = resolve_output_folder(spark, output, "feed_online_network")
    feed_df = stream_input(
        spark, data_dir, "digit_feed", maxBytesPerTrigger=str(ONLINE_BATCH_BYTES)
    )
    network, n_fed = fit_stream(
        _feed_to_examples(feed_df), initial_network, config, folder
    )
    usable_df = read_input(spark, data_dir, "digit_feed").where(is_usable_record())
    return score_network(network, usable_df, "pixels").select(
        "record_id", "label", "prediction", lit(n_fed).cast("long").alias("n_fed")
    )


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Incrementally train the small digit network on the feed, with one update per arrival date.

    Returns one row per date, with the loss before the update and the weight norm after it. Files
    within a run may be out of order. Rows that arrive in a later run for an already finalized date
    are recorded in `late` and excluded from training.
    """
    initial_network = load_digit_network(spark, data_dir, "digit_small")
    folder = resolve_output_folder(spark, output, "stream_model_updates")
    feed_df = stream_input(spark, data_dir, "digit_feed", landing)
    updates = update_daily(_feed_to_examples(feed_df), initial_network, folder)
    schema = (
        "arrival_date date, step int, n_rows long, mean_loss double, weight_norm double"
    )
    return create_small_df(spark, updates, schema)


def stream_feed_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Classify records as they arrive and append each input row's prediction exactly once.

    Duplicate records are scored again, and malformed ones get nulls. Returns the output table.
    """
    network = load_digit_network(spark, data_dir, "digit_small")
    folder = resolve_output_folder(spark, output, "stream_feed_scoring")
    return score_feed(
        stream_input(spark, data_dir, "digit_feed", landing), network, folder
    )


def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Track the logistic model's daily accuracy by event time, including late records.

    The event time is `sent_at`, falling back to `arrived_at` when null. `n_late` counts records
    that arrived more than an hour after they were sent.
    """
    network = load_digit_network(spark, data_dir, "digit_linear")
    folder = resolve_output_folder(spark, output, "stream_daily_accuracy")
    feed_df = stream_input(spark, data_dir, "digit_feed", landing)
    return track_daily_accuracy(feed_df, network, folder)


def stream_epoch_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Incrementally aggregate loss and accuracy per run, epoch and phase from the score log.

    Each entry is counted exactly once, no matter how late it or its duplicates arrive.
    """
    folder = resolve_output_folder(spark, output, "stream_epoch_metrics")
    return track_epoch_metrics(
        stream_input(spark, data_dir, "score_log", landing), folder
    )


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Upsert a feed containing duplicates and corrections into a table of training examples.

    Keeps the latest usable version of each record by `sent_at`. Returns the table without pixels.
    """
    folder = resolve_output_folder(spark, output, "stream_feed_upsert")
    examples_df = upsert_feed(
        stream_input(spark, data_dir, "digit_feed", landing), folder
    )
    return examples_df.select(
        "record_id", "sent_at", "arrived_at", "label", "pixel_sum"
    )


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
    id_pattern: str | None = None,
) -> DataFrame:
    """Ingest NPZ files as they arrive (by default in `archives`) and summarize the examples.

    Each archive's training digits are appended once, and all other files are listed in `rejected`.
    A file's ID is a hash of its path, unless `id_pattern` extracts one from the path. Returns the
    stored example count and pixel sum per archive and label.
    """
    folder = resolve_output_folder(spark, output, "stream_archive_ingest")
    examples_df = ingest_archives(
        spark, landing or join(data_dir, "archives"), folder, id_pattern
    )
    return examples_df.groupBy("archive_id", "label").agg(
        count("*").alias("n_examples"), F.sum(pixel_sum("pixels")).alias("pixel_sum")
    )
