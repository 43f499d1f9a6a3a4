"""Streaming inference and incrementally updated metrics.

None of these queries sets a watermark, so late data is never dropped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count_if, unix_micros, when

from tablelearn.functions.columns import utc_date
from tablelearn.functions.validity import is_valid_pixel_vector
from tablelearn.networks.network import Network
from tablelearn.operators.metrics import accuracy_aggregates
from tablelearn.operators.scoring import prediction_confidence, score_network
from tablelearn.sources.digits import NUM_PIXELS, is_usable_record
from tablelearn.sources.score_log import (
    is_correct_entry,
    entry_loss,
    filter_usable_entries,
)
from tablelearn.storage import join
from tablelearn.streaming.sinks import Upsert, run_available_now, run_foreach_batch

# A record is late if it arrives more than an hour after it was sent.
LATE_THRESHOLD_MICROS = 3600 * 10**6

# Counts increase monotonically per group, so the row with the highest count is the latest.
DAILY_ACCURACY_UPSERT = Upsert(keys=["sent_date"], rank_sql="n_scored")
EPOCH_METRICS_UPSERT = Upsert(keys=["run_id", "epoch", "phase"], rank_sql="n_scored")


def score_feed(records_df: DataFrame, network: Network, folder: str) -> DataFrame:
    """Append one prediction per input row to `predictions`. Malformed pixels produce nulls."""
    spark = records_df.sparkSession
    table_path = join(folder, "predictions")
    pixels = when(is_valid_pixel_vector("pixels", NUM_PIXELS), col("pixels"))
    scored_df = score_network(network, records_df, pixels).select(
        "record_id", "arrived_at", "prediction", prediction_confidence()
    )
    run_available_now(
        spark,
        scored_df.writeStream.format("parquet").option("path", table_path),
        folder,
    )
    return spark.read.schema(scored_df.schema).parquet(table_path)


def _upsert_metrics(metrics_df: DataFrame, upsert: Upsert, folder: str) -> DataFrame:
    """Upsert the groups updated by each micro-batch into `metrics`, and return that table."""
    table_path = join(folder, "metrics")
    run_foreach_batch(
        metrics_df, partial(upsert.write, folder=table_path), folder, "update"
    )
    return upsert.read(metrics_df.sparkSession, table_path, metrics_df.schema)


def track_daily_accuracy(
    records_df: DataFrame, network: Network, folder: str
) -> DataFrame:
    """Track a network's accuracy per UTC sent date in `metrics`. Late rows update their sent date."""
    delay_micros = unix_micros("arrived_at") - unix_micros("sent_at")
    scored_df = score_network(network, records_df.where(is_usable_record()), "pixels")
    n_scored, n_correct, accuracy = accuracy_aggregates(
        col("prediction") == col("label")
    )
    daily_df = scored_df.groupBy(
        utc_date(coalesce("sent_at", "arrived_at")).alias("sent_date")
    ).agg(
        n_scored,
        count_if(delay_micros > LATE_THRESHOLD_MICROS).alias("n_late"),
        n_correct,
        accuracy,
    )
    return _upsert_metrics(daily_df, DAILY_ACCURACY_UPSERT, folder)


def _deduplicate_stream(entries_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by `entry_id`.

    Unlike a batch `distinct`, streaming deduplication shuffles every row. Duplicates are therefore
    dropped within each Arrow batch first, so that a hot key does not skew a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["entry_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return entries_df.mapInArrow(deduplicate_batches, entries_df.schema).dropDuplicates(
        ["entry_id"]
    )


def track_epoch_metrics(log_df: DataFrame, folder: str) -> DataFrame:
    """Track accuracy and loss per run, epoch and phase in `metrics`, counting each entry once.

    To detect arbitrarily late duplicates, the state store retains every entry id, but no other
    entry columns.
    """
    keys = EPOCH_METRICS_UPSERT.keys
    entries_df = filter_usable_entries(log_df).select(
        "entry_id", *keys, is_correct_entry(), entry_loss()
    )
    metrics_df = (
        _deduplicate_stream(entries_df)
        .groupBy(*keys)
        .agg(*accuracy_aggregates("hit"), avg("loss").alias("mean_loss"))
    )
    return _upsert_metrics(metrics_df, EPOCH_METRICS_UPSERT, folder)
