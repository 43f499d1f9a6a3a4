"""Streaming ingestion of records and archives into tables of training examples.

Both tables store `pixels` as a binary column with one byte per pixel, the format trainers expect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    lit,
    when,
    zeroifnull,
)

from tablelearn.functions.pixels import pack_pixels, pixel_sum
from tablelearn.session import cached
from tablelearn.sources.archives import (
    STATUS_OK,
    filter_labelled_digits,
    stream_archives,
    unpack_archives,
    list_skipped_archives,
)
from tablelearn.sources.digits import NUM_PIXELS, is_usable_record
from tablelearn.storage import join, materialize
from tablelearn.streaming.sinks import (
    Upsert,
    append_batch,
    append_missing,
    run_foreach_batch,
    read_appended,
)

# Keep the record with the latest `sent_at`, treating null as earliest. Break ties by earliest
# arrival, lowest label, then lowest pixel sum, so the result does not depend on read order.
LATEST_RECORD_UPSERT = Upsert(
    keys=["record_id"],
    rank_sql="struct(sent_at, -unix_micros(arrived_at), -label, -pixel_sum)",
)


def _validate_records(records_df: DataFrame) -> DataFrame:
    """Add a `usable` flag and move the pixels of valid records to `packed`, one byte per pixel."""
    # Wrap the check in a generator so Spark evaluates it once per record, not once per reference.
    flagged_df = records_df.withColumn("usable", explode(array(is_usable_record())))
    is_usable = col("usable")
    pixels = col("pixels")
    packed = pack_pixels(
        when(is_usable, pixels).otherwise(array_repeat(lit(0), NUM_PIXELS))
    )
    return flagged_df.withColumns(
        {"packed": packed, "pixels": when(~is_usable, pixels)}
    )


def _filter_usable_records(validated_df: DataFrame) -> DataFrame:
    output_cols = {"pixel_sum": pixel_sum("packed"), "pixels": col("packed")}
    return (
        validated_df.where("usable").withColumns(output_cols).drop("usable", "packed")
    )


def upsert_feed(records_df: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest version of each record into `examples`; append invalid rows to `rejected`."""
    examples_path = join(folder, "examples")
    rejected_path = join(folder, "rejected")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(
                batch_df.where("not usable").drop("usable", "packed"),
                batch_id,
                rejected_path,
            )
            LATEST_RECORD_UPSERT.write(
                _filter_usable_records(batch_df), batch_id, examples_path
            )

    validated_df = _validate_records(records_df)
    run_foreach_batch(validated_df, process_batch, folder)
    return LATEST_RECORD_UPSERT.read(
        records_df.sparkSession,
        examples_path,
        _filter_usable_records(validated_df).schema,
    )


def _select_training_examples(unpacked_df: DataFrame) -> DataFrame:
    return filter_labelled_digits(unpacked_df).select(
        "archive_id", "position", "label", "pixels"
    )


def _find_duplicate_archives(valid_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return files whose `archive_id` is already ingested or shared with a `path` that sorts first."""
    first_paths_df = valid_df.groupBy("archive_id").agg(F.min("path").alias("path"))
    new_df = first_paths_df.join(
        existing_df.select("archive_id").distinct(), "archive_id", "left_anti"
    )
    return valid_df.join(new_df, "path", "left_anti").withColumn(
        "status", lit("repeated_id")
    )


def ingest_archives(
    spark: SparkSession, landing_path: str, folder: str, id_pattern: str | None = None
) -> DataFrame:
    """Append the labelled training digits from new NPZ files in `landing_path` to `examples`.

    Files are deduplicated by path and, if `id_pattern` is given, by the id it extracts. Every file
    that is not ingested is recorded in `rejected` with a `status`: an error from `validate_archives`,
    'empty', 'hidden_name' (the name starts with a dot or an underscore), or 'repeated_id'.
    """
    examples_path = join(folder, "examples")
    rejected_path = join(folder, "rejected")
    files_df = stream_archives(spark, landing_path, id_pattern)
    unpacked_df = unpack_archives(files_df, ["train"], as_bytes=True)
    schema = _select_training_examples(unpacked_df).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as accepted_df:
            status_df = batch_df.where(zeroifnull("position") == 0)
            status_df, is_valid = (
                status_df.select("archive_id", "path", "status"),
                batch_df.status == STATUS_OK,
            )
            rejected_df = status_df.where(~is_valid)
            if id_pattern:
                existing_df = read_appended(
                    batch_df.sparkSession, examples_path, schema
                )
                duplicates_df = materialize(
                    _find_duplicate_archives(status_df.where(is_valid), existing_df)
                )
                accepted_df = batch_df.join(
                    duplicates_df.select("path"), "path", "left_anti"
                )
                rejected_df = rejected_df.unionByName(duplicates_df)
            # Write examples last so a replayed batch never rejects its own ids as duplicates.
            append_batch(rejected_df, batch_id, rejected_path)
            append_batch(
                _select_training_examples(accepted_df), batch_id, examples_path
            )

    run_foreach_batch(unpacked_df, process_batch, folder)
    append_missing(
        list_skipped_archives(spark, landing_path, id_pattern), rejected_path
    )
    return read_appended(spark, examples_path, schema)
