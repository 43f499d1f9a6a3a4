"""Helpers for the score log, where training runs record the logits of every example."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tablelearn.functions.columns import ColumnOrName
from tablelearn.functions.scores import argmax, logit_loss
from tablelearn.functions.validity import is_valid_label, is_valid_vector
from tablelearn.sources.digits import NUM_DIGIT_CLASSES


def is_usable_entry() -> Column:
    """Check that an entry has ten finite logits and a label in 0..9."""
    return is_valid_label("label", NUM_DIGIT_CLASSES) & is_valid_vector(
        "logits", NUM_DIGIT_CLASSES
    )


def filter_usable_entries(log_df: DataFrame, phase: str | None = None) -> DataFrame:
    """Keep usable entries, optionally restricted to one phase."""
    phase_df = log_df if phase is None else log_df.where(col("phase") == phase)
    return phase_df.where(is_usable_entry())


def nullify_unusable_logits(log_df: DataFrame) -> DataFrame:
    """Set `logits` to null for unusable entries, so their `hit` and `loss` are also null."""
    return log_df.withColumn("logits", when(is_usable_entry(), col("logits")))


def is_correct_entry() -> Column:
    """Return whether the argmax of a usable entry's logits equals its label, aliased as `hit`."""
    return (argmax("logits") == col("label")).alias("hit")


def entry_loss() -> Column:
    """Return a usable entry's unclipped log loss, aliased as `loss`."""
    return logit_loss("logits", "label", NUM_DIGIT_CLASSES).alias("loss")


def deduplicate_entries(log_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `entry_id` and the given columns, dropping duplicate entries.

    The columns are computed first, so only a few scalars are shuffled instead of the logits.
    Partial aggregation drops duplicates within each partition before the shuffle, so heavily
    duplicated entries do not cause skew.
    """
    return log_df.select("entry_id", *columns).distinct()
