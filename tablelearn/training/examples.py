"""The table that network trainers read: `id` (unique), `features` and `label`.

Features are an array of numbers, or a binary with one unsigned byte per feature. Images are kept
as bytes, an eighth of their size as doubles, and are scaled by the network's first layer.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tablelearn.arrow import column_to_matrix
from tablelearn.functions.columns import ColumnOrName, as_column
from tablelearn.session import cached, cached_on_disk, get_num_partitions


def select_example_columns(
    df: DataFrame,
    id_col: ColumnOrName,
    features: ColumnOrName,
    label: ColumnOrName = "label",
    *others: ColumnOrName,
) -> DataFrame:
    """Select the columns that trainers read, under the names that they expect."""
    return df.select(
        as_column(id_col).cast("long").alias("id"),
        as_column(features).alias("features"),
        as_column(label).alias("label"),
        *others,
    )


class Batch(NamedTuple):
    """Some examples inside a task."""

    ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Batch":
        """The examples in an Arrow batch. Nulls, NaNs and unequal lengths are errors."""
        if batch["id"].null_count or batch["label"].null_count:
            raise ValueError("an example has a null id or label")
        return cls(
            batch["id"].to_numpy(),
            column_to_matrix(batch["features"]),
            batch["label"].to_numpy(),
        )


class HeldExamples(NamedTuple):
    """Examples that are cached for many passes, and the number of tasks that a pass takes."""

    rows: DataFrame
    partitions: int

    def where(self, condition: Column) -> "HeldExamples":
        """Some of the examples, read from the same cache."""
        return HeldExamples(self.rows.where(condition), self.partitions)


@contextmanager
def held(examples: DataFrame) -> Iterator[HeldExamples]:
    """Cache examples for the length of a `with` block."""
    with cached(examples) as rows:
        yield HeldExamples(rows, get_num_partitions(rows))


@contextmanager
def held_arranged(
    examples: DataFrame, arrange: Callable[[DataFrame], DataFrame]
) -> Iterator[HeldExamples]:
    """Like `held` for `arrange(examples)`, where arranging reads the examples several times.

    They are computed once, and their own copy is released as soon as the arranged one exists.
    """
    with ExitStack() as stack:
        with cached(examples):
            arranged = stack.enter_context(held(arrange(examples)))
            arranged.rows.count()
        yield arranged


class FeatureExpansion(NamedTuple):
    """Turns compact `features`, row by row, into those of `row_bytes` that a network takes."""

    apply: Callable[[DataFrame], DataFrame]
    row_bytes: int


@contextmanager
def held_expanded(
    examples: DataFrame, expansion: FeatureExpansion
) -> Iterator[HeldExamples]:
    """Like `held` for compact examples: they are expanded where they lie, and kept on disk."""
    with cached_on_disk(expansion.apply(examples), expansion.row_bytes) as rows:
        yield HeldExamples(rows, get_num_partitions(rows))


def as_uncached_examples(examples: DataFrame) -> HeldExamples:
    """Examples that will be read once, and so are not worth caching."""
    return HeldExamples(examples, get_num_partitions(examples))
