"""Distributed summation of model-sized vectors, using per-partition sums and a tree reduce."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import BinaryType, StructField, StructType

from tablelearn.arrow import matrix_to_binary_array
from tablelearn.session import get_num_partitions

SUM_SCHEMA = StructType([StructField("sum", BinaryType())])

# Limits on the number and total size of partial sums that a task or the driver receives at once.
MAX_MERGED_SUMS = 64
MAX_MERGED_BYTES = 256 << 20

VectorTask = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def _sum_vectors(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for vector in vectors:
        total = (
            vector.astype(np.float64)
            if total is None
            else np.add(total, vector, out=total)
        )
    if total is not None:
        yield pa.record_batch({"sum": matrix_to_binary_array(total[None])})


def _deserialize_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(cell.as_buffer()) for batch in batches for cell in batch["sum"]
    )


def _tree_reduce(sums_df: DataFrame, n_partitions: int, fan_in: int) -> DataFrame:
    """Merge per-partition sums in stages until at most `fan_in` remain."""
    while n_partitions > fan_in:
        n_partitions = -(-n_partitions // fan_in)
        sums_df = (
            sums_df.withColumn("origin", spark_partition_id())
            .repartitionById(n_partitions, "origin")
            .sortWithinPartitions("origin")
            .mapInArrow(
                lambda batches: _sum_vectors(_deserialize_vectors(batches)), SUM_SCHEMA
            )
        )
    return sums_df


def sum_over_partitions(
    df: DataFrame, task: VectorTask, vector_size: int, n_partitions: int | None = None
) -> np.ndarray:
    """Run `task` on each partition and sum the vectors it yields, each of length `vector_size`.

    Pass `n_partitions` to avoid planning the query again just to get the partition count.
    """
    total = np.zeros(vector_size)
    fan_in = max(2, min(MAX_MERGED_SUMS, MAX_MERGED_BYTES // total.nbytes))
    partial_sums_df = df.mapInArrow(
        lambda batches: _sum_vectors(task(batches)), SUM_SCHEMA
    )
    reduced_df = _tree_reduce(
        partial_sums_df, n_partitions or get_num_partitions(df), fan_in
    )
    return sum(_deserialize_vectors(reduced_df.toArrow().to_batches()), total)
