"""Apply user-defined Python functions to columns and partitions using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tablelearn.arrow import restore_nulls, matrix_to_list_array

OUTPUT_BATCH_BYTES = 8 << 20
RECORDS_PER_BATCH = 1024

Record = dict[str, Any]


def _parse_data_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def map_column(
    df: DataFrame,
    column: str,
    fn: Callable[[Any], Any],
    return_type: DataType | str,
    output_col: str = "result",
    vectorized: bool = True,
) -> DataFrame:
    """Apply `fn` to each value of `column` and add the result as `output_col`.

    If `vectorized`, `fn` takes a NumPy array and returns one result per element, which is much
    faster. Otherwise it is called once per value. Nulls propagate without being passed to `fn`, so
    64-bit integers are never coerced to floats.
    """
    spark_type = _parse_data_type(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_fn(values: pa.Array) -> pa.Array:
        if not vectorized:
            return pa.array([fn(value) for value in values.to_pylist()], arrow_type)
        results = fn(values.to_numpy(zero_copy_only=False, writable=True))
        is_nested = isinstance(results, np.ndarray) and results.ndim > 1
        return (matrix_to_list_array(results) if is_nested else pa.array(results)).cast(
            arrow_type
        )

    @arrow_udf(spark_type)
    def map_udf(values: pa.Array) -> pa.Array:
        if values.null_count == len(values):
            return pa.nulls(len(values), arrow_type)
        return restore_nulls(apply_fn(values.drop_null()), values)

    return df.withColumn(output_col, map_udf(column))


def map_partitions(
    df: DataFrame,
    fn: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a generator function to the records of each partition; it may drop or add records.

    Records are dicts. Numeric arrays without nulls are passed as read-only NumPy arrays, and NumPy
    arrays of any rank may be returned, which avoids creating a Python object per element.
    """
    spark_schema = _parse_data_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_batch(records: list[Record]) -> pa.RecordBatch:
        columns = [
            _values_to_column([r[field.name] for r in records], field.type)
            for field in arrow_schema
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for record in fn(
            record for batch in batches for record in _batch_to_records(batch)
        ):
            buffer.append(record)
            if len(buffer) == RECORDS_PER_BATCH:
                yield to_batch(buffer)
                buffer = []
        if buffer:
            yield to_batch(buffer)

    return df.mapInArrow(process_partition, spark_schema)


def _batch_to_records(batch: pa.RecordBatch) -> Iterator[Record]:
    names = batch.schema.names
    return (
        dict(zip(names, row)) for row in zip(*map(_column_to_values, batch.columns))
    )


def _column_to_values(column: pa.Array) -> list:
    element_type = (
        column.type.value_type if pa.types.is_list(column.type) else pa.null()
    )
    if not (pa.types.is_integer(element_type) or pa.types.is_floating(element_type)):
        return column.to_pylist()
    return [
        (
            cell.values.to_numpy()
            if cell.is_valid and not cell.values.null_count
            else cell.as_py()
        )
        for cell in column
    ]


def _values_to_column(values: list, arrow_type: pa.DataType) -> pa.Array:
    shapes = {
        value.shape if isinstance(value, np.ndarray) else None for value in values
    }
    if len(shapes) == 1 and None not in shapes and values[0].size:
        return matrix_to_list_array(np.stack(values)).cast(arrow_type)
    python_values = [v.tolist() if isinstance(v, np.ndarray) else v for v in values]
    return pa.array(python_values, arrow_type)


def expand_column(
    df: DataFrame, column: str, fn: Callable[[Any], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Explode `column` into the rows that `fn` generates per value, repeating the other columns.

    `fn` yields chunks of rows, each as a sequence of equal-length columns. Output is flushed by
    byte size, so memory stays bounded regardless of how much each value expands.
    """
    added_schema = _parse_data_type(schema)
    added_arrow_schema = to_arrow_schema(added_schema)
    output_schema = StructType(
        [field for field in df.schema if field.name != column] + added_schema.fields
    )
    names = output_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_cols = batch.drop_columns([column]).columns
            chunks = (
                (row_index, pa.record_batch(list(columns), schema=added_arrow_schema))
                for row_index, value in enumerate(batch[column])
                for columns in fn(value.as_py())
            )
            for row_indices, group in _group_by_size(chunks):
                source_indices = pa.array(
                    np.repeat(row_indices, [chunk.num_rows for chunk in group])
                )
                repeated_cols = [col.take(source_indices) for col in passthrough_cols]
                yield pa.record_batch(
                    repeated_cols + pa.concat_batches(group).columns, names=names
                )

    return df.mapInArrow(process_partition, output_schema)


def _group_by_size(
    chunks: Iterable[tuple[int, pa.RecordBatch]],
) -> Iterator[tuple[list[int], list[pa.RecordBatch]]]:
    row_indices, group, size_bytes = [], [], 0
    for row_index, chunk in chunks:
        row_indices.append(row_index)
        group.append(chunk)
        size_bytes += chunk.get_total_buffer_size()
        if size_bytes >= OUTPUT_BATCH_BYTES:
            yield row_indices, group
            row_indices, group, size_bytes = [], [], 0
    if group:
        yield row_indices, group
