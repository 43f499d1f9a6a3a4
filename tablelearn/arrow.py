"""Executor-side conversions between Arrow columns and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def is_binary(dtype: pa.DataType) -> bool:
    """Check for `binary` or `large_binary`; Spark may send a binary column as either."""
    return pa.types.is_binary(dtype) or pa.types.is_large_binary(dtype)


def column_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a numeric array or binary (uint8) column to a matrix with one row per value."""
    if column.null_count:
        raise ValueError("a feature vector is null")
    if is_binary(column.type):
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        lengths = np.diff(offsets)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    else:
        lengths = pc.list_value_length(column).to_numpy()
        values = column.flatten().to_numpy(zero_copy_only=False)
        if values.dtype.kind == "f" and not np.isfinite(values).all():
            raise ValueError("a feature is null, NaN or infinite")
    width = int(lengths[0]) if len(lengths) else 0
    if (lengths != width).any():
        raise ValueError("feature vectors differ in length")
    return values.reshape(len(column), width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row; extra axes become nested lists."""
    column = pa.array(matrix.ravel())
    for width in reversed(matrix.shape[1:]):
        offsets = np.arange(0, len(column) + 1, width, dtype=np.int32)
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a binary array holding the raw bytes of each row."""
    if not len(matrix):
        return pa.array([], pa.binary())
    row_type = pa.binary(matrix[0].nbytes)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def restore_nulls(results: pa.Array, source: pa.Array) -> pa.Array:
    """Realign `results`, computed on the non-null values of `source`, by reinserting the nulls."""
    if not source.null_count:
        return results
    valid_mask = source.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty batches of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)
