"""Arrow UDFs that convert whole pixel arrays.

Spark has no built-ins for these, and its higher-order functions interpret a lambda per pixel,
which is several times slower than passing the pixels to NumPy.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType

from tablelearn.arrow import is_binary, matrix_to_binary_array, column_to_matrix
from tablelearn.functions.arrays import MAX_PIXEL_VALUE
from tablelearn.functions.columns import ColumnOrName


def pack_pixels(pixels: ColumnOrName) -> Column:
    """Pack an array of valid 0..255 pixels into a binary, one eighth the size of a double array."""

    @arrow_udf(BinaryType())
    def pack_udf(column: pa.Array) -> pa.Array:
        return matrix_to_binary_array(column_to_matrix(column).astype(np.uint8))

    return pack_udf(pixels)


def pixel_vector(pixels: ColumnOrName) -> Column:
    """Convert an array of valid 0..255 pixels to a sparse MLlib vector, scaled to [0, 1].

    Most pixels of a scanned digit are zero, so this takes a quarter of the space of a dense vector.
    """

    @arrow_udf(VectorUDT())
    def sparse_vector_udf(column: pa.Array) -> pa.Array:
        matrix = column_to_matrix(column)
        n_rows, width = matrix.shape
        nonzero = np.flatnonzero(matrix != 0).astype(np.int32)
        offsets = np.searchsorted(nonzero, np.arange(n_rows + 1) * width).astype(
            np.int32
        )
        fields = {
            "type": np.zeros(n_rows, np.int8),
            "size": np.full(n_rows, width, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, nonzero % width),
            "values": pa.ListArray.from_arrays(
                offsets, matrix.ravel()[nonzero] / MAX_PIXEL_VALUE
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return sparse_vector_udf(pixels)


def _sum_nested_values(column: pa.Array) -> np.ndarray:
    """Sum the integers in each row, at any nesting depth."""
    if is_binary(column.type):
        return column_to_matrix(column).sum(axis=1, dtype=np.int64)
    if pa.types.is_integer(column.type):
        return column.fill_null(0).to_numpy()
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    ends = np.cumsum(lengths)
    prefix_sums = np.cumulative_sum(
        _sum_nested_values(column.flatten()), dtype=np.int64, include_initial=True
    )
    return prefix_sums[ends] - prefix_sums[ends - lengths]


def pixel_sum(pixels: ColumnOrName) -> Column:
    """Sum the non-null pixels of a flat array, a nested array or a `pack_pixels` binary.

    The sum is 0 if there are no such pixels or the array is null.
    """

    @arrow_udf(LongType())
    def sum_udf(column: pa.Array) -> pa.Array:
        return pa.array(_sum_nested_values(column))

    return sum_udf(pixels)
