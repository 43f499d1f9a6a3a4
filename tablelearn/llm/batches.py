"""Executor-side text utilities: size-bounded Arrow slices, word splitting and ragged arrays.

A ragged array is represented as a flat array of values plus the length of each row.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tablelearn.functions.columns import ColumnOrName
from tablelearn.llm.text import text_or_empty

# Approximate amount of text a task processes at a time. A single text is never split.
MAX_SLICE_BYTES = 4 << 20

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the total length."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def ragged_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    row_offsets = offsets(lengths)
    return np.repeat(starts - row_offsets[:-1], lengths) + np.arange(row_offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and raw bytes of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        byte_offsets - byte_offsets[0],
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
    )


def from_bytes(
    byte_offsets: np.ndarray, data: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build a column from offsets and bytes without copying the data. Inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(byte_offsets) - 1, buffers)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, ending each once its total size reaches `limit`."""
    chunk, total_size = [], 0
    for item in items:
        chunk.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield chunk
            chunk, total_size = [], 0
    if chunk:
        yield chunk


def release_memory() -> None:
    """Return unused memory to the OS; a reused worker would otherwise hold it in later stages.

    The system pool wraps the C heap, which NumPy and tokenizers also allocate from.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(task: BatchTransform) -> BatchTransform:
    """Wrap a `mapInArrow` function so that it releases its memory when it finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper


def _slice_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    slice_ids = np.cumsum(pc.binary_length(column).to_numpy()) // max_bytes
    split_points = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(column)])
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about `max_bytes` of `column`, which must not contain nulls."""
    for batch in filter(len, batches):
        yield from (batch[rows] for rows in _slice_by_bytes(batch[column], max_bytes))
    release_memory()


def map_texts(
    fn: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    return_type: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply `fn` to size-bounded slices of a text column, treating nulls as empty strings."""

    @arrow_udf(return_type)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [fn(texts[rows]) for rows in _slice_by_bytes(texts, max_bytes)]
        )
        release_memory()
        return results

    return map_texts_udf(text_or_empty(text))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: a ragged array of `codes` into `vocabulary`.

    This lets expensive operations run once per vocabulary entry instead of once per occurrence.
    """

    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_offsets = tokens.offsets.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        lengths = np.diff(row_offsets - np.searchsorted(empty_indices, row_offsets))
        return cls(lengths, np.delete(codes, empty_indices), encoded.dictionary)


def count_words(df: DataFrame, tokenize: Callable[[pa.Array], Words]) -> DataFrame:
    """Tokenize the `text` column and return each distinct `word` with its count `n`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            _, codes, vocabulary = tokenize(batch["text"])
            counts = np.bincount(codes, minlength=len(vocabulary))
            yield pa.record_batch({"word": vocabulary, "n": counts}).filter(counts > 0)

    partial_counts_df = df.select("text").mapInArrow(
        count_partition, "word string, n long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
