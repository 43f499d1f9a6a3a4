"""Readers for NPZ archives of labelled digits. NPZ is not splittable, so parallelism is per file."""

import io
import math
import zipfile
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, xxhash64

from tablelearn.arrow import matrix_to_binary_array, matrix_to_list_array
from tablelearn.operators.mapping import expand_column
from tablelearn.sources.digits import NUM_DIGIT_CLASSES, NUM_PIXELS, DIGIT_SIDE
from tablelearn.sources.files import (
    list_files,
    read_files,
    stream_files,
    file_skip_reason,
)

STATUS_OK = "ok"
ARCHIVE_GLOB = "*.npz"
ROWS_PER_PART = 2048


class ArrayPair(NamedTuple):
    """The images and labels for one split of an archive. Both are None unless status is 'ok'."""

    status: str
    images: np.ndarray | None = None
    labels: np.ndarray | None = None


def _parse_array(npy_bytes: bytes) -> np.ndarray | None:
    """Parse an NPY file. Return None for object arrays, which are never unpickled."""
    stream = io.BytesIO(npy_bytes)
    if np.lib.format.read_magic(stream) == (1, 0):
        shape, fortran_order, dtype = np.lib.format.read_array_header_1_0(stream)
    else:
        shape, fortran_order, dtype = np.lib.format.read_array_header_2_0(stream)
    if dtype.hasobject:
        return None
    values = np.frombuffer(npy_bytes, dtype, math.prod(shape), stream.tell())
    return values.reshape(shape, order="F" if fortran_order else "C")


def _load_array_pair(content: bytes | None, split: str) -> ArrayPair:
    names = f"x_{split}.npy", f"y_{split}.npy"
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            arrays = [
                _parse_array(archive.read(n)) for n in names if n in archive.namelist()
            ]
    except MemoryError:
        raise
    except Exception:
        # Zip, decompression and NPY header errors have no more specific common base class.
        return ArrayPair("unreadable")
    if len(arrays) < 2:
        return ArrayPair("missing_key")
    images, labels = arrays
    if images is None or labels is None:
        return ArrayPair("pickled")
    images_valid = images.dtype == np.uint8 and images.shape[1:] == (
        DIGIT_SIDE,
        DIGIT_SIDE,
    )
    if not images_valid or labels.ndim != 1 or labels.dtype.kind not in "iu":
        return ArrayPair("bad_shape")
    if len(images) != len(labels):
        return ArrayPair("unequal_length")
    return ArrayPair(STATUS_OK, images, labels.astype(np.int64))


def validate_archives(files_df: DataFrame, split: str = "train") -> DataFrame:
    """Validate one split per file, replacing `content` with `status`, `n_examples`, `n_bad_labels`.

    The status is the first match among 'unreadable', 'missing_key', 'pickled', 'bad_shape',
    'unequal_length' and 'ok'. The counts are null unless the status is 'ok'.
    """

    def validate_archive(content: bytes | None) -> Iterator[Sequence]:
        status, _, labels = _load_array_pair(content, split)
        if labels is None:
            yield [status], [None], [None]
        else:
            yield [status], [len(labels)], [
                np.count_nonzero((labels < 0) | (labels >= NUM_DIGIT_CLASSES))
            ]

    schema = "status string, n_examples int, n_bad_labels int"
    return expand_column(files_df, "content", validate_archive, schema)


def unpack_archives(
    files_df: DataFrame,
    splits: Sequence[str] = ("train", "test"),
    as_bytes: bool = False,
) -> DataFrame:
    """Explode each file's `content` into one row per `x_<split>` image, labelled from `y_<split>`.

    Adds the columns `split`, `status`, `position`, `label` and `pixels` (an array, or binary if
    `as_bytes` is set). An empty or invalid split produces a single row that reports its status.
    """

    def extract_examples(content: bytes | None) -> Iterator[Sequence]:
        for split in splits:
            status, images, labels = _load_array_pair(content, split)
            if labels is None or not len(labels):
                yield [split], [status], [None], [None], [None]
                continue
            for start in range(0, len(labels), ROWS_PER_PART):
                indices = np.arange(
                    start, min(start + ROWS_PER_PART, len(labels)), dtype=np.int32
                )
                flattened = images[indices].reshape(-1, NUM_PIXELS)
                pixels = (
                    matrix_to_binary_array(flattened)
                    if as_bytes
                    else matrix_to_list_array(flattened.astype(np.int32))
                )
                yield [split] * len(indices), [status] * len(indices), indices, labels[
                    indices
                ], pixels

    pixel_type = "binary" if as_bytes else "array<int>"
    schema = (
        f"split string, status string, position int, label long, pixels {pixel_type}"
    )
    return expand_column(files_df, "content", extract_examples, schema)


def filter_labelled_digits(unpacked_df: DataFrame) -> DataFrame:
    """Keep unpacked examples with a `label` in 0..9 and cast the label to int."""
    valid_df = unpacked_df.where(col("label").between(0, NUM_DIGIT_CLASSES - 1))
    return valid_df.withColumn("label", col("label").cast("int"))


def _with_archive_id(files_df: DataFrame, id_pattern: str | None) -> DataFrame:
    archive_id = xxhash64("file")
    if id_pattern:
        parsed_id = regexp_extract("file", id_pattern, 1).try_cast("long")
        archive_id = coalesce(parsed_id, archive_id)
    return files_df.select(archive_id.alias("archive_id"), "*").withColumnRenamed(
        "file", "path"
    )


def read_archives(
    spark: SparkSession, folder: str, id_pattern: str | None = None
) -> DataFrame:
    """Read the NPZ files under a folder as `archive_id`, `path` and `content`.

    The ID defaults to a hash of the relative path. If paths already contain unique numeric IDs,
    pass `id_pattern`, a regular expression whose first group captures the ID.
    """
    return _with_archive_id(read_files(spark, folder, ARCHIVE_GLOB), id_pattern)


def stream_archives(
    spark: SparkSession, folder: str, id_pattern: str | None = None, **options: str
) -> DataFrame:
    """Streaming version of `read_archives`. Omits the files reported by `list_skipped_archives`."""
    return _with_archive_id(
        stream_files(spark, folder, ARCHIVE_GLOB, **options), id_pattern
    )


def list_skipped_archives(
    spark: SparkSession, folder: str, id_pattern: str | None = None
) -> DataFrame:
    """Return `archive_id`, `path` and `status` for the files a stream skips as incomplete."""
    listing_df = list_files(spark, folder, ARCHIVE_GLOB).select(
        "file", file_skip_reason().alias("status")
    )
    return _with_archive_id(listing_df.dropna(), id_pattern)


def read_npz(
    spark: SparkSession,
    folder: str,
    splits: Sequence[str] = ("train", "test"),
    id_pattern: str | None = None,
) -> DataFrame:
    """Read a folder of NPZ files as one row per image, skipping invalid array pairs."""
    unpacked_df = unpack_archives(
        read_archives(spark, folder, id_pattern).drop("path"), splits
    )
    return unpacked_df.where(col("position").isNotNull()).drop("status")
