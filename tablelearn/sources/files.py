"""Read folders as DataFrames of `file` (the path relative to the folder) and `content`.

Spark's built-in sources skip empty files and names that start with a dot or an underscore. The
batch readers here list and read files directly in tasks, so that no file is skipped.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from itertools import batched

from pyarrow.fs import FileSelector, FileType, copy_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    substr,
    url_decode,
    when,
    zeroifnull,
)

from tablelearn.operators.mapping import expand_column
from tablelearn.session import parallelism
from tablelearn.sources.tables import file_stream_reader
from tablelearn.storage import (
    materialize,
    resolve_output_folder,
    qualify_path,
    get_task_filesystem,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
ENTRY_SCHEMA = "file string, size long, is_folder boolean"

ENTRIES_PER_PARTITION = 4096

# Target input size per task. Each file counts as its size plus a fixed open cost.
BYTES_PER_TASK = 128 << 20
FILE_OPEN_COST_BYTES = 16 << 10


def relative_file_path(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Convert a column of Spark file URIs to paths relative to `folder`, aliased as `file`."""
    # A plus sign is literal in a URI, so escape it to stop `url_decode` turning it into a space.
    path = url_decode(replace(uri_col, lit("+"), lit("%2B")))
    prefix = qualify_path(spark, folder).rstrip("/") + "/"
    return substr(path, lit(len(prefix) + 1)).alias("file")


def file_skip_reason() -> Column:
    """Return why Spark's sources skip a file from `list_files`: 'hidden_name', 'empty' or null."""
    is_hidden = col("file").rlike(r"(\A|/)(\.|_[^/=]*(/|\z))")
    return when(is_hidden, "hidden_name").when(col("size") == 0, "empty")


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the files whose names match a glob pattern, as `file` and `size`.

    Folders at the same depth are listed in parallel, and no paths are collected to the driver.
    """
    folder_uri = qualify_path(spark, folder)

    def list_entries(subfolder: str) -> Iterator[Sequence]:
        filesystem, root = get_task_filesystem(folder_uri)
        entries = filesystem.get_file_info(
            FileSelector(posixpath.join(root, subfolder))
        )
        rows = (
            (posixpath.join(subfolder, entry.base_name), entry.size, not entry.is_file)
            for entry in entries
            if entry.type == FileType.Directory
            or (entry.is_file and fnmatchcase(entry.base_name, pattern))
        )
        return (list(zip(*batch)) for batch in batched(rows, ENTRIES_PER_PARTITION))

    level_dfs = []
    folders_df = spark.range(0, 1, numPartitions=1).select(lit("").alias("file"))
    while True:
        level_dfs.append(
            materialize(expand_column(folders_df, "file", list_entries, ENTRY_SCHEMA))
        )
        folders_df = level_dfs[-1].where("is_folder").select("file")
        if not (n_folders := folders_df.count()):
            return (
                reduce(DataFrame.union, level_dfs)
                .where("NOT is_folder")
                .drop("is_folder")
            )
        folders_df = folders_df.repartition(min(n_folders, parallelism(spark)), "file")


def with_contents(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the files from `list_files` as `file` and `content`. Only the paths are shuffled."""
    spark = listing_df.sparkSession
    filesystem, root = get_task_filesystem(qualify_path(spark, folder))

    def read_content(file: str) -> Iterator[Sequence]:
        with filesystem.open_input_stream(f"{root}/{file}", compression=None) as stream:
            yield [[stream.read()]]

    n_bytes = listing_df.agg(
        zeroifnull(F.sum(col("size") + FILE_OPEN_COST_BYTES))
    ).first()[0]
    paths_df = listing_df.select("file", col("file").alias("opened"))
    partitioned_df = paths_df.repartition(
        max(parallelism(spark), n_bytes // BYTES_PER_TASK), "file"
    )
    return expand_column(partitioned_df, "opened", read_content, "content binary")


def copy_with_safe_names(listing_df: DataFrame, folder: str) -> tuple[str, DataFrame]:
    """Copy the files from `list_files` to a new shared folder, under names Spark does not skip.

    Returns that folder and a DataFrame mapping each `file` to the name of its `copy`. Each copy is
    written to a temporary file and then renamed, so failed or duplicate task attempts are safe.
    """
    spark = listing_df.sparkSession
    target_folder = qualify_path(
        spark, resolve_output_folder(spark, None, "plain_copies")
    )
    source_fs, source_root = get_task_filesystem(qualify_path(spark, folder))
    target_fs, target_root = get_task_filesystem(target_folder)

    def copy_file(file: str) -> Iterator[Sequence]:
        safe_name = hashlib.sha256(file.encode()).hexdigest()
        temp_path = f"{target_root}/.{uuid.uuid4().hex}"
        target_fs.create_dir(target_root)
        copy_files(
            f"{source_root}/{file}", temp_path, source_fs, target_fs, use_threads=False
        )
        target_fs.move(temp_path, f"{target_root}/{safe_name}")
        yield [[safe_name]]

    paths_df = listing_df.select("file", col("file").alias("opened"))
    partitioned_df = paths_df.repartition(parallelism(spark), "file")
    return target_folder, materialize(
        expand_column(partitioned_df, "opened", copy_file, "copy string")
    )


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read all files in a folder whose names match a glob pattern."""
    return with_contents(list_files(spark, folder, pattern), folder)


def stream_files(
    spark: SparkSession, folder: str, pattern: str = "*", **options: str
) -> DataFrame:
    """Stream files as they arrive, reading each once. See `file_skip_reason` for skipped files."""
    reader = file_stream_reader(spark, BINARY_FILE_SCHEMA, **options).format(
        "binaryFile"
    )
    files_df = reader.load(folder, recursiveFileLookup=True, pathGlobFilter=pattern)
    return files_df.select(relative_file_path(spark, folder, "path"), "content")
