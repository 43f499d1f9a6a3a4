"""File system utilities and versioned folders on storage shared by all executors.

Storage is append-only. A table or model is replaced by adding a numbered version to its folder,
and readers use the latest committed version. A job that fails mid-write therefore leaves the
previous version intact, and concurrent readers are unaffected.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from tablelearn.session import is_local

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
COMPLETE_MARKER = "_COMPLETE"
VERSION_NAME_PATTERN = re.compile(r"v(\d+)(?:-(.+))?")

logger = logging.getLogger(__name__)


def join(folder: str, *names: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tablelearn-")
    spark.conf.set(SHARED_FOLDER_CONF_KEY, folder)
    return folder


def resolve_output_folder(spark: SparkSession, chosen: str | None, name: str) -> str:
    """Return `chosen` if provided, otherwise a unique path under the shared folder."""
    folder = chosen or join(
        get_shared_folder(spark), "tablelearn", f"{name}-{uuid.uuid4().hex}"
    )
    logger.info("%s writes to %s", name, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. The result survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path`, so any storage Spark can read is supported."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports file names."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_task_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a `qualify_path` result to a PyArrow file system and path for use in Python tasks."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder, in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new file, failing if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class Version(NamedTuple):
    """A numbered version subfolder. `tag` is a label set by the writer, such as the epoch."""

    number: int
    tag: str
    path: str


def _marker_name(version_name: str) -> str:
    return f"{COMPLETE_MARKER}-{version_name}"


class VersionedFolder:
    """A folder of numbered versions. Supports only one writer at a time.

    Commit markers are stored next to the version folders, so a single listing gives the status of
    every version. A marker inside a version folder is also accepted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._last_number: int | None = None

    def _started(self) -> dict[Version, bool]:
        """Map every version, committed or not, to whether it has a sibling commit marker."""
        names = set(list_folder(self.spark, self.path))
        return {
            Version(int(m[1]), m[2] or "", join(self.path, m[0])): _marker_name(m[0])
            in names
            for m in filter(None, map(VERSION_NAME_PATTERN.fullmatch, names))
        }

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions from newest to oldest, skipping partial writes."""
        for version, has_marker in sorted(self._started().items(), reverse=True):
            if has_marker or exists(self.spark, join(version.path, COMPLETE_MARKER)):
                yield version

    def newest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        version = self.newest()
        if version is None:
            raise FileNotFoundError(f"nothing complete is stored in {self.path}")
        return version.path

    @contextmanager
    def new_version(self, tag: str = "") -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        if self._last_number is None:
            # Include markers in the scan, so an orphaned one never marks a new version as committed.
            names = (
                name.removeprefix(_marker_name(""))
                for name in list_folder(self.spark, self.path)
            )
            matches = filter(None, map(VERSION_NAME_PATTERN.fullmatch, names))
            self._last_number = max((int(m[1]) for m in matches), default=0)
        self._last_number += 1
        name = f"v{self._last_number:06d}" + (f"-{tag}" if tag else "")
        yield join(self.path, name)
        write_bytes(self.spark, join(self.path, _marker_name(name)), b"")
