"""Helpers for running `availableNow` queries and writing each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablelearn.session import is_local, parallelism, temporary_defaults
from tablelearn.storage import Version, VersionedFolder, join, get_size_bytes

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Process all data that has arrived since the last checkpoint in `folder`, then stop.

    Keyed state is stored off-heap in RocksDB unless the session is configured otherwise.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Spark would otherwise start a task for every new file, just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        ),
    }
    if is_local(spark):
        # Streams do not coalesce small partitions, and 200 state stores would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(parallelism(spark))
    writer = writer.option("checkpointLocation", join(folder, "checkpoint"))
    with temporary_defaults(spark, defaults):
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    folder: str,
    output_mode: str = "append",
) -> None:
    """Call `batch_fn` on each available micro-batch. An interrupted batch is replayed on restart."""
    run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_fn),
        folder,
    )


def get_batch_id(version: Version | None) -> int:
    """Return the id of the last micro-batch a version covers, or -1 if `version` is None."""
    return int(version.tag.rpartition("batch")[2]) if version else -1


def _is_batch_committed(
    batch_df: DataFrame, batch_id: int, versions: VersionedFolder
) -> bool:
    """Return whether a batch is already committed, running it through a no-op sink if so."""
    if get_batch_id(versions.newest()) < batch_id:
        return False
    # Upstream stateful operators commit their state only if the batch is computed.
    batch_df.write.format("noop").mode("append").save()
    return True


def _read_parts(
    spark: SparkSession, parts: Sequence[Version], schema: StructType | None
) -> DataFrame:
    if parts:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(*(part.path for part in parts))
    if schema is None:
        raise FileNotFoundError(
            "no batch is stored yet; give a schema to get an empty table"
        )
    return spark.createDataFrame([], schema)


def append_batch(
    batch_df: DataFrame, batch_id: int, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a table as a new Parquet folder. Replaying a batch is idempotent."""
    versions = VersionedFolder(batch_df.sparkSession, folder)
    if not _is_batch_committed(batch_df, batch_id, versions):
        with versions.new_version(f"batch{batch_id}") as path:
            batch_df.write.partitionBy(*partition_by).parquet(path)


def append_missing(df: DataFrame, folder: str) -> None:
    """Append the rows that are not yet in an append-only table. Call this between micro-batches."""
    missing_df = df.subtract(read_appended(df.sparkSession, folder, df.schema))
    if not missing_df.isEmpty():
        versions = VersionedFolder(df.sparkSession, folder)
        with versions.new_version(
            f"after-batch{get_batch_id(versions.newest())}"
        ) as path:
            missing_df.write.parquet(path)


def read_appended(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read all rows that `append_batch` has written to a folder."""
    return _read_parts(
        spark, list(VersionedFolder(spark, folder).newest_first()), schema
    )


class Upsert(NamedTuple):
    """A merge-on-read upsert that keeps the highest-ranked row ever written for each key.

    A batch is normally stored as a delta, which readers merge with the latest full snapshot. The
    table is compacted into a new snapshot once the deltas reach the size of the current one, so the
    amortized cost of a write scales with the batch size rather than the table size.
    """

    keys: Sequence[str]
    rank_sql: str

    def _winners(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.keys))
        top_ranked_df = df.groupBy(*self.keys).agg(
            max_by(values, expr(self.rank_sql)).alias("best")
        )
        return top_ranked_df.select(*self.keys, "best.*").select(*df.columns)

    @staticmethod
    def _live_parts(versions: VersionedFolder) -> list[Version]:
        """Return the deltas, newest first, followed by the full snapshot they apply to."""
        parts = []
        for part in versions.newest_first():
            parts.append(part)
            if part.tag.startswith("full"):
                break
        return parts

    def write(self, batch_df: DataFrame, batch_id: int, folder: str) -> None:
        """Upsert a micro-batch into the table in `folder`. Replaying a batch is idempotent."""
        spark = batch_df.sparkSession
        versions = VersionedFolder(batch_df.sparkSession, folder)
        if _is_batch_committed(batch_df, batch_id, versions):
            return
        parts = self._live_parts(versions)
        sizes = [get_size_bytes(spark, part.path) for part in parts]
        part_type = "changes" if parts and sum(sizes[:-1]) < sizes[-1] else "full"
        if parts and part_type == "full":
            batch_df = batch_df.unionByName(_read_parts(spark, parts, batch_df.schema))
        with versions.new_version(f"{part_type}-batch{batch_id}") as path:
            self._winners(batch_df).write.parquet(path)

    def read(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current row for each key from the table in `folder`."""
        parts = self._live_parts(VersionedFolder(spark, folder))
        df = _read_parts(spark, parts, schema)
        return self._winners(df) if len(parts) > 1 else df
