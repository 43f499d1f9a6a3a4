"""Spark session configuration and helpers for partitioning, caching and concurrent jobs."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

MAX_CONCURRENT_JOBS = 8

# Approximate maximum partition size for a DataFrame that is reused over many passes.
PARTITION_BYTES = 128 << 20

# A task that writes or reads a disk cache holds up to 100 batches of this size in memory.
CACHE_BATCH_BYTES = 512 << 10

SMALL_BATCH_CONF = {
    # A batch of this many images still fits in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Batches that fit in the socket buffers let the JVM and Python run concurrently.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}

# Spark's defaults suit narrow rows and long tasks. Apply these overrides to custom sessions too.
TUNING_CONF = {
    # Pixels compress about 25x, so the default minimum file split of 4 MB would leave cores idle.
    "spark.sql.files.openCostInBytes": str(512 << 10),
    **SMALL_BATCH_CONF,
    # Training runs many short Python tasks, which are slowed down by TCP delayed ACKs.
    "spark.python.unix.domain.socket.enabled": "true",
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a session builder with the CLI's settings. Master and memory are set externally."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config(map=TUNING_CONF)
    )


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of a `with` block, skipping any that are already set."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def get_num_partitions(df: DataFrame) -> int:
    """Return the number of partitions in a DataFrame."""
    return df.rdd.getNumPartitions()


def estimate_num_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Return a multiple of the core count that keeps partitions within `PARTITION_BYTES`."""
    cores = parallelism(spark)
    return cores * max(1, math.ceil(n_bytes / (cores * PARTITION_BYTES)))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def repartition_across_cores(
    df: DataFrame, unique_col: str, splits_per_core: int = 2
) -> DataFrame:
    """Repartition a small input evenly across all cores before expensive per-row work.

    Compressed images are small relative to their processing cost, so a few skewed file splits can
    hold enough work for a whole cluster. An input with at least `splits_per_core` partitions per
    core is returned unchanged: it already uses every core, so a shuffle would only add overhead.
    """
    cores = parallelism(df.sparkSession)
    if get_num_partitions(df) >= cores * splits_per_core:
        return df
    return df.repartition(cores, unique_col)


def repartition_if_oversized(
    df: DataFrame, unique_col: str, row_bytes: int
) -> DataFrame:
    """Repartition if any partition would exceed `PARTITION_BYTES`, assuming `row_bytes` per row.

    Spark splits files by compressed size, which is a poor estimate of the decoded examples' size.
    """
    row_counts = (
        df.select(spark_partition_id().alias("partition")).groupBy("partition").count()
    )
    max_rows, n_rows = row_counts.agg(F.max("count"), F.sum("count")).first()
    if not n_rows or max_rows * row_bytes <= PARTITION_BYTES:
        return df
    return df.repartition(
        estimate_num_partitions(df.sparkSession, n_rows * row_bytes), unique_col
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def cached_on_disk(df: DataFrame, row_bytes: int) -> Iterator[DataFrame]:
    """Like `cached`, but on disk and with bounded memory use, for large rows up to `row_bytes`.

    By default, Spark buffers 10,000 rows per batch regardless of their size.
    """
    batch_rows = str(max(1, CACHE_BATCH_BYTES // row_bytes))
    batch_conf = {"spark.sql.inMemoryColumnarStorage.batchSize": batch_rows}
    try:
        with temporary_defaults(df.sparkSession, batch_conf):
            df.persist(StorageLevel.DISK_ONLY).count()
        yield df
    finally:
        df.unpersist()


def map_concurrently[T, R](
    spark: SparkSession, fn: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Map `fn` over items in a thread pool, so one fit can use the cores another leaves idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn), item) for item in items
        ]
        return [future.result() for future in futures]
