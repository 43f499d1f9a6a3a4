"""Input table schemas, and readers and writers for input and output tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablelearn.session import parallelism
from tablelearn.storage import VersionedFolder, join

# The wide digit table holds a one-hot label in its first ten value columns, then the pixels.
WIDE_LABEL_COLUMNS = tuple(f"c{i}" for i in range(10))
WIDE_PIXEL_COLUMNS = tuple(f"c{i}" for i in range(10, 794))

EMBEDDING_SIZE = 64

SCHEMAS = {
    "digit_images": (
        "image_id long, writer_id long, split string, image array<array<int>>, label int"
    ),
    "digit_feed": (
        "record_id long, writer_id long, sent_at timestamp, arrived_at timestamp, "
        "pixels array<int>, label int"
    ),
    "digit_archives": "archive_id long, path string, arrived_at timestamp, content binary",
    "digit_wide": ", ".join(
        [
            "row_id long",
            *(f"{name} double" for name in WIDE_LABEL_COLUMNS + WIDE_PIXEL_COLUMNS),
        ]
    ),
    "plant_photos": "photo_id long, split string, path string, content binary, label int",
    "line_points": "point_id long, x float, y float",
    "score_log": (
        "entry_id long, run_id long, epoch int, phase string, batch_no long, image_id long, "
        "label int, logits array<float>, logged_at timestamp"
    ),
    "net_weights": (
        "model_name string, layer int, unit int, activation string, bias float, "
        "weights array<float>"
    ),
    "residual_model": "path string, content binary",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Cap the micro-batch size so a stream that stops partway through a backlog loses little work.
BATCH_BYTES_PER_CORE = 256 << 20


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or folder."""
    return join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def file_stream_reader(
    spark: SparkSession, schema: str, **options: str
) -> DataStreamReader:
    """Return a streaming file reader. `options` override the defaults."""
    defaults = {
        "maxBytesPerTrigger": str(parallelism(spark) * BATCH_BYTES_PER_CORE),
        # By default, Spark ignores files more than a week older than the newest file seen.
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**defaults | options)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    landing: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files of an input table, or of its `landing` folder if given."""
    # A streaming source only accepts a single file, as well as a folder, if the path is a glob.
    table_glob = input_path(data_dir, "{" + name + "}")
    return file_stream_reader(spark, SCHEMAS[name], **options).parquet(
        landing or table_glob
    )


def require_declared_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ValueError if a declared column has the wrong type or is missing.

    Spark would otherwise silently read a missing column as nulls.
    """
    actual_types = dict(spark.read.parquet(input_path(data_dir, name)).dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise ValueError(
            f"{name} does not have its declared schema: {'; '.join(mismatches)}"
        )


def overwrite_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite a folder with a Parquet table and return a DataFrame over the written files."""
    with VersionedFolder(df.sparkSession, folder).new_version() as path:
        df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest table version that `overwrite_table` wrote to a folder."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(VersionedFolder(spark, folder).current_path())


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a training history, that needs no Python workers to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
