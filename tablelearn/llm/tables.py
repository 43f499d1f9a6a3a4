"""Schemas and readers for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from tablelearn.session import parallelism
from tablelearn.sources.tables import input_path
from tablelearn.storage import get_size_bytes

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark's minimum file split size. A table with fewer bytes than this per core leaves cores idle.
MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small for one split per core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_cores = parallelism(spark)
    if (
        get_size_bytes(spark, input_path(data_dir, "documents"))
        >= n_cores * MIN_SPLIT_BYTES
    ):
        return docs
    return docs.repartition(n_cores, "doc_id")
