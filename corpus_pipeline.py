"""Turn raw documents into packed training sequences: `python corpus_pipeline.py DATA OUTPUT`.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory.
Its result is written to Parquet and read back as the next stage's `docs`, so losing an executor
recomputes at most part of one stage.

All stages ignore columns outside the `documents` schema, process full texts of any length, and
return an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablelearn.llm.mixing import MixTargets, sample_mix, fit_domain_classifier, fit_mix
from tablelearn.llm.packing import pack_pieces, estimate_num_shards
from tablelearn.llm.quality import fit_language_references, evaluate_quality
from tablelearn.llm.simhash import drop_near_duplicates
from tablelearn.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, read_documents
from tablelearn.llm.tokens import tokenize_documents
from tablelearn.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from tablelearn.session import SMALL_BATCH_CONF, session_builder, temporary_defaults
from tablelearn.sources.tables import overwrite_table
from tablelearn.storage import join, materialize, resolve_output_folder


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and blank texts. Keep duplicates."""
    return (
        evaluate_quality(docs, fit_language_references(docs))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null and blank texts score as clean; duplicates are kept.

    The model is trained on the raw tables, so labels of documents filtered out earlier still count.
    """
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        model.score(docs)
        .where(col("score") < TOXICITY_THRESHOLD)
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Null and blank texts form one group, as do exact duplicates. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the larger languages to flatten the token distribution.

    Documents are never upsampled, as that would undo deduplication. Null and blank texts are
    sampled at the mean rate. Rows with the same id, including null, are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    classifier = fit_domain_classifier(docs, "lang")
    mix = fit_mix(
        classifier.memberships(docs), classifier.domains, MixTargets(max_rate=1.0)
    )
    return sample_mix(docs, mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a training sequence.

    A null or empty text yields only the end token. Duplicates and null ids are packed as usual.

    The result is materialized while the small-batch config is active. A default-sized batch would
    hold most of a shard's token ids, of which the JVM and Python each keep several off-heap copies.
    """
    with temporary_defaults(spark, SMALL_BATCH_CONF):
        return materialize(
            pack_pieces(tokenize_documents(docs), estimate_num_shards(docs))
        )


STAGES = [
    ("quality_rules", keep_prose),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("domain_mixing", balance_languages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, write each result under `output`, and return the last."""
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), join(output_dir, name))
    return docs


def main() -> None:
    """Run the pipeline in its own Spark session."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder of the input tables")
    parser.add_argument(
        "output", help="the folder in which each stage stores its result"
    )
    args = parser.parse_args()
    with session_builder("corpus pipeline").getOrCreate() as spark:
        run(spark, args.data, args.output)


if __name__ == "__main__":
    main()
