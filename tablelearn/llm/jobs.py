"""End-to-end corpus jobs. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that train a model exclude a fixed fold of the documents from training and flag it as
`held_out`, so their output can also be used to evaluate the model on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from tablelearn.functions.columns import array_literal
from tablelearn.functions.scores import argmax
from tablelearn.llm.language import fit_language_tagger
from tablelearn.llm.markov import fit_markov_model
from tablelearn.llm.mixing import MixTargets, fit_domain_classifier, fit_mix
from tablelearn.llm.packing import pack_pieces, estimate_num_shards
from tablelearn.llm.quality import fit_language_references, evaluate_quality
from tablelearn.llm.simhash import near_duplicate_groups
from tablelearn.llm.tables import read_corpus_table, read_documents
from tablelearn.llm.tokens import MAX_SEQUENCE_TOKENS, tokenize_documents
from tablelearn.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from tablelearn.llm.warc import read_warc, write_warc
from tablelearn.storage import resolve_output_folder

HELD_OUT_FOLD = 2


def _is_held_out(folds: int) -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag whether each document is prose in a corpus language."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_language_references(docs)).drop("text", "lang")


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and of the word spans within it.

    The tagger is trained on three of four folds.
    """
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    tagged = fit_language_tagger(docs.where(~held_out)).identify(docs)
    return tagged.select("doc_id", held_out, "lang_pred", "score", "spans")


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
) -> DataFrame:
    """Build a plan that packs all documents into as few training sequences as possible.

    Each piece is listed with its position and a CRC-32 of its token IDs, which a data loader can
    use to verify that it tokenizes the piece identically.
    """
    docs = read_documents(spark, data_dir)
    pieces = tokenize_documents(docs, tokenizer_file, max_tokens)
    piece_metadata = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(piece_metadata, estimate_num_shards(docs), max_tokens)


def warc_archiving(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to compressed WARC archives, then read back and return record metadata."""
    output_dir = resolve_output_folder(spark, output, "warc_archiving")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return read_warc(spark, output_dir).select(*columns, "file", "offset")


def toxicity_scoring(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each document for toxicity and include the labelled examples supporting the score.

    The model is trained on the labels from three of four folds.
    """
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = fit_toxicity(docs, labels).score(docs)
    return scored.select("doc_id", held_out, "score", predicted, "terms", "evidence")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def markov_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov language model and a unigram baseline.

    Both are trained on six of seven folds.
    """
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = fit_markov_model(docs.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    columns = "n_tokens", "n_known", train_tokens, "base_score", "score"
    return model.score(docs).select("doc_id", held_out, *columns)


def domain_mixing(
    spark: SparkSession,
    data_dir: str,
    domain_col: str = "lang",
    flattening: float = MixTargets().flattening,
    max_rate: float = MixTargets().max_rate,
) -> DataFrame:
    """Compute per-document sampling rates that rebalance the domains to flattened target weights.

    The classifier is trained on domain labels from a `documents` column such as `lang` or `source`.
    `posterior` lists the domains in alphabetical order, and `domain` is the most likely one.
    """
    docs = read_documents(spark, data_dir)
    classifier = fit_domain_classifier(docs, domain_col)
    targets = MixTargets(flattening=flattening, max_rate=max_rate)
    mix = fit_mix(classifier.memberships(docs), classifier.domains, targets)
    predicted_domain = array_literal(classifier.domains, "string")[argmax("posterior")]
    return mix.rates.withColumn("domain", predicted_domain)
