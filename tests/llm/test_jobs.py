"""Test the corpus jobs on the sample tables, using brute-force references or held-out accuracy."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablelearn import cli
from tablelearn.llm import jobs
from tablelearn.sources.tables import input_path, read_table
from tests.comparing import assert_rows_equal, collect_records
from tests.llm import test_markov, test_quality
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_simhash import reference_components, reference_simhash
from tests.llm.test_warc import expected_records, summary


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, name)).to_pylist()


@pytest.fixture(scope="module")
def docs(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in table(data_dir, "documents")}


def collect_by_doc_id(result_df, docs: dict) -> dict[int, dict]:
    rows = collect_records(result_df)
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    return {row["doc_id"]: row for row in rows}


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


def test_quality_rules_keep_good_documents_without_python_udfs(
    spark, data_dir, docs, capsys
):
    result_df = jobs.quality_rules(spark, data_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows = collect_by_doc_id(result_df, docs)
    kept_by_label = {0: [], 1: []}
    assert all(
        row | test_quality.base_measures(docs[i]["text"]) == row
        for i, row in rows.items()
    )
    for label in table(data_dir, "labels"):
        if not rows[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(rows[label["doc_id"]]["kept"])
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.15


def test_language_identification_is_accurate_on_held_out_documents(
    spark, data_dir, docs
):
    rows = collect_by_doc_id(jobs.language_identification(spark, data_dir), docs)
    assert all(row["held_out"] == is_held_out(i, 4) for i, row in rows.items())
    is_correct = [
        row["lang_pred"] == docs[i]["lang"]
        for i, row in rows.items()
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_packed_sequences_are_nearly_full(spark, data_dir, docs):
    rows = collect_records(jobs.sequence_packing(spark, data_dir))
    assert {row["doc_id"] for row in rows} == set(docs)
    assert (
        assert_contiguous_packing(rows, 2048)
        <= 1 + 1.01 * sum(row["length"] for row in rows) / 2048
    )


def test_warc_archiving_runs_from_cli(spark, data_dir, tmp_path):
    output_args = (
        "--output",
        str(tmp_path / "warc"),
        "--result",
        str(tmp_path / "result"),
    )
    argv = ["warc_archiving", "--data", data_dir, *output_args]
    cli.run(spark, cli.build_parser([jobs]).parse_args(argv))
    pages = [tuple(page.values()) for page in table(data_dir, "pages")]
    assert summary(
        collect_records(read_table(spark, output_args[3]))
    ) == expected_records(pages)


def test_toxicity_scoring_separates_toxic_and_clean_held_out_documents(
    spark, data_dir, docs
):
    rows = collect_by_doc_id(jobs.toxicity_scoring(spark, data_dir), docs)
    predictions_by_label = {0: [], 1: []}
    for label in table(data_dir, "labels"):
        if is_held_out(label["doc_id"], 4):
            predictions_by_label[label["toxic"]].append(
                rows[label["doc_id"]]["predicted"]
            )
    assert (
        np.mean(predictions_by_label[1]) > 0.6
        and np.mean(predictions_by_label[0]) < 0.03
    )
    evidence_ids = {
        example["doc_id"] for row in rows.values() for example in row["evidence"]
    }
    assert not any(is_held_out(doc_id, 4) for doc_id in evidence_ids)


def test_simhash_groups_match_brute_force(spark, data_dir, docs):
    simhashes = [(i, reference_simhash(doc["text"])) for i, doc in docs.items()]
    component_by_hash = reference_components(simhashes)
    expected = [
        (i, f"{simhash % 2**64:016x}", component_by_hash[simhash])
        for i, simhash in simhashes
    ]
    assert_rows_equal(jobs.simhash_groups(spark, data_dir), expected)


def test_markov_scores_beat_exact_unigram_baseline_on_held_out_documents(
    spark, data_dir, docs
):
    train_texts = (doc["text"] for i, doc in docs.items() if not is_held_out(i, 7))
    counts = Counter(
        token for text in train_texts for token in test_markov.tokens(text)
    )
    rows = collect_by_doc_id(jobs.markov_scoring(spark, data_dir), docs)
    total = counts.total()
    for i, row in rows.items():
        baseline = test_markov.reference_metrics(docs[i]["text"], counts, total)
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            baseline
        )
        assert (row["held_out"], row["train_tokens"]) == (is_held_out(i, 7), total)
    beats_baseline = [
        row["score"] > row["base_score"] for row in rows.values() if row["held_out"]
    ]
    assert np.mean(beats_baseline) > 0.9


def test_domain_mixing_flattens_language_token_distribution(spark, data_dir, docs):
    rows = collect_by_doc_id(jobs.domain_mixing(spark, data_dir), docs)
    assert np.mean([row["domain"] == docs[i]["lang"] for i, row in rows.items()]) > 0.95
    tokens = np.array(
        [np.multiply(row["n_tokens"], row["posterior"]) for row in rows.values()]
    )
    mixed_tokens = [row["rate"] for row in rows.values()] @ tokens
    target_weights = tokens.sum(axis=0) ** 0.7
    assert mixed_tokens == pytest.approx(
        tokens.sum() * target_weights / target_weights.sum(), rel=1e-3
    )
