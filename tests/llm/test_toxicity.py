import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.llm.block_max import BlockMaxIndex, SparseVectors
from tablelearn.llm.toxicity import (
    RESIDUAL_TERM_WEIGHT,
    TOXICITY_THRESHOLD,
    ToxicitySettings,
    fit_toxicity,
)
from tablelearn.sources.tables import create_small_df
from tests.comparing import collect_records
from tests.llm.samples import (
    make_clean_rows,
    create_documents_df,
    generate_toxic_text,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_ROWS = [
    (900 + i, generate_toxic_text(900 + i, lang), lang)
    for i, _, lang in make_clean_rows(7)
]
# Many near-duplicates of one toxic text. Its benign words must not be learned as toxic terms.
NEAR_DUPLICATE_ROWS = [
    (2000 + i, f"{generate_toxic_text(1000)} copy{i}", "aa") for i in range(60)
]
CORPUS = make_clean_rows() + TOXIC_ROWS + NEAR_DUPLICATE_ROWS + make_edge_case_rows()


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        np.count_nonzero(matrix, axis=1), terms, matrix[rows, terms]
    ).normalized()


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 80), st.integers(1, 9), st.integers(1, 6), st.integers(0, 1000))
def test_index_search_matches_brute_force(n_entries, block_size, k, seed):
    rng = np.random.default_rng(seed)
    entries, queries = (rng.poisson(0.3, (n, 8)).astype(float) for n in (n_entries, 30))
    neighbours = BlockMaxIndex(to_sparse_vectors(entries), 8, block_size).search(
        to_sparse_vectors(queries), k
    )
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(entries, axis=1)
    )
    cosines = np.pad(
        queries @ entries.T / np.maximum(norm_products, 1), ((0, 0), (0, k))
    )
    assert np.allclose(neighbours.cosines, -np.sort(-cosines, axis=1)[:, :k])
    assert np.allclose(
        neighbours.cosines, np.take_along_axis(cosines, neighbours.entries, axis=1)
    )


def test_search_prunes_blocks_that_cannot_contain_a_neighbour(monkeypatch):
    entries = np.hstack([np.repeat(np.eye(10), 8, axis=0), np.full((80, 1), 0.1)])
    index = BlockMaxIndex(to_sparse_vectors(entries), 11, block_size=8)
    calls = []
    score_block = index._cosines
    monkeypatch.setattr(
        index, "_cosines", lambda *args: calls.append(args) or score_block(*args)
    )
    assert (
        index.search(to_sparse_vectors(entries[:1] + np.eye(11)[10]), 3).entries.max()
        < 8
    )
    assert len(calls) == 1


@pytest.fixture(scope="module")
def model(spark):
    labels = [(row[0], int(row in TOXIC_ROWS + NEAR_DUPLICATE_ROWS)) for row in CORPUS]
    labels += [(1000, 0), (5000, 1), (100, None), (101, 7)]
    return fit_toxicity(
        with_clashing_columns(create_documents_df(spark, CORPUS)),
        with_clashing_columns(create_small_df(spark, labels, LABELS_SCHEMA)),
    )


def test_learns_only_toxic_terms(model):
    assert sorted(model.terms.tolist()) == ["grob*", "plon*", "snar*"]


def test_ignores_significant_term_with_small_effect_size(spark):
    # 45% of the texts containing "hello" are toxic, compared with 25% of the rest.
    labels = [(i, int(i // 2 % 20 < (9 if i % 2 else 5))) for i in range(2400)]
    rows = [
        (i, generate_text(i, 20) + " hello" * (i % 2) + " grobnik" * toxic, "aa")
        for i, toxic in labels
    ]
    fitted_model = fit_toxicity(
        create_documents_df(spark, rows), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    assert fitted_model.terms.tolist() == ["grob*"]


def test_detects_toxic_terms_in_underrepresented_languages(spark):
    # The toxic terms are synthetic. Each language maps to (term, text count, toxic text count).
    languages = {
        "aa": ("grobnik", 260, 40),
        "bb": ("quatzling", 40, 3),
        "cc": ("фыркуль", 30, 2),
    }
    train_rows, labels, test_rows = [], [], []
    for lang, (toxic_term, n_texts, n_toxic) in languages.items():
        for position in range(n_texts):
            i, toxic = len(train_rows), int(position < n_toxic)
            train_rows.append(
                (i, generate_text(i, 40, lang) + f" {toxic_term}" * toxic, lang)
            )
            labels.append((i, toxic))
        for i in range(1000, 1020):
            test_rows.append(
                (i, generate_text(i, 40, lang) + f" {toxic_term}" * (i % 2), lang)
            )
    fitted_model = fit_toxicity(
        create_documents_df(spark, train_rows),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )
    true_labels = dict(labels) | {i: i % 2 for i, _, _ in test_rows}
    scored = fitted_model.score(
        create_documents_df(spark, train_rows + test_rows)
    ).collect()
    flagged_counts = Counter(
        (row.lang, true_labels[row.doc_id])
        for row in scored
        if row.score >= TOXICITY_THRESHOLD
    )
    assert flagged_counts == {("aa", 1): 50, ("bb", 1): 13, ("cc", 1): 12}


def test_sampling_keeps_entire_minority_class_and_scores_reflect_base_rate(spark):
    # Of the 980 texts without the synthetic toxic term, 20 are labelled toxic.
    labels = [(i, int(i < 40)) for i in range(1000)]
    docs = create_documents_df(
        spark, [(i, f"{i} text" + " grobnik" * (i < 20), "aa") for i, _ in labels]
    )
    capped_settings = ToxicitySettings(max_examples=100)
    fitted_model = fit_toxicity(
        docs, create_small_df(spark, labels, LABELS_SCHEMA), settings=capped_settings
    )
    assert np.bincount(fitted_model.labels).tolist() == [60, 40]
    neutral_row = fitted_model.score(
        create_documents_df(spark, [(1, "text", "aa")])
    ).first()
    assert neutral_row.score == pytest.approx(20 / 980, abs=0.003)


def test_merges_only_near_duplicates_of_a_single_example(spark):
    # With such a small vocabulary, texts share most of their bigrams without being duplicates.
    rng = np.random.default_rng(0)
    vocabulary = [f"word{i}" for i in range(12)]
    texts = [" ".join(rng.choice(vocabulary, 200)) for _ in range(100)]
    texts.append(" ".join(texts[:3]))
    duplicates = [texts[0], texts[1].upper(), f"{texts[2]} more"]
    rows = [(i, text, "aa") for i, text in enumerate(texts + duplicates)]
    labels_df = create_small_df(spark, [(row[0], 0) for row in rows], LABELS_SCHEMA)
    assert fit_toxicity(
        create_documents_df(spark, rows), labels_df
    ).example_ids.tolist() == list(range(101))


def test_detects_unseen_toxic_content_even_at_end_of_long_text(spark, model):
    long_text = generate_text(2, 30_000) + " Grobniks! Snarfle"
    toxic_rows = [(1, generate_toxic_text(1, "bb"), "toxic"), (2, long_text, "toxic")]
    scored = collect_records(
        model.score(
            with_clashing_columns(
                create_documents_df(spark, toxic_rows + make_edge_case_rows())
            )
        )
    )
    assert len(scored) == len(toxic_rows + make_edge_case_rows())
    for row in scored:
        assert (
            0.8 < row["score"] <= 1
            if row["lang"] == "toxic"
            else 0 <= row["score"] < 0.05
        )


def test_evidence_lists_top_neighbours_by_tf_idf_cosine(spark, model):
    def count_terms(text: str | None) -> Counter:
        stems = (word[:4] + "*" for word in re.findall(r"\w+", (text or "").lower()))
        return Counter(filter(set(model.terms.tolist()).__contains__, stems))

    doc_freqs = Counter(term for _, text, _ in CORPUS for term in count_terms(text))

    def compute_tf_idf(text: str) -> np.ndarray:
        tf = count_terms(text)
        idf = {
            term: 1 + math.log((1 + len(CORPUS)) / (1 + n))
            for term, n in doc_freqs.items()
        }
        weights = [
            RESIDUAL_TERM_WEIGHT,
            *(tf[t] and (1 + math.log(tf[t])) * idf[t] for t in doc_freqs),
        ]
        return np.array(weights) / np.linalg.norm(weights)

    text = "grobnik grobnik grobnik, snarfle"
    cosines = {
        doc_id: compute_tf_idf(example) @ compute_tf_idf(text)
        for doc_id, example, _ in TOXIC_ROWS
    }
    (row,) = collect_records(model.score(create_documents_df(spark, [(1, text, None)])))
    actual = [neighbour["cosine"] for neighbour in row["evidence"]]
    assert actual == pytest.approx(sorted(cosines.values(), reverse=True)[:10])
    assert actual == pytest.approx(
        [cosines[neighbour["doc_id"]] for neighbour in row["evidence"]]
    )


def test_scores_are_zero_without_training_examples(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = fit_toxicity(empty_df, create_small_df(spark, [], LABELS_SCHEMA))
    assert untrained_model.score(empty_df).collect() == []
    assert (
        untrained_model.score(create_documents_df(spark, TOXIC_ROWS[:1])).first().score
        == 0
    )
