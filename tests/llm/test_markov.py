import math
from collections import Counter

import numpy as np
import pytest

from tablelearn.llm.markov import HiddenMarkov, MarkovSettings, fit_markov_model
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    make_clean_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

TRAINING_ROWS = make_clean_rows() + make_edge_case_rows()[:9]
# Small limits cover every token type: dedicated symbol, in-memory lexicon, join lookup and unseen.
SETTINGS = MarkovSettings(states=4, max_symbols=12, held_tokens=300, segment_tokens=50)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


def reference_metrics(
    text: str | None, counts: Counter, total: int
) -> tuple[int, int, float]:
    frequencies = np.array([counts[token] for token in tokens(text)])
    return (
        len(frequencies),
        np.count_nonzero(frequencies),
        np.log10((frequencies + 1) / (total + len(counts) + 1)).sum(),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_markov_model(
        with_clashing_columns(create_documents_df(spark, TRAINING_ROWS)),
        settings=SETTINGS,
    )


def test_edge_case_scores_match_reference_forward_algorithm(spark, model):
    counts = Counter(token for _, text, _ in TRAINING_ROWS for token in tokens(text))
    top_tokens = sorted(counts, key=lambda token: (-counts[token], token))[:12]
    counts_by_last_byte = Counter()
    for token in counts.keys() - top_tokens:
        counts_by_last_byte[token[-1]] += counts[token] + 1
    start, transition, emission = (np.log(probs) for probs in model.chain)

    def emission_log_probs(token: bytes) -> np.ndarray:
        if token in top_tokens:
            return emission[256 + top_tokens.index(token)]
        return emission[token[-1]] + math.log(
            (counts[token] + 1) / (counts_by_last_byte[token[-1]] + 1)
        )

    def reference_score(text: str | None) -> float:
        prior = start
        for token in tokens(text):
            joint = prior + emission_log_probs(token)
            prior = np.logaddexp.reduce(joint[:, None] + transition)
        return np.logaddexp.reduce(joint) / math.log(10)

    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert 12 < len(model.lexicon.tokens) <= 300 < len(counts)
    expected = [
        (
            doc_id,
            *reference_metrics(text, counts, counts.total()),
            reference_score(text),
        )
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_rows_equal(
        model.score(
            with_clashing_columns(create_documents_df(spark, make_edge_case_rows()))
        ),
        expected,
    )


def test_hmm_beats_unigram_baseline_on_unseen_text(spark, model):
    unseen_rows = [
        (i, generate_text(i, 300, lang), lang)
        for i, lang in enumerate(["aa", "bb", "cc"])
    ]
    scored_rows = model.score(create_documents_df(spark, unseen_rows)).collect()
    assert all(row.score > row.base_score for row in scored_rows)


def test_training_is_independent_of_partitioning(spark, model):
    single_partition_model = fit_markov_model(
        create_documents_df(spark, TRAINING_ROWS).coalesce(1), settings=SETTINGS
    )
    assert all(
        np.allclose(*pair, atol=1e-5)
        for pair in zip(single_partition_model.chain, model.chain)
    )


def test_em_iterations_count_every_token_and_increase_likelihood():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 40, 300, 7])
    symbols = np.arange(lengths.sum()) // 9 % 2 * 3 + rng.integers(
        3, size=lengths.sum()
    )
    hmm = HiddenMarkov.initial(np.ones(6), states=2, seed=0)
    likelihoods = []
    for _ in range(8):
        likelihood, counts = hmm.expected_counts(symbols, lengths, segment_tokens=128)
        assert np.allclose(counts[3:].sum(axis=1), np.bincount(symbols))
        assert counts[0].sum() == pytest.approx(len(lengths), rel=1e-5)
        hmm = HiddenMarkov.from_counts(counts)
        likelihoods = [*likelihoods, likelihood]
    assert (np.diff(likelihoods) > -1e-3).all() and likelihoods[-1] > likelihoods[
        0
    ] + 10


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(spark):
    empty_df = create_documents_df(spark, [])
    empty_model = fit_markov_model(empty_df, settings=MarkovSettings(iterations=1))
    assert empty_model.score(empty_df).collect() == []
    row = empty_model.score(
        create_documents_df(spark, [(1, "two words", None)])
    ).first()
    assert row[:4] == (1, 3, 0, 0) and -math.inf < row.score < 0
