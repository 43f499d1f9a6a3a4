from collections import Counter

import numpy as np
import pytest

from tablelearn.llm.mixing import (
    ClassifierSettings,
    MixTargets,
    sample_mix,
    fit_domain_classifier,
    fit_mix,
)
from tablelearn.sources.tables import create_small_df
from tests.llm.samples import (
    make_clean_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_clashing_columns,
)

DOMAINS = ["aa", "bb", "cc"]


def fit_mixture(
    spark, posteriors: np.ndarray, token_counts: np.ndarray, targets: MixTargets
):
    """Fit a mix and return it with the sampling rates and copy counts, in input row order."""
    rows = zip(range(len(token_counts)), token_counts, posteriors)
    memberships_df = create_small_df(
        spark, rows, "doc_id long, n_tokens long, posterior array<double>"
    )
    mix = fit_mix(with_clashing_columns(memberships_df), DOMAINS, targets)
    return (
        mix,
        *np.array([(row.rate, row.copies) for row in sorted(mix.rates.collect())]).T,
    )


def test_sampling_rates_meet_targets_for_overlapping_domains(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.5, 0.5, 0.3], 4000)
    token_counts = rng.integers(1, 500, 4000)
    targets = MixTargets({"aa": 3, "bb": 4, "cc": 3}, tokens=600_000)
    mix, rates, copies = fit_mixture(spark, posteriors, token_counts, targets)
    target_tokens = [180_000, 240_000, 180_000]
    assert rates.min() == 0 and rates.max() <= 4
    assert (rates * token_counts) @ posteriors == pytest.approx(target_tokens, rel=1e-3)
    assert (rates * token_counts) @ posteriors == pytest.approx(
        list(mix.expected.values())
    )
    assert (copies * token_counts) @ posteriors == pytest.approx(
        target_tokens, rel=0.05
    )


def test_rate_is_capped_at_max_rate_for_infeasible_target(spark):
    targets = MixTargets({"aa": 1, "bb": 1}, tokens=1000, max_rate=2)
    mix, rates, _ = fit_mixture(spark, np.eye(3), np.array([1000, 10, 50]), targets)
    assert rates == pytest.approx([0.5, 2, 0])
    assert mix.expected == pytest.approx({"aa": 500, "bb": 20, "cc": 0})


def test_rejects_weights_for_unknown_domains(spark):
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(spark, np.eye(3), np.ones(3, int), MixTargets({"zz": 1}))


def test_edge_case_documents_are_classified_and_sampled_by_copy_count(spark):
    rows = make_clean_rows() + make_edge_case_rows()
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    classifier = fit_domain_classifier(docs_df, "lang")
    mix = fit_mix(
        classifier.memberships(docs_df), classifier.domains, MixTargets(flattening=0)
    )
    rates = {row.doc_id: row for row in mix.rates.collect()}
    token_counts = Counter()
    for doc_id, text, _ in rows:
        token_counts[doc_id] += len(split_words(text))
    assert {doc_id: row.n_tokens for doc_id, row in rates.items()} == token_counts
    assert all(
        DOMAINS[np.argmax(rates[i].posterior)] == lang
        for i, _, lang in make_clean_rows()
    )
    assert rates[-3].posterior == pytest.approx(np.exp(classifier.log_priors))
    assert list(mix.expected.values()) == pytest.approx(
        [mix.wanted["aa"]] * 3, rel=0.02
    )

    sampled_df = sample_mix(docs_df, mix)
    assert sampled_df.columns == docs_df.columns
    expected = Counter(row[0] for row in rows for _ in range(rates[row[0]].copies))
    assert Counter(row.doc_id for row in sampled_df.collect()) == expected


def test_domain_too_rare_for_uniform_sampling_gets_posterior_and_target(spark):
    langs = ["aa"] * 1500 + ["bb"] * 498 + ["cc"] * 2
    docs_df = create_documents_df(
        spark, [(i, generate_text(i, 60, lang), lang) for i, lang in enumerate(langs)]
    )
    classifier = fit_domain_classifier(
        docs_df, "lang", settings=ClassifierSettings(max_examples=64)
    )
    assert classifier.domains == DOMAINS
    assert np.exp(classifier.log_priors) == pytest.approx([0.75, 0.249, 0.001])
    mix = fit_mix(classifier.memberships(docs_df), classifier.domains)
    assert [
        DOMAINS[np.argmax(row.posterior)] for row in sorted(mix.rates.collect())
    ] == langs
    assert mix.wanted["cc"] > 120


def test_rejects_input_exceeding_max_domains(spark):
    docs_df = create_documents_df(spark, make_clean_rows(2))
    with pytest.raises(ValueError, match="max_domains"):
        fit_domain_classifier(
            docs_df, "lang", settings=ClassifierSettings(max_domains=2)
        )
    classifier = fit_domain_classifier(
        docs_df, "lang", settings=ClassifierSettings(max_domains=3)
    )
    assert classifier.domains == DOMAINS


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_documents_df(spark, [])
    classifier = fit_domain_classifier(empty_df, "lang")
    mix = fit_mix(classifier.memberships(empty_df), classifier.domains)
    assert mix.expected == {"unknown": 0} and sample_mix(empty_df, mix).collect() == []
