import random
from collections import Counter

import numpy as np
import pytest

from tablelearn.llm.quality import fit_language_references, evaluate_quality
from tests.comparing import collect_records
from tests.llm.samples import (
    FUNCTION_WORDS,
    make_clean_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_clashing_columns,
)


def base_measures(text: str | None) -> dict:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def jensen_shannon_distance(counts: list[int], reference_probs: list[float]) -> float:
    def entropy(p: np.ndarray) -> float:
        return -(p[p > 0] * np.log2(p[p > 0])).sum()

    p = np.array(counts) / sum(counts)
    q = np.array(reference_probs)
    return (entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2) ** 0.5


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_references(
        with_clashing_columns(
            create_documents_df(spark, make_clean_rows() + make_edge_case_rows())
        )
    )


def test_references_contain_function_words_per_language(references):
    assert {r.lang: set(r.common_words[:3]) for r in references} == {
        lang: set(words) for lang, words in FUNCTION_WORDS.items()
    }
    for reference in references:
        assert (
            sum(reference.char_shares) == pytest.approx(1) == sum(reference.word_shares)
        )


def test_metrics_match_brute_force_on_edge_cases_and_repetitive_texts(
    spark, references
):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "ab\n"], k=n)) for n in range(4, 120)
    ]
    rows = make_edge_case_rows() + [
        (i, text, "aa") for i, text in enumerate(repetitive_texts)
    ]
    results = collect_records(
        evaluate_quality(
            with_clashing_columns(create_documents_df(spark, rows)), references
        )
    )
    assert len(results) == len(rows)
    for row in results:
        assert row | base_measures(row["text"]) == row
        assert row["a.b"] == "extra" and row["kept"] in (False, not row["base_failed"])
        assert (row["char_distance"] is None) == (row["n_words"] == 0)


def test_distances_match_jensen_shannon(spark, references):
    text = "Kato wa wa 12, ga é$"
    reference = references[0]
    (row,) = collect_records(
        evaluate_quality(create_documents_df(spark, [(1, text, "aa")]), [reference])
    )
    common_word_counts = [text.split().count(word) for word in reference.common_words]
    expected_word_distance = jensen_shannon_distance(
        [*common_word_counts, 6 - sum(common_word_counts)], reference.word_shares
    )
    assert row["word_distance"] == pytest.approx(expected_word_distance)
    expected_char_distance = jensen_shannon_distance(
        [5, 10, 1, 2, 1, 1], reference.char_shares
    )
    assert row["char_distance"] == pytest.approx(expected_char_distance)


def test_keeps_prose_regardless_of_declared_language_and_drops_low_quality_text(
    spark, references
):
    words = generate_text(7, 300).split()
    prose_rows = [
        (1, generate_text(5, lang="bb"), "bb"),
        (2, generate_text(6, 900, "cc"), "aa"),
        (3, generate_text(8), None),
    ]
    low_quality_texts = [
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word if len(word) < 4 else word.upper() for word in words),
        " ".join(
            word if len(word) < 4 else f"{i * 7919}###" for i, word in enumerate(words)
        ),
    ]
    too_short_to_classify = " ".join(words[:12]).upper()
    rows = [
        *prose_rows,
        (4, too_short_to_classify, "aa"),
        *((9, text, "aa") for text in low_quality_texts),
    ]
    results = collect_records(
        evaluate_quality(create_documents_df(spark, rows), references)
    )
    assert not any(row["base_failed"] for row in results)
    lang_by_kept_id = {
        row["doc_id"]: row["reference_lang"] for row in results if row["kept"]
    }
    assert lang_by_kept_id == {1: "bb", 2: "cc", 3: "aa", 4: "aa"}


def test_language_without_reference_falls_back_to_char_distance(spark, references):
    other_references = [reference for reference in references if reference.lang != "cc"]
    text = generate_text(6, 900, "cc")
    rows = [(1, text, "cc"), (2, text.upper(), "cc"), (3, text, "aa"), (4, text, None)]
    results = evaluate_quality(
        create_documents_df(spark, rows), other_references
    ).collect()
    assert [row.doc_id for row in results if row.kept] == [1]


def test_empty_input_produces_no_references_and_falls_back_to_base_rules(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        fit_language_references(empty_df)
        == []
        == evaluate_quality(empty_df, []).collect()
    )
    result_df = evaluate_quality(
        create_documents_df(
            spark, [(1, generate_text(1).upper(), "aa"), (2, "short", "aa")]
        ),
        [],
    )
    assert {row.doc_id: row.kept for row in result_df.collect()} == {1: True, 2: False}
