"""Quality filters that check whether a document looks like prose in one of the corpus languages.

A document's character-class and common-word histograms are compared with those of a language by
Jensen-Shannon distance. The first detects markup, all-caps text and numeric tables; the second
detects menus and keyword lists, which lack function words.

Only built-in Spark functions are used, and evaluating a document requires no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tablelearn.functions.columns import array_literal, bind_once
from tablelearn.llm.frames import expand_struct
from tablelearn.llm.text import (
    WHITE_SPACE,
    split_paragraphs,
    text_or_empty,
    split_words,
)
from tablelearn.session import cached

# A character histogram has one bin per class, plus a final bin for all other characters.
CHAR_CLASSES = {
    "white space": WHITE_SPACE,
    "plain letters": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r".,;:!?'\"()\p{Pd}\p{Pi}\p{Pf}",
}

SYMBOLS = "#*$%&|<>"

# Lowercase Latin-1 letters, listed explicitly so that the regex engine compiles them to a bit set.
LATIN_LETTERS = "".join(filter(str.islower, map(chr, range(256))))

REFERENCE_TYPE = (
    "struct<lang: string, char_shares: array<double>, "
    "common_words: array<string>, word_shares: array<double>>"
)
COMPARISON_TYPE = "struct<excess: double, lang: string, chars: double, words: double>"


class LanguageReference(NamedTuple):
    """Reference histograms for a language. The last `word_shares` entry covers all other words."""

    lang: str
    char_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


class QualityThresholds(NamedTuple):
    """Thresholds that a document must meet to be kept. Distances range from 0 to 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.3
    max_word_distance: float = 0.25
    # Shorter documents skip the corresponding distance check, as their histograms are too noisy.
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _count_chars(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _char_counts(text: Column) -> Column:
    """Return a struct with the counts of the character `classes` and the number of `symbols`."""

    def append_other_count(counts: Column) -> Column:
        return array_append(counts, length(text) - _array_sum(counts).cast("int"))

    def count_classes(remainder: Column, n_spaces: Column) -> Column:
        counts = [
            _count_chars(remainder, char_class) for char_class in CHAR_CLASSES.values()
        ]
        counts[0] += n_spaces
        counts[1] += length(text) - length(remainder) - n_spaces
        classes = bind_once(array(*counts), append_other_count)
        symbols = _count_chars(remainder, SYMBOLS)
        return struct(classes.alias("classes"), symbols.alias("symbols"))

    # One cheap pass strips most of the text, leaving little for the Unicode class regexes to scan.
    remainder = regexp_replace(text, f"[ {LATIN_LETTERS}]+", "").alias("rest")
    n_spaces = (octet_length(text) - octet_length(replace(text, lit(" ")))).alias(
        "blanks"
    )
    return bind_once(
        struct(remainder, n_spaces),
        lambda scan: count_classes(scan["rest"], scan["blanks"]),
    )


def fit_language_references(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    n_common: int = 20,
    max_common_length: int = 5,
    min_words: int = 1000,
    max_languages: int = 256,
) -> list[LanguageReference]:
    """Compute each language's histograms over all its documents, largest language first.

    A language's common words are the `n_common` most frequent ones (case-sensitive) among those
    short enough to be function words; ties are broken lexicographically. Null languages, languages
    with fewer than `min_words` words and those outside the `max_languages` largest get no
    reference, so empty input gives an empty list.
    """
    texts_df = docs.select(
        col(lang_col).alias("lang"), text_or_empty(text_col).alias("text")
    )
    texts_df = texts_df.where(col("lang").isNotNull())
    short_word = when(length("word") <= max_common_length, col("word")).alias("word")
    words_df = texts_df.select("lang", explode(split_words("text")).alias("word"))
    with cached(words_df.groupBy("lang", short_word).count()) as counts_df:
        sizes_df = (
            counts_df.groupBy("lang")
            .agg(F.sum("count").alias("n"))
            .where(col("n") >= min_words)
        )
        n_words = dict(sizes_df.orderBy(desc("n"), "lang").take(max_languages))
        is_selected = col("lang").isin(list(n_words))
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("count"), "word")
        )
        ranked_df = (
            counts_df.where(is_selected)
            .dropna()
            .select(rank.alias("rank"), "lang", "word", "count")
        )
        common_words = defaultdict(dict)
        for _, lang, word, count in sorted(
            ranked_df.where(col("rank") <= n_common).collect()
        ):
            common_words[lang][word] = count

    char_counts_df = expand_struct(
        texts_df.where(is_selected), _char_counts(col("text"))
    )
    class_totals = array(
        *(F.sum(col("classes")[i]) for i in range(len(CHAR_CLASSES) + 1))
    )
    char_counts = dict(char_counts_df.groupBy("lang").agg(class_totals).collect())

    def build_reference(lang: str) -> LanguageReference:
        class_counts = char_counts[lang]
        word_counts = common_words[lang].values()
        word_shares = [
            n / n_words[lang] for n in (*word_counts, n_words[lang] - sum(word_counts))
        ]
        char_shares = [n / sum(class_counts) for n in class_counts]
        return LanguageReference(
            lang, char_shares, list(common_words[lang]), word_shares
        )

    return [build_reference(lang) for lang in n_words]


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _window_hashes(words: Column) -> Column:
    """Hash each word 5-gram, building on the 2-gram and 4-gram hashes."""

    def extend(
        prefix_hashes: Column, suffix_hashes: Column, prefix_length: int
    ) -> Column:
        shifted = F.slice(suffix_hashes, prefix_length + 1, size(words))
        return zip_with(
            prefix_hashes,
            shifted,
            lambda a, b: a.bitwiseXOR(shiftleft(b, prefix_length)),
        )

    def hash_five_grams(unigrams: Column) -> Column:
        four_grams = bind_once(
            extend(unigrams, unigrams, 1), lambda bigrams: extend(bigrams, bigrams, 2)
        )
        return F.slice(extend(four_grams, unigrams, 4), 1, size(words) - 4)

    return bind_once(transform(words, lambda word: xxhash64(word)), hash_five_grams)


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the values whose key occurs more than once. Sorting must make equal keys adjacent."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return bind_once(sort_array(values), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once.

    Hashes rule out nearly all 5-grams, and the remaining candidates are compared as text.
    """

    def pack_position(ngram_hash: Column, start: Column) -> Column:
        return ngram_hash.bitwiseAND(-(2**32)).bitwiseOR(start)

    def to_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        ngram = concat_ws(" ", *(words[start + i] for i in range(5)))
        return struct(ngram.alias("text"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(5))
        )
        return _array_sum(increments)

    def count_repeats(hashes: Column) -> Column:
        candidates = _filter_duplicate_keys(
            transform(hashes, pack_position), lambda packed: shiftright(packed, 32)
        )
        repeated = _filter_duplicate_keys(
            transform(candidates, to_ngram), lambda ngram: ngram["text"]
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, bind_once(sort_array(repeated["start"]), count_covered)
        ).otherwise(0)

    return when(
        size(words) > 5, bind_once(_window_hashes(words), count_repeats)
    ).otherwise(0)


def _compare_to_reference(
    class_counts: Column,
    common_words: Column,
    n_words: Column,
    check_words: Column,
    reference: Column,
    thresholds: QualityThresholds,
) -> Column:
    """Return a document's distances from one reference and their excess over the thresholds.

    The common-word distance counts towards the excess only if `check_words` is true.
    """
    n_chars = _array_sum(class_counts)

    def to_word_shares(counts: Column) -> Column:
        return transform(
            array_append(counts, n_words - _array_sum(counts)), lambda n: n / n_words
        )

    def count_occurrences(word: Column) -> Column:
        return (size(common_words) - size(array_remove(common_words, word))).cast(
            "double"
        )

    def compute_excess(distance: Column, threshold: float, shares: Column) -> Column:
        # The squared distance expected from sampling noise alone for this many words.
        sampling_noise = (size(shares) - 1) / (8 * math.log(2) * n_words)
        return distance * distance - sampling_noise - threshold**2

    def build_comparison(distances: Column) -> Column:
        char_excess = compute_excess(
            distances[0], thresholds.max_char_distance, reference["char_shares"]
        )
        word_excess = compute_excess(
            distances[1], thresholds.max_word_distance, reference["word_shares"]
        )
        max_excess = greatest(
            when(n_chars >= thresholds.min_chars_to_compare, char_excess),
            when(
                check_words & (n_words >= thresholds.min_words_to_compare), word_excess
            ),
            lit(0.0),
        )
        return struct(max_excess, reference["lang"], distances[0], distances[1]).cast(
            COMPARISON_TYPE
        )

    doc_char_shares = transform(class_counts, lambda n: n / n_chars)
    doc_word_shares = bind_once(
        transform(reference["common_words"], count_occurrences), to_word_shares
    )
    char_distance = jensen_shannon_distance(doc_char_shares, reference["char_shares"])
    word_distance = jensen_shannon_distance(doc_word_shares, reference["word_shares"])
    return bind_once(array(char_distance, word_distance), build_comparison)


def _best_reference_match(
    words: Column,
    class_counts: Column,
    lang: Column,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
) -> Column:
    """Return the comparison with the first reference within the thresholds, or else the nearest.

    The document's own language is tried first.
    """
    all_refs = array_literal(
        [reference._asdict() for reference in references], REFERENCE_TYPE
    )
    same_lang_refs = F.filter(
        all_refs, lambda reference: reference["lang"].eqNullSafe(lang)
    )
    other_refs = F.filter(
        all_refs, lambda reference: ~reference["lang"].eqNullSafe(lang)
    )
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    n_words = size(words)
    check_words = lang.isNull() | array_contains(all_refs["lang"], lang)

    def find_best(common_words: Column) -> Column:
        def update_best(best: Column, reference: Column) -> Column:
            comparison = _compare_to_reference(
                class_counts, common_words, n_words, check_words, reference, thresholds
            )
            return when(best["excess"] == 0, best).otherwise(least(best, comparison))

        return aggregate(
            concat(same_lang_refs, other_refs),
            lit(None).cast(COMPARISON_TYPE),
            update_best,
        )

    common_words = F.filter(words, lambda word: word.isin(vocabulary))
    return when(size(words) > 0, bind_once(common_words, find_best))


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add quality metrics for each full text, and a `kept` flag.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_symbols`: the number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by 5-grams that occur more than once.
    - `base_failed`: the document has too few words, or too many repeated words.
    - `kept`: it passes the base rules, and both distances from some reference are within the
      thresholds. The thresholds are widened by the sampling noise expected for its length.
    - `reference_lang`, `char_distance`, `word_distance`: the matching reference, or else the
      nearest, and the distances from it.

    A null or blank text has no words and null distances, and fails. A null or mislabelled language
    only changes the order in which references are tried. A language too rare to have a reference
    has no known common words, so its documents are compared by character distance alone. Without
    any references, only the base rules apply.

    Rows are evaluated independently, so duplicates are preserved and empty input gives empty
    output. Other columns are preserved unless an added column has the same name.
    """
    text = text_or_empty(text_col)

    def count_duplicates(lines: Column) -> Column:
        return size(lines) - size(array_distinct(lines))

    def compute_metrics(words: Column, char_counts: Column) -> Column:
        best = _best_reference_match(
            words, char_counts["classes"], col(lang_col), references, thresholds
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            (length(text) - char_counts["classes"][0]).cast("long").alias("word_chars"),
            char_counts["symbols"].cast("long").alias("n_symbols"),
            bind_once(split_paragraphs(text), count_duplicates)
            .cast("long")
            .alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            best.alias("best"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        best = metrics["best"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
        )
        base_failed = (n_words < thresholds.min_words) | is_repetitive
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return struct(
            *(metrics[name].alias(name) for name in count_fields),
            base_failed.alias("base_failed"),
            (~base_failed & coalesce(best["excess"] == 0, lit(True))).alias("kept"),
            best["lang"].alias("reference_lang"),
            best["chars"].alias("char_distance"),
            best["words"].alias("word_distance"),
        )

    features = struct(
        split_words(text).alias("words"), _char_counts(text).alias("chars")
    )
    metrics = bind_once(
        features, lambda fields: compute_metrics(fields["words"], fields["chars"])
    )
    return expand_struct(docs, bind_once(metrics, apply_thresholds))
