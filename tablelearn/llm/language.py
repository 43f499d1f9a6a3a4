"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, byte n-grams and lexicon entry, learned transitions
model dependencies between adjacent words, and forward-backward computes each word's marginal
probability per language (Lafferty et al., 2001). Training needs only document-level labels: it
splices passages from different documents into synthetic code-switched sequences.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_set,
    desc,
    get,
    posexplode,
    sort_array,
)

from tablelearn.functions.columns import array_literal
from tablelearn.functions.draws import uniform
from tablelearn.llm.batches import (
    Words,
    to_list_array,
    to_struct_array,
    map_texts,
    offsets,
    ragged_row_indices,
    lookup_indices,
    concat_ranges,
    to_bytes,
    count_words,
)
from tablelearn.llm.chains import PackedSequences, Posterior
from tablelearn.llm.frames import expand_struct
from tablelearn.storage import materialize
from tablelearn.training.sums import sum_over_partitions

UNDETERMINED_LANG = "und"
PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…"

NGRAM_BYTE_LENGTHS = (2, 3, 4)
AFFIX_BYTE_LENGTHS = (1, 2, 3, 4, 5)
FEATURE_HASH_BITS = 16
# The odd number nearest to 2^64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Divided by the number of languages, this gives the approximate text bytes per inference batch.
MAX_LABELLED_BYTES = 12 << 20

RESULT_TYPE = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<lang: string, first_word: long, n_words: long>>>"
)


class TrainingSettings(NamedTuple):
    """Training sample limits and CRF hyperparameters.

    Training uses iterative parameter mixing (McDonald et al., 2010): in each of `merges` rounds,
    each of the `shards` runs `steps` AdaGrad updates on its partition of the sample, and the
    resulting weights are averaged.
    """

    max_languages: int = 128
    docs_per_language: int = 1000
    lexicon_size: int = 4096
    shards: int = 8
    merges: int = 2
    steps: int = 40
    rate: float = 0.2
    sequences_per_step: int = 64
    sequence_words: int = 64
    mean_passage_words: int = 16
    seed: int = 0


def _split_normalized_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    return words._replace(
        vocabulary=pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
    )


class WordFeatures(NamedTuple):
    """Indices of the active byte-level and word-level features for an array of words."""

    sizes: np.ndarray
    per_byte: list[np.ndarray]
    per_word: list[np.ndarray]

    @classmethod
    def of(cls, words: pa.Array, lexicon: pa.Array) -> "WordFeatures":
        """Extract hashed n-gram and affix features and a one-hot lexicon feature.

        Out-of-vocabulary words share one dedicated lexicon index.
        """
        word_offsets, data = to_bytes(pc.binary_join_element_wise(words, " ", ""))
        sizes = np.diff(word_offsets)
        byte_windows = np.ndarray(
            len(data), "<u8", np.pad(data, (0, 8)), strides=1
        ).copy()
        masks = np.array([256**length - 1 for length in range(8)], np.uint64)

        def hash_features(
            namespace: int, starts: np.ndarray | slice, lengths: np.ndarray
        ) -> np.ndarray:
            keys = (byte_windows[starts] & masks[lengths]) << 2 | namespace
            return (keys * HASH_MULTIPLIER >> 64 - FEATURE_HASH_BITS).view(np.int64)

        remaining_bytes = np.repeat(word_offsets[1:], sizes) - np.arange(len(data))
        ngrams = [
            hash_features(0, slice(None), np.minimum(n, remaining_bytes))
            for n in NGRAM_BYTE_LENGTHS
        ]
        lengths = [np.minimum(n, sizes - 1) for n in AFFIX_BYTE_LENGTHS]
        prefixes = [hash_features(1, word_offsets[:-1], length) for length in lengths]
        suffixes = [
            hash_features(2, word_offsets[1:] - 1 - length, length)
            for length in lengths
        ]
        lexicon_indices = 2**FEATURE_HASH_BITS + 1 + lookup_indices(words, lexicon)
        return cls(sizes, ngrams, [*prefixes, *suffixes, lexicon_indices])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the active feature weights into an emission score per word and language."""
        byte_scores = sum(weights.take(indices, axis=1) for indices in self.per_byte)
        word_scores = sum(weights.take(indices, axis=1) for indices in self.per_word)
        return (
            word_scores + np.add.reduceat(byte_scores, offsets(self.sizes)[:-1], axis=1)
        ).T

    def gradient(self, score_grad: np.ndarray, n_features: int) -> np.ndarray:
        """Backpropagate the gradient of the scores to the feature weights."""
        feature_indices = np.concatenate([*self.per_byte, *self.per_word])
        byte_to_word = ragged_row_indices(self.sizes)
        word_range = np.arange(len(self.sizes))
        word_indices = np.concatenate(
            [byte_to_word] * len(self.per_byte) + [word_range] * len(self.per_word)
        )
        return np.stack(
            [
                np.bincount(feature_indices, column[word_indices], n_features)
                for column in score_grad.T
            ]
        )


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF. `parameters` has a row per language: transitions, then feature weights."""

    languages: list[str]
    lexicon: pa.Array
    parameters: np.ndarray

    def _posterior(
        self, scores: np.ndarray, codes: np.ndarray, lengths: np.ndarray
    ) -> Posterior:
        """Run forward-backward over a ragged array of words, given their vocabulary's `scores`."""
        sequences = PackedSequences(lengths)
        n_languages = len(self.languages)
        potentials = np.ascontiguousarray(
            np.exp(scores - scores.max(axis=1, keepdims=True))
        )
        transition = np.exp(self.parameters[:, :n_languages])
        emission = potentials.take(codes[sequences.source], axis=0)
        posterior = sequences.posterior(
            np.ones(n_languages, emission.dtype), transition, emission
        )
        unpacked_states = np.empty_like(posterior.states)
        unpacked_states[sequences.source] = posterior.states
        return posterior._replace(states=unpacked_states)

    @property
    def _weights(self) -> np.ndarray:
        return np.ascontiguousarray(self.parameters[:, len(self.languages) :])

    def gradient(self, words: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood of `labels` (a row per sequence)."""
        features = WordFeatures.of(words, self.lexicon)
        weights = self._weights
        word_indices = np.arange(labels.size)
        lengths = np.full(len(labels), labels.shape[1])
        score_grad, transition_grad, _ = self._posterior(
            features.scores(weights), word_indices, lengths
        )
        score_grad[word_indices, labels.ravel()] -= 1
        np.subtract.at(transition_grad, (labels[:, :-1], labels[:, 1:]), 1)
        return np.hstack(
            [transition_grad, features.gradient(score_grad, weights.shape[1])]
        )

    def _label(self, texts: pa.Array) -> pa.Array:
        lengths, codes, vocabulary = _split_normalized_words(texts)
        has_letter = np.array(pc.match_substring_regex(vocabulary, r"\pL"))
        scores = WordFeatures.of(vocabulary, self.lexicon).scores(self._weights)
        marginals = self._posterior(scores * has_letter[:, None], codes, lengths).states
        lang_names = pa.array([*self.languages, UNDETERMINED_LANG])
        doc_indices = ragged_row_indices(lengths)

        word_mask = has_letter[codes]
        expected_counts = np.stack(
            [
                np.bincount(doc_indices, column * word_mask, len(texts))
                for column in marginals.T
            ]
        )
        total = expected_counts.sum(axis=0)
        doc_labels = np.where(
            total > 0, expected_counts.argmax(axis=0), len(self.languages)
        )

        word_labels = marginals.argmax(axis=1)
        positions = concat_ranges(0, lengths)
        span_starts = np.flatnonzero(
            (positions == 0) | (word_labels != np.roll(word_labels, 1))
        )
        spans = to_struct_array(
            lang=lang_names.take(word_labels[span_starts]),
            first_word=positions[span_starts],
            n_words=np.diff(span_starts, append=len(word_labels)),
        )
        return to_struct_array(
            lang_pred=lang_names.take(doc_labels),
            score=expected_counts.max(axis=0) / np.where(total > 0, total, 1),
            spans=to_list_array(
                spans, np.bincount(doc_indices[span_starts], minlength=len(texts))
            ),
        )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add language predictions for each full text, without a shuffle.

        - `lang_pred`: the language with the highest expected count among words containing a letter,
          with ties broken alphabetically, and `score`: its expected fraction of those words.
        - `spans`: runs of consecutive words with the same most likely language. Word positions are
          zero-based, and words with no letters take their language from their neighbours.

        A text that is null, empty or has no letters is labelled `und` with score 0. Rows are
        processed independently, so duplicate rows are preserved and empty input produces no rows.
        Existing columns are kept unless an output column of the same name replaces them.
        """
        max_bytes = MAX_LABELLED_BYTES // max(4, len(self.languages))
        return expand_struct(
            docs, map_texts(self._label, text_col, RESULT_TYPE, max_bytes)
        )


def _sample_training_data(
    labelled_docs: DataFrame, settings: TrainingSettings
) -> tuple[list[str], DataFrame]:
    """Return the languages and an evenly sharded, stratified sample of distinct labelled texts.

    Ranking uses only each text's random sampling value, so a language's texts are never shuffled to
    a single task. At most `max_languages` times `docs_per_language` ranks are broadcast.
    """
    lang_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().take(settings.max_languages + 1))
    )
    if len(lang_counts) > settings.max_languages:
        raise ValueError(
            f"there are more than {settings.max_languages} languages: raise max_languages"
        )
    label = array_position(array_literal(list(lang_counts), "string"), col("lang")) - 1
    fractions = [
        1.2 * settings.docs_per_language / count for count in lang_counts.values()
    ]
    random_value = uniform(settings.seed, "language sample", "text").alias("draw")
    candidates = materialize(
        labelled_docs.select("text", label.cast("int").alias("label"), random_value)
        .where(col("draw") < get(array_literal(fractions, "double"), col("label")))
        .distinct()
    )
    values_by_label = candidates.groupBy("label").agg(
        sort_array(collect_set("draw")).alias("draws")
    )
    ranked_values = posexplode(F.slice("draws", 1, settings.docs_per_language)).alias(
        "place", "draw"
    )
    sample = (
        candidates.join(
            broadcast(values_by_label.select("label", ranked_values)), ["label", "draw"]
        )
        .select("text", "label", (col("place") + 1).alias("rank"))
        .repartitionById(settings.shards, col("rank") % settings.shards)
        .sortWithinPartitions("rank", "label")
    )
    return list(lang_counts), materialize(sample)


def _train_shard(
    start: LanguageTagger,
    settings: TrainingSettings,
    merge: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Train on one shard and yield `[1, *parameters]` for averaging, or nothing if it has no words."""
    shard_batches = list(batches)
    if not shard_batches:
        return
    shard = pa.concat_batches(shard_batches)
    words = _split_normalized_words(shard["text"])
    labels = np.repeat(shard["label"].to_numpy(), words.lengths)
    if not len(labels):
        return
    tagger = replace(start, parameters=start.parameters.copy())
    rng = np.random.default_rng([settings.seed, merge, shard["rank"][0].as_py()])
    n_words = settings.sequences_per_step * settings.sequence_words
    squared_grad_sum = np.ones_like(tagger.parameters)
    for _ in range(settings.steps):
        passage_lengths = rng.geometric(1 / settings.mean_passage_words, n_words)
        word_indices = concat_ranges(
            rng.integers(len(labels), size=n_words), passage_lengths
        )[:n_words]
        word_indices %= len(labels)
        batch_labels = labels[word_indices].reshape(settings.sequences_per_step, -1)
        gradient = tagger.gradient(
            words.vocabulary.take(words.codes[word_indices]), batch_labels
        )
        squared_grad_sum += gradient**2
        tagger.parameters[:] -= (
            settings.rate / merge * gradient / np.sqrt(squared_grad_sum)
        )
    yield np.append(1, tagger.parameters)


def fit_language_tagger(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    settings: TrainingSettings = TrainingSettings(),
) -> LanguageTagger:
    """Fit a CRF on a sample of up to `docs_per_language` full texts per language.

    Rows with a null text or language are dropped, and texts are deduplicated. If no rows remain,
    the tagger predicts only `und`. Raises ValueError if the language count exceeds `max_languages`.
    """
    labelled_docs = docs.select(
        col(text_col).alias("text"), col(lang_col).alias("lang")
    ).dropna()
    languages, sample = _sample_training_data(labelled_docs, settings)
    languages = languages or [UNDETERMINED_LANG]
    word_counts = count_words(sample, _split_normalized_words).orderBy(
        desc("n"), "word"
    )
    lexicon = pa.array(
        [row.word for row in word_counts.take(settings.lexicon_size)], pa.string()
    )
    shape = len(languages), len(languages) + 2**FEATURE_HASH_BITS + 1 + len(lexicon)
    tagger = LanguageTagger(languages, lexicon, np.zeros(shape, np.float32))
    for merge in range(1, settings.merges + 1):
        train_fn = partial(_train_shard, tagger, settings, merge)
        total = sum_over_partitions(
            sample, train_fn, 1 + tagger.parameters.size, settings.shards
        )
        mean_parameters = total[1:].reshape(shape) / max(1, total[0])
        tagger = replace(tagger, parameters=mean_parameters.astype(np.float32))
    return tagger
