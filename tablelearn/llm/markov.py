"""Score texts with a hidden Markov model (HMM) and an add-one smoothed unigram baseline.

A text is tokenized into ASCII-lowercased words followed by an end token. Hidden states emit
symbols. Each frequent token has a dedicated symbol; the others are bucketed into suffix symbols by
their last byte. Within a bucket, probability is proportional to the add-one smoothed count, with
one extra count reserved for unseen tokens.

Every token is counted, so the count table grows with the corpus. Tasks keep only a bounded set of
the most frequent tokens in memory. The rest are looked up with a join, in which no token is a hot
key by its training count.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    substring,
    zeroifnull,
)

from tablelearn.llm.batches import (
    Words,
    to_list_array,
    to_struct_array,
    from_bytes,
    map_texts,
    offsets,
    ragged_row_indices,
    lookup_indices,
    concat_ranges,
    split_batches_by_bytes,
    to_bytes,
    count_words,
)
from tablelearn.llm.chains import PackedSequences
from tablelearn.llm.text import text_or_empty
from tablelearn.storage import materialize
from tablelearn.training.sums import sum_over_partitions

# Words never contain whitespace, so none can collide with the end token.
END_TOKEN = "\n"
N_SUFFIX_SYMBOLS = 256
SYMBOL_DTYPE = np.dtype("<u2")
SYMBOL_SLICE_BYTES = 1 << 20

PARTIAL_SCORE_TYPE = "struct<n_tokens: long, n_known: long, log_counts: double, score: double, rare: array<string>>"

logger = logging.getLogger(__name__)


class MarkovSettings(NamedTuple):
    """Model size and training hyperparameters.

    Up to `max_symbols` tokens with at least `min_count` occurrences get a dedicated symbol, and
    tasks keep up to `held_tokens` token counts in memory. Training splits long texts into
    consecutive segments of `segment_tokens` so that all texts in a batch are processed in lockstep;
    scoring never splits a text.
    """

    states: int = 8
    iterations: int = 5
    max_symbols: int = 16384
    min_count: int = 5
    held_tokens: int = 1 << 18
    segment_tokens: int = 1024
    pseudo_count: float = 0.05
    seed: int = 0


def _tokenize(texts: pa.Array) -> Words:
    lengths, codes, vocabulary = Words.of(pc.ascii_lower(texts))
    codes_with_end = np.insert(codes, np.cumsum(lengths), len(vocabulary))
    return Words(
        lengths + 1,
        codes_with_end,
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN])]),
    )


def _suffix_symbols(tokens: pa.Array) -> np.ndarray:
    byte_offsets, data = to_bytes(tokens)
    return data[byte_offsets[1:] - 1].astype(np.int64)


class Lexicon(NamedTuple):
    """The most frequent `tokens` and their `counts`; the first `n_own` have dedicated symbols.

    Symbols below `N_SUFFIX_SYMBOLS` are the suffix buckets, and `shares` holds the total smoothed
    count of each bucket.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_own: int
    shares: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Tokens outside the lexicon have a count of 0."""
        rank = lookup_indices(tokens, self.tokens)
        has_symbol = (rank >= 0) & (rank < self.n_own)
        return (
            np.where(has_symbol, N_SUFFIX_SYMBOLS + rank, _suffix_symbols(tokens)),
            np.append(self.counts, 0)[rank],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value containing its symbols."""
        lengths, codes, vocabulary = _tokenize(texts)
        symbols = self.look_up(vocabulary)[0].astype(SYMBOL_DTYPE)[codes]
        return from_bytes(
            offsets(lengths) * SYMBOL_DTYPE.itemsize, symbols, pa.binary()
        )


class HiddenMarkov(NamedTuple):
    """The start, transition and emission probabilities of an HMM."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkov":
        """Normalize stacked start, transition and emission counts, with one column per state."""
        start, transition, emission = np.split(counts, [1, 1 + counts.shape[1]])
        return cls(
            start[0] / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    @classmethod
    def initial(cls, frequencies: np.ndarray, states: int, seed: int) -> "HiddenMarkov":
        """Initialize a model with strong self-transitions and randomly biased emissions."""
        bias = np.random.default_rng(seed).exponential(size=(len(frequencies), states))
        transition = 1 + 100 * states * np.eye(states)
        emission = frequencies[:, None] * bias
        return cls.from_counts(np.vstack([np.ones(states), transition, emission]))

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, segment_tokens: int
    ) -> tuple[float, np.ndarray]:
        """Return a ragged symbol array's log-likelihood and expected counts for `from_counts`."""
        n_segments = -(-lengths // segment_tokens)
        n_states = len(self.start)
        segment_offsets = concat_ranges(0, n_segments) * segment_tokens
        packed = PackedSequences(
            np.minimum(segment_tokens, np.repeat(lengths, n_segments) - segment_offsets)
        )
        start = np.where(
            segment_offsets[:, None] == 0, self.start, 1 / n_states
        ).astype(np.float32)
        packed_symbols = symbols[packed.source].astype(np.intp)
        emission = self.emission.astype(np.float32).take(packed_symbols, axis=0)
        posterior = packed.posterior(
            start, self.transition.astype(np.float32), emission
        )
        start_counts = posterior.states[: len(segment_offsets)][
            segment_offsets[packed.longest_first] == 0
        ].sum(axis=0)
        emission_counts = [
            np.bincount(packed_symbols, column, len(self.emission))
            for column in posterior.states.T
        ]
        return posterior.log_total, np.vstack(
            [start_counts, posterior.transitions, np.transpose(emission_counts)]
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each row of a ragged symbol array, over all state paths."""
        packed = PackedSequences(lengths)
        emission = self.emission.take(symbols[packed.source], axis=0)
        return packed.log_totals(self.start, self.transition, emission) / math.log(10)


def _compute_partial_scores(
    lexicon: Lexicon, chain: HiddenMarkov, texts: pa.Array
) -> pa.Array:
    """Score texts, treating `rare` tokens (those outside the lexicon) as unseen."""
    lengths, codes, vocabulary = _tokenize(texts)
    symbols, counts = lexicon.look_up(vocabulary)
    text_indices = ragged_row_indices(lengths)
    log_counts = np.log10(counts + 1)
    is_bucketed = symbols < N_SUFFIX_SYMBOLS
    in_bucket_log_probs = (
        log_counts - np.log10(lexicon.shares)[symbols * is_bucketed]
    ) * is_bucketed
    rare_indices = np.flatnonzero((counts == 0)[codes])
    n_rare = np.bincount(text_indices[rare_indices], minlength=len(texts))
    hmm_scores = chain.log10_likelihoods(symbols[codes], lengths)
    return to_struct_array(
        n_tokens=lengths,
        n_known=lengths - n_rare,
        log_counts=np.bincount(text_indices, log_counts[codes]),
        score=hmm_scores + np.bincount(text_indices, in_bucket_log_probs[codes]),
        rare=to_list_array(vocabulary.take(codes[rare_indices]), n_rare),
    )


@dataclass(frozen=True)
class MarkovLanguageModel:
    """A fitted model. `rare_counts` has the `word` and count `n` of tokens outside the lexicon."""

    lexicon: Lexicon
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    chain: HiddenMarkov

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id and the following metrics for its full text, without shuffling texts.

        - `n_tokens`: the number of tokens.
        - `n_known`: the number of those tokens that were seen in training.
        - `base_score`: the sum over tokens of log10((count + 1) / (total + distinct + 1)).
        - `score`: the exact log10 probability of the text under the model.

        A null or empty text consists of the end token only. Null ids and duplicate rows are scored
        normally, other columns are dropped, and empty input gives empty output.
        """
        score_texts = partial(_compute_partial_scores, self.lexicon, self.chain)
        partial_scores = map_texts(score_texts, text_col, PARTIAL_SCORE_TYPE)
        scores_df = docs.select(col(id_col).alias("id"), partial_scores.alias("found"))
        # Checkpoint so that the row ids are stable before they are used as a join key.
        row_id = monotonically_increasing_id().alias("row")
        scores_df = materialize(scores_df.select("id", "found.*", row_id))
        corrections_df = (
            scores_df.select("row", explode("rare").alias("word"))
            .join(self.rare_counts, "word")
            .groupBy("row")
            .agg(count("*").alias("n_found"), F.sum(log10(col("n") + 1)).alias("gain"))
        )
        correction = zeroifnull("gain")
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return scores_df.join(corrections_df, "row", "left").select(
            col("id").alias(id_col),
            "n_tokens",
            (col("n_known") + zeroifnull("n_found")).alias("n_known"),
            (col("log_counts") + correction - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (col("score") + correction).alias("score"),
        )


def _build_lexicon(
    counts_df: DataFrame, settings: MarkovSettings
) -> tuple[Lexicon, DataFrame, int, int]:
    """Return the lexicon, the counts of tokens outside it, and the total and distinct token counts.

    The frequency cutoff comes from a bounded-size histogram, which avoids a global sort.
    """
    count_bin = floor(8 * log2("n"))
    suffix = conv(F.hex(substring(col("word").cast("binary"), -1, 1)), 16, 10).cast(
        "long"
    )
    histogram = (
        counts_df.groupBy(count_bin, suffix).agg(count("*"), F.sum("n")).collect()
    )
    bins, suffixes, distinct, total = np.array(histogram, np.int64).reshape(-1, 4).T
    cumulative_distinct = np.cumsum(np.bincount(bins, distinct)[::-1])
    cutoff_bin = int(np.count_nonzero(cumulative_distinct > settings.held_tokens))

    frequent = counts_df.where(count_bin >= cutoff_bin).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])
    tokens = frequent["word"].combine_chunks()
    counts = frequent["n"].to_numpy()
    n_dedicated = min(
        settings.max_symbols, int(np.count_nonzero(counts >= settings.min_count))
    )
    dedicated_totals = np.bincount(
        _suffix_symbols(tokens[:n_dedicated]),
        counts[:n_dedicated] + 1,
        N_SUFFIX_SYMBOLS,
    )
    bucket_totals = (
        1 + np.bincount(suffixes, total + distinct, N_SUFFIX_SYMBOLS) - dedicated_totals
    )
    lexicon = Lexicon(tokens, counts, n_dedicated, bucket_totals)
    return (
        lexicon,
        counts_df.where(count_bin < cutoff_bin),
        int(total.sum()),
        int(distinct.sum()),
    )


def _baum_welch_step(
    chain: HiddenMarkov, encoded_df: DataFrame, settings: MarkovSettings
) -> tuple[HiddenMarkov, float]:
    """Run one EM iteration. Return the updated model and the input model's log-likelihood."""

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches, "symbols", SYMBOL_SLICE_BYTES):
            byte_offsets, data = to_bytes(batch["symbols"])
            symbols = data.view(SYMBOL_DTYPE)
            lengths = np.diff(byte_offsets) // SYMBOL_DTYPE.itemsize
            yield np.append(
                *chain.expected_counts(symbols, lengths, settings.segment_tokens)
            )

    totals = sum_over_partitions(
        encoded_df, e_step, 1 + sum(param.size for param in chain)
    )
    counts = totals[1:].reshape(-1, settings.states)
    return HiddenMarkov.from_counts(counts + settings.pseudo_count), totals[0]


def fit_markov_model(
    docs: DataFrame, text_col: str = "text", settings: MarkovSettings = MarkovSettings()
) -> MarkovLanguageModel:
    """Count tokens and train the HMM with Baum-Welch, both over the full corpus.

    Null texts are treated as empty, and duplicate rows are all counted. Empty input gives a model
    with an empty vocabulary.
    """
    if N_SUFFIX_SYMBOLS + settings.max_symbols > np.iinfo(SYMBOL_DTYPE).max:
        raise ValueError("max_symbols is too large for symbols of two bytes")
    texts = docs.select(text_or_empty(text_col).alias("text"))
    lexicon, *vocab_stats = _build_lexicon(
        materialize(count_words(texts, _tokenize)), settings
    )
    symbols = map_texts(lexicon.encode, "text", "binary").alias("symbols")
    encoded_df = materialize(texts.select(symbols))
    frequencies = np.append(lexicon.shares, lexicon.counts[: lexicon.n_own])
    chain = HiddenMarkov.initial(frequencies, settings.states, settings.seed)
    for iteration in range(settings.iterations):
        chain, log_likelihood = _baum_welch_step(chain, encoded_df, settings)
        logger.info(
            "log likelihood after %d iterations: %.1f", iteration, log_likelihood
        )
    return MarkovLanguageModel(lexicon, *vocab_stats, chain)
