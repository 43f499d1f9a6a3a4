"""k-nearest-neighbour toxicity classifier that returns the labelled neighbours as evidence.

Texts are TF-IDF vectors of words and word stems. In a long text, other words would dilute the few
abusive ones, so feature selection keeps only terms significantly associated with the label (Yang
and Pedersen, 1997). Rarer terms, such as insults in a low-resource language, are then added for
the toxic examples not yet covered (sequential covering; Clark and Niblett, 1989).
A block-max index finds exact neighbours by cosine similarity. Their votes are weighted by distance
and calibrated on the examples' leave-one-out scores (Platt, 1999).
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, when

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
)
from tablelearn.llm.block_max import BlockMaxIndex, Neighbours, SparseVectors
from tablelearn.llm.frames import bounded_sample, allocate_quotas, expand_struct
from tablelearn.llm.text import text_or_empty
from tablelearn.networks.layers import splitmix64
from tablelearn.session import cached
from tablelearn.sources.tables import create_small_df
from tablelearn.storage import materialize
from tablelearn.training.sums import sum_over_partitions

# Minimum score at which jobs treat a document as toxic.
TOXICITY_THRESHOLD = 0.3

# Each word produces a term for itself and for its prefixes of these lengths.
STEM_CHARS, STEM_MARK = (4, 5), "*"
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# An example is a near duplicate if this fraction of its MinHash signature matches one earlier
# example. The two then differ in fewer hashes than there are LSH bands, so a whole band matches.
COPY_SIMILARITY = 0.8
SHINGLE_WORDS = 5
MIN_HASHES = 64
BANDS = 16

# Critical value of the likelihood-ratio (G) statistic at p = 0.001.
RARE_TERM_MIN_G_STATISTIC = 10.83

# All out-of-vocabulary words in a text count as one residual term with this weight. Without it,
# cosine similarity could not distinguish one occurrence of a term from many.
RESIDUAL_TERM_WEIGHT = 5.0

# A neighbour's weight is cosine similarity / (cosine distance + DISTANCE_OFFSET).
DISTANCE_OFFSET = 0.1

RESULT_TYPE = (
    "struct<score: double, terms: array<string>, "
    "evidence: array<struct<doc_id: long, label: int, cosine: double>>>"
)


class ToxicitySettings(NamedTuple):
    """Hyperparameters, including size limits for the model, which every executor holds.

    A term must raise or lower the odds of toxicity by a factor of at least `min_odds_ratio`.
    Otherwise, given enough examples, common words of a slightly more toxic language would test as
    significant. `max_terms` limits the terms that are significant across all examples. Rare terms
    do not count towards it, so high-resource languages cannot crowd out low-resource ones; at most
    one is added for every two toxic examples.
    """

    max_examples: int = 32768
    max_terms: int = 2048
    min_odds_ratio: float = 4.0
    neighbours: int = 10
    seed: int = 0


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words on whitespace and ASCII punctuation."""
    text_offsets, data = to_bytes(texts)
    words = Words.of(
        from_bytes(text_offsets, data.tobytes().translate(PUNCTUATION_TO_SPACE).lower())
    )
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary))


def _prefix_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's first `length` characters plus `STEM_MARK`, or null if it is shorter."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), STEM_MARK, ""
    )
    return pc.if_else(pc.less(pc.utf8_length(words), length), None, stems)


def count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseVectors, pa.Array]:
    """Return the term counts per text and the `terms`, which default to all terms that occur."""
    lengths, codes, vocabulary = _tokenize(texts)
    word_forms = pa.concat_arrays(
        [vocabulary, *(_prefix_stems(vocabulary, length) for length in STEM_CHARS)]
    )
    terms = word_forms.unique().drop_null() if terms is None else terms
    word_to_terms = lookup_indices(word_forms, terms).reshape(1 + len(STEM_CHARS), -1)
    hits = np.flatnonzero((word_to_terms >= 0).any(axis=0)[codes])
    text_idx = np.searchsorted(np.cumsum(lengths), hits, "right")
    term_idx = word_to_terms[:, codes[hits]]
    stride = max(1, len(terms))
    pair_keys, counts = np.unique(
        (text_idx * stride + term_idx)[term_idx >= 0], return_counts=True
    )
    text_idx, term_idx = np.divmod(pair_keys, stride)
    return (
        SparseVectors(np.bincount(text_idx, minlength=len(texts)), term_idx, counts),
        terms,
    )


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequencies.

    Each non-empty vector gets a residual term at index `len(idf)` for the rest of its text.
    """
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    non_empty = counts.lengths > 0
    ends = np.cumsum(counts.lengths)[non_empty]
    terms = np.insert(counts.terms, ends, len(idf))
    weights = np.insert(weights, ends, RESIDUAL_TERM_WEIGHT)
    return SparseVectors(counts.lengths + non_empty, terms, weights).normalized()


def _weighted_knn_scores(neighbours: Neighbours, labels: np.ndarray) -> np.ndarray:
    """Return the distance-weighted fraction of toxic neighbours, or 0 if there are none."""
    weights = neighbours.cosines / (1 - neighbours.cosines + DISTANCE_OFFSET)
    toxic_weight = (weights * np.append(labels, 0)[neighbours.entries]).sum(axis=1)
    return np.divide(
        toxic_weight,
        weights.sum(axis=1),
        out=np.zeros_like(toxic_weight),
        where=toxic_weight > 0,
    )


class Calibration(NamedTuple):
    """Platt scaling: a logistic function that maps raw kNN scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit to weighted examples by Newton's method, with targets smoothed away from 0 and 1."""
        n_clean, n_toxic = np.bincount(labels, weights, minlength=2)
        if not (n_clean and n_toxic):
            return cls(0.0, -math.inf)
        targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
        inputs = np.stack([scores, np.ones_like(scores)])
        ridge = 1e-3
        coefs = np.zeros(2)
        weighted_inputs = inputs * weights
        for _ in range(50):
            probs = cls(*coefs)(scores)
            hessian = weighted_inputs * probs * (1 - probs) @ inputs.T + ridge * np.eye(
                2
            )
            coefs -= np.linalg.solve(
                hessian, weighted_inputs @ (probs - targets) + ridge * coefs
            )
        return cls(*coefs.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((self.slope * scores + self.intercept) / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected terms, the labelled examples and their search index."""

    terms: pa.Array
    idf: np.ndarray
    example_ids: np.ndarray
    labels: np.ndarray
    index: BlockMaxIndex
    neighbours: int
    calibration: Calibration

    def _score(self, texts: pa.Array) -> pa.Array:
        counts, _ = count_terms(texts, self.terms)
        neighbours = self.index.search(tf_idf(counts, self.idf), self.neighbours)
        is_match = neighbours.cosines > 0
        entries = neighbours.entries[is_match]
        evidence = to_struct_array(
            doc_id=self.example_ids[entries],
            label=self.labels[entries],
            cosine=neighbours.cosines[is_match],
        )
        return to_struct_array(
            score=self.calibration(_weighted_knn_scores(neighbours, self.labels)),
            terms=to_list_array(self.terms.take(counts.terms), counts.lengths),
            evidence=to_list_array(evidence, is_match.sum(axis=1)),
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each full text's toxicity probability and supporting evidence, without a shuffle.

        - `score`: the calibrated probability, from 0 to 1.
        - `terms`: the model terms found in the text; stems end in `*`.
        - `evidence`: the neighbouring examples, nearest first, with `doc_id`, `label` and `cosine`.
          Ties are broken by index order.

        A text with no model terms, including a null or empty one, has no neighbours and scores the
        same as one with only clean neighbours. Rows are scored independently, so duplicates are
        preserved and empty input gives empty output. Existing columns are kept unless an output
        column has the same name.
        """
        return expand_struct(docs, map_texts(self._score, text_col, RESULT_TYPE))


def _sample_by_label(
    labels_df: DataFrame, settings: ToxicitySettings
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample, as balanced as possible, and the sample weight of each class."""
    class_counts = {0: 0, 1: 0} | dict(labels_df.groupBy("label").count().collect())
    quotas = allocate_quotas(class_counts, settings.max_examples)
    clean_df, toxic_df = (
        bounded_sample(
            labels_df.where(col("label") == label), quotas[label], "id", settings.seed
        )
        for label in class_counts
    )
    return clean_df.union(toxic_df), np.array(
        [class_counts[label] / max(1, quotas[label]) for label in class_counts]
    )


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature over the shingles that end at each of its words."""
    lengths, codes, vocabulary = _tokenize(texts)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary.cast("binary").tolist()), np.uint64
    )
    shingles = word_hashes = vocab_hashes[codes]
    has_previous = concat_ranges(0, lengths) > 0
    for _ in range(SHINGLE_WORDS - 1):
        shingles = word_hashes ^ splitmix64(np.roll(shingles, 1) * has_previous, 0)
    non_empty = np.flatnonzero(lengths)
    starts = offsets(lengths)[non_empty]
    signatures = np.zeros((MIN_HASHES, len(texts)), np.uint64)
    for row, multiplier in zip(signatures, splitmix64(np.arange(MIN_HASHES), 0) | 1):
        row[non_empty] = np.minimum.reduceat(shingles * multiplier, starts)
    return to_list_array(
        signatures.T.ravel().astype(np.int32), np.full(len(texts), MIN_HASHES)
    )


def _deduplicate_signatures(signatures: np.ndarray) -> list[int]:
    """Return the indices of signatures that are not near duplicates of an earlier retained one."""
    unique_rows, lsh_index = [], defaultdict(list)
    band_hashes = splitmix64(signatures, np.arange(MIN_HASHES)).reshape(
        -1, BANDS, MIN_HASHES // BANDS
    )
    for row, band_keys in enumerate(band_hashes.sum(axis=2)):
        buckets = [lsh_index[key] for key in band_keys.tolist()]
        matches = signatures[list(set().union(*buckets))] == signatures[row]
        if not (matches.mean(axis=1) >= COPY_SIMILARITY).any():
            unique_rows.append(row)
            for bucket in buckets:
                bucket.append(row)
    return unique_rows


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Drop examples that are near duplicates of an earlier retained example with the same label.

    Otherwise every word of a heavily duplicated toxic text would appear to indicate toxicity.
    """
    signature_col = map_texts(_minhash_signatures, "text", "array<int>").alias("hashes")
    table = examples_df.select("id", "label", signature_col).toArrow().sort_by("id")
    unique_ids = []
    for label in (0, 1):
        subset = table.filter(pc.field("label") == label)
        signatures = (
            subset["hashes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, MIN_HASHES)
        )
        unique_ids += (
            subset["id"].to_numpy()[_deduplicate_signatures(signatures)].tolist()
        )
    unique_ids_df = create_small_df(
        examples_df.sparkSession, zip(unique_ids), "id long"
    )
    return examples_df.join(broadcast(unique_ids_df), "id", "left_semi")


def _g_statistic(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Compute the likelihood-ratio (G) statistic for independence of a term and the label."""
    n, doc_freq = n_toxic + n_clean, toxic + clean
    cells = (
        (toxic, doc_freq * n_toxic / n),
        (clean, doc_freq * n_clean / n),
        (n_toxic - toxic, (n - doc_freq) * n_toxic / n),
        (n_clean - clean, (n - doc_freq) * n_clean / n),
    )
    return 2 * sum(
        when(obs > 0, obs * log(obs / expected)).otherwise(0) for obs, expected in cells
    )


def _log_odds_ratio(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Compute a term's log odds ratio for toxicity, adding 0.5 to each cell for smoothing."""
    return log(
        (toxic + 0.5)
        * (n_clean - clean + 0.5)
        / (clean + 0.5)
        / (n_toxic - toxic + 0.5)
    )


def _term_totals(examples_df: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` examples that contain each `term`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            counts, terms = count_terms(batch["text"])
            cell_idx = (
                np.repeat(batch["label"].to_numpy(), counts.lengths) * len(terms)
                + counts.terms
            )
            clean, toxic = np.bincount(cell_idx, minlength=2 * len(terms)).reshape(
                2, -1
            )
            yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})

    partial_df = examples_df.mapInArrow(
        count_partition, "term string, toxic long, clean long"
    )
    return partial_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )


def _select_significant_terms(
    totals_df: DataFrame, g_stat: Column, log_odds: Column, settings: ToxicitySettings
) -> dict[str, bool]:
    """Select terms significantly associated with the label, correcting for multiple comparisons.

    Maps each term to True if it indicates toxic text and False if it indicates clean text.
    """
    threshold = 2 * math.log(1 + totals_df.count())
    has_large_effect = F.abs(log_odds) >= math.log(settings.min_odds_ratio)
    significant_df = totals_df.where(
        has_large_effect & (g_stat > threshold)
    ).withColumn("abusive", log_odds > 0)
    top_rows = significant_df.orderBy(g_stat.desc(), "term").take(settings.max_terms)
    counts = {row.term: np.array([row.toxic, row.clean]) for row in top_rows}

    def differs_from_stem(term: str, stem: str) -> bool:
        cells = zip(
            counts[term], counts[term].sum() * counts[stem] / counts[stem].sum()
        )
        return (
            2 * sum(obs * math.log(obs / expected) for obs, expected in cells if obs)
            > threshold
        )

    # A term is redundant if one of its higher-ranked stems has the same label distribution.
    selected = set()
    for term in counts:
        stems = {
            term.removesuffix(STEM_MARK)[:length] + STEM_MARK for length in STEM_CHARS
        }
        if all(differs_from_stem(term, stem) for stem in stems & selected):
            selected.add(term)
    return {row.term: row.abusive for row in top_rows if row.term in selected}


def _select_covering_terms(
    counts: SparseVectors, labels: np.ndarray, min_odds_ratio: float
) -> list[int]:
    """Greedily select the best toxic term and remove the examples it covers, until none qualify."""

    def deviance(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        total = np.maximum(1, toxic + clean)
        return -2 * sum(n * np.log(np.maximum(1, n) / total) for n in (toxic, clean))

    selected = []
    uncovered = np.ones(len(labels), bool)
    row_idx, term_idx, n_terms = (
        ragged_row_indices(counts.lengths),
        counts.terms,
        counts.terms.max(initial=0) + 1,
    )
    while True:
        n_clean, n_toxic = np.bincount(labels[uncovered], minlength=2)
        clean, toxic = (
            np.bincount(term_idx[labels[row_idx] == x], minlength=n_terms)
            for x in (0, 1)
        )
        other_toxic = n_toxic - toxic
        other_clean = n_clean - clean
        g_stat = deviance(n_toxic, n_clean) - deviance(toxic, clean)
        g_stat -= deviance(other_toxic, other_clean)
        odds_ratio = (
            (toxic + 0.5) * (other_clean + 0.5) / (clean + 0.5) / (other_toxic + 0.5)
        )
        g_stat[(toxic < 2) | (odds_ratio < min_odds_ratio)] = 0
        if g_stat.max() <= RARE_TERM_MIN_G_STATISTIC:
            return selected
        selected.append(int(g_stat.argmax()))
        uncovered[row_idx[term_idx == selected[-1]]] = False
        row_idx, term_idx = row_idx[uncovered[row_idx]], term_idx[uncovered[row_idx]]


def _select_rare_terms(
    examples_df: DataFrame,
    candidates_df: DataFrame,
    abusive_terms: pa.Array,
    settings: ToxicitySettings,
) -> list[str]:
    """Select candidate terms that separate the classes among examples without `abusive_terms`.

    In that subset, the many toxic texts of a high-resource language no longer mask the insults of a
    low-resource one. Each term must cover new examples, which filters out most false positives.
    """

    def lacks_abusive_terms(texts: pa.Array) -> pa.Array:
        return pa.array(count_terms(texts, abusive_terms)[0].lengths == 0)

    # Materialize the ids: two Python UDF steps in one task would double the Python workers, which
    # executors keep alive for later stages.
    uncovered_ids = examples_df.where(
        map_texts(lacks_abusive_terms, "text", "boolean")
    ).select("id")
    uncovered_df = examples_df.join(
        broadcast(materialize(uncovered_ids)), "id", "left_semi"
    )
    recurring_df = _term_totals(uncovered_df.where(col("label") == 1)).where(
        col("toxic") >= 2
    )
    term_table = (
        recurring_df.join(candidates_df, "term", "left_semi")
        .select("term")
        .toArrow()
        .sort_by("term")
    )
    candidates = term_table["term"].combine_chunks()
    if not len(candidates):
        return []
    table, counts = _collect_examples(uncovered_df, candidates)
    selected = _select_covering_terms(
        counts, table["label"].to_numpy(), settings.min_odds_ratio
    )
    return [candidates[term_idx].as_py() for term_idx in selected]


def _select_terms(examples_df: DataFrame, settings: ToxicitySettings) -> pa.Array:
    """Select the globally significant terms, plus rare terms for the uncovered toxic examples."""
    class_counts = dict(examples_df.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return pa.array([], pa.string())
    contingency = col("toxic"), col("clean"), class_counts[1], class_counts[0]
    g_stat = _g_statistic(*contingency)
    log_odds = _log_odds_ratio(*contingency)
    with cached(_term_totals(examples_df)) as totals_df:
        significant = _select_significant_terms(totals_df, g_stat, log_odds, settings)
        abusive_terms = pa.array(
            [term for term in significant if significant[term]], pa.string()
        )
        candidates_df = totals_df.where(
            (col("toxic") >= 2) & (log_odds >= math.log(settings.min_odds_ratio))
        )
        rare_terms = _select_rare_terms(
            examples_df, candidates_df, abusive_terms, settings
        )
    return pa.array(sorted([*significant, *rare_terms]), pa.string())


def _inverse_document_frequencies(texts: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches):
            term_idx = count_terms(batch["text"], terms)[0].terms
            yield np.append(len(batch), np.bincount(term_idx, minlength=len(terms)))

    totals = sum_over_partitions(texts, count_partition, 1 + len(terms))
    return 1 + np.log((1 + totals[0]) / (1 + totals[1:]))


def _collect_examples(
    examples_df: DataFrame, terms: pa.Array
) -> tuple[pa.Table, SparseVectors]:
    """Collect the examples and their term counts to the driver, sorted by id."""

    def count_batch(texts: pa.Array) -> pa.Array:
        lengths, term_idx, counts = count_terms(texts, terms)[0]
        return to_list_array(to_struct_array(term=term_idx, n=counts), lengths)

    counts_col = map_texts(
        count_batch, "text", "array<struct<term: long, n: long>>"
    ).alias("counts")
    table = examples_df.select("id", "label", counts_col).toArrow().sort_by("id")
    count_lists = table["counts"].combine_chunks()
    term_idx, counts = (field.to_numpy() for field in count_lists.flatten().flatten())
    return table, SparseVectors(
        count_lists.value_lengths().to_numpy(), term_idx, counts
    )


def _leave_one_out_neighbours(
    index: BlockMaxIndex, vectors: SparseVectors, k: int
) -> Neighbours:
    """Return the `k` nearest neighbours of each index entry, excluding the entry itself."""
    entries, cosines = index.search(vectors, k + 1)
    excluded = entries == np.arange(len(entries))[:, None]
    excluded[:, -1] |= ~excluded.any(axis=1)
    return Neighbours(
        entries[~excluded].reshape(-1, k), cosines[~excluded].reshape(-1, k)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on a sample of up to `max_examples` documents labelled 0 or 1 in `labels`.

    The minority class gets up to half of the sample, and scores are calibrated to the class
    distribution of the full table.

    Ids must be integers. Document frequencies are computed over all of `docs`. Other label values
    and null ids are ignored, the highest label is used if an id has several, and exact and near
    duplicates among the examples are removed. If either class has no examples, every score is 0.
    """
    doc_id = col(id_col).cast("long").alias("id")
    texts_df = docs.select(doc_id, text_or_empty(text_col).alias("text"))
    labels_df = labels.select(doc_id, col(label_col).cast("int").alias("label"))
    labels_df = labels_df.where(col("id").isNotNull() & col("label").isin(0, 1))
    labels_df = materialize(labels_df.groupBy("id").agg(F.max("label").alias("label")))
    sample_df, class_weights = _sample_by_label(labels_df, settings)
    grouped = texts_df.join(broadcast(sample_df), "id").groupBy("id", "label")
    examples_df = _deduplicate_examples(
        materialize(grouped.agg(F.max("text").alias("text")))
    )

    terms = _select_terms(examples_df, settings)
    idf = _inverse_document_frequencies(texts_df.select("text"), terms)
    table, counts = _collect_examples(examples_df, terms)
    ids = table["id"].to_numpy()
    train_labels = table["label"].to_numpy()
    vectors = tf_idf(counts, idf)
    index = BlockMaxIndex(vectors, len(terms) + 1)
    scores = _weighted_knn_scores(
        _leave_one_out_neighbours(index, vectors, settings.neighbours), train_labels
    )
    calibration = Calibration.fit(scores, train_labels, class_weights[train_labels])
    return ToxicityModel(
        terms, idf, ids, train_labels, index, settings.neighbours, calibration
    )
