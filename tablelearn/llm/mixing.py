"""Resample a corpus to target domain weights, using soft domain assignments.

A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over domains.
Projected gradient descent then fits a sampling rate per document, so that the expected token count
of each domain meets its target in the least-squares sense. Tokens are counted as words.

Rows are processed with built-in Spark functions only, and only per-domain aggregates are collected
to the driver.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    posexplode,
    sequence,
    zeroifnull,
    zip_with,
)

from tablelearn.functions.columns import array_literal
from tablelearn.functions.draws import uniform
from tablelearn.functions.scores import softmax
from tablelearn.llm.frames import allocate_quotas, temp_column_name
from tablelearn.llm.text import split_words
from tablelearn.storage import materialize

UNKNOWN_DOMAIN = "unknown"
PSEUDO_COUNT = 0.5


class ClassifierSettings(NamedTuple):
    """Size limits for the training sample and for the model, which is broadcast to every executor.

    Naive Bayes is overconfident on long texts, so a text counts as at most `evidence_words` words.
    """

    max_examples: int = 4096
    max_domains: int = 64
    max_words: int = 4096
    evidence_words: int = 4
    seed: int = 0


class MixTargets(NamedTuple):
    """The target composition and size of the mix, and the optimizer settings.

    `weights` are the relative token shares of the domains; omitted domains get a weight of 0. By
    default, a domain's weight is its current size to the power `flattening`. `tokens` is the total
    token budget. It defaults to the corpus size, reduced if a domain would otherwise need a mean
    sampling rate above `max_rate`. Fitting stops when no domain total changes by more than
    `tolerance` times the size of the mix.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.7
    tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-5
    max_steps: int = 50
    seed: int = 0


class DomainMix(NamedTuple):
    """Per-document sampling rates, with the target and expected token counts of each domain."""

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]


def _lowercase_words(text_col: str) -> Column:
    return split_words(lower(text_col))


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted naive Bayes classifier.

    `vocabulary` maps each `word` to `log_chances`, its log probability in each domain.
    """

    domains: list[str]
    log_priors: list[float]
    vocabulary: DataFrame
    evidence_words: int

    def memberships(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return `n_tokens` and the `posterior` for each id, in the order of `domains`.

        Words are pre-aggregated within partitions, so only one small row per document is shuffled.
        Rows with the same id, including a null id, count as one document. Texts without any known
        words, including null and empty texts, get the priors.
        """
        domain_indices = range(len(self.domains))
        word = explode_outer(_lowercase_words(text_col)).alias("word")
        sums_df = (
            docs.select(col(id_col).alias("id"), word)
            .join(broadcast(self.vocabulary), "word", "left")
            .groupBy("id")
            .agg(
                count("word").alias("n_tokens"),
                count("log_chances").alias("n_known"),
                array(*(F.sum(col("log_chances")[d]) for d in domain_indices)).alias(
                    "sums"
                ),
            )
        )
        damping = self.evidence_words / greatest("n_known", lit(self.evidence_words))
        scores = (
            self.log_priors[d] + damping * zeroifnull(col("sums")[d])
            for d in domain_indices
        )
        return sums_df.withColumn("scores", array(*scores)).select(
            col("id").alias(id_col), "n_tokens", softmax("scores").alias("posterior")
        )


def _sample_by_domain(
    df: DataFrame, settings: ClassifierSettings
) -> tuple[dict[str, int], DataFrame]:
    """Return the row count per domain and a stratified sample with at least one row of each."""
    draw = uniform(settings.seed, "domain sample", "id", "text")
    stats = (
        df.groupBy("domain").agg(count("*"), F.min(draw)).take(settings.max_domains + 1)
    )
    if len(stats) > settings.max_domains:
        raise ValueError(
            f"there are more than {settings.max_domains} domains: raise max_domains or merge some"
        )
    stats = sorted(stats) or [(UNKNOWN_DOMAIN, 1, 0.0)]
    sizes = {name: size for name, size, _ in stats}
    quotas = allocate_quotas(sizes, settings.max_examples)
    fractions = [max(quotas[name] / size, min_draw) for name, size, min_draw in stats]
    domain_index = (
        array_position(array_literal(list(sizes), "string"), col("domain")) - 1
    )
    sample_df = df.where(
        draw <= get(array_literal(fractions, "double"), domain_index.cast("int"))
    )
    return sizes, materialize(
        sample_df.distinct().repartition(1 + settings.max_examples // 512, draw)
    )


def fit_domain_classifier(
    labelled_df: DataFrame,
    domain_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: ClassifierSettings = ClassifierSettings(),
) -> DomainClassifier:
    """Fit multinomial naive Bayes on about `max_examples` texts, sampled evenly across domains.

    Every domain is included, however rare, with its fraction of all rows as the prior. More than
    `max_domains` domains raise a ValueError. The vocabulary is the `max_words` most frequent words
    with all domains weighted equally; ties are broken lexicographically. Rows with a null domain
    are ignored. If no rows remain, the only domain is `unknown`.
    """
    examples_df = labelled_df.select(
        col(id_col).alias("id"),
        col(text_col).alias("text"),
        col(domain_col).cast("string").alias("domain"),
    ).dropna(subset="domain")
    sizes, sample_df = _sample_by_domain(examples_df, settings)
    words_df = sample_df.select(
        "domain", explode(_lowercase_words("text")).alias("word")
    )
    n_words = dict(words_df.groupBy("domain").count().collect())
    domain_lengths = array_literal([n_words.get(name, 1) for name in sizes], "double")
    frequencies = zip_with("counts", domain_lengths, lambda n, total: n / total)
    counts = array(*(count_if(col("domain") == name) + PSEUDO_COUNT for name in sizes))
    top_words_df = materialize(
        words_df.groupBy("word")
        .agg(counts.alias("counts"))
        .withColumn(
            "frequency", aggregate(frequencies, lit(0.0), lambda acc, x: acc + x)
        )
        .orderBy(desc("frequency"), "word")
        .limit(settings.max_words)
    )
    totals = top_words_df.agg(
        *(F.sum(col("counts")[d]) for d in range(len(sizes)))
    ).first()
    log_probs = zip_with(
        "counts", array_literal(totals, "double"), lambda n, total: log(n / total)
    )
    vocabulary = top_words_df.select("word", log_probs.alias("log_chances"))
    log_priors = [math.log(size / sum(sizes.values())) for size in sizes.values()]
    return DomainClassifier(
        list(sizes), log_priors, vocabulary, settings.evidence_words
    )


def _domain_overlap_matrix(memberships: DataFrame, n_domains: int) -> np.ndarray:
    """For each pair of domains, sum the token count times both posteriors over all documents."""
    exploded_df = memberships.select(
        "*", posexplode("posterior").alias("domain", "share")
    )
    tokens = col("n_tokens") * col("share")
    products = (tokens * col("posterior")[d] for d in range(n_domains))
    overlaps = np.zeros((n_domains, n_domains))
    for domain, *sums in (
        exploded_df.groupBy("domain").agg(*map(F.sum, products)).collect()
    ):
        overlaps[domain] = sums
    return overlaps


def _target_token_counts(
    domains: list[str], available: np.ndarray, targets: MixTargets
) -> np.ndarray:
    if targets.weights is None:
        weights = available**targets.flattening
    elif min(targets.weights.values(), default=0) < 0 or not set(
        targets.weights
    ) <= set(domains):
        raise ValueError(
            f"weights must not be negative, and must be for some of {domains}"
        )
    else:
        weights = np.array([targets.weights.get(name, 0.0) for name in domains])
    # A domain with less than one expected token cannot be sampled from.
    weights = np.where(available >= 1, weights, 0.0)
    if not weights.any():
        return weights
    shares = weights / weights.sum()
    max_budget = targets.max_rate * np.min(available[shares > 0] / shares[shares > 0])
    return shares * (
        min(available.sum(), max_budget) if targets.tokens is None else targets.tokens
    )


def _sampling_rate(
    initial_rate: float, steps: list[list[float]], max_rate: float
) -> Column:
    """Return a document's sampling rate after `steps`, clipping to [0, max_rate] after each step.

    Replaying the steps from a constant avoids per-document state, so no table has to be
    materialized per step.
    """

    def apply_step(rate: Column, step: Column) -> Column:
        updates = zip_with("posterior", step, lambda prob, delta: prob * delta)
        new_rate = aggregate(updates, rate, lambda acc, x: acc + x)
        return least(greatest(new_rate, lit(0.0)), lit(float(max_rate)))

    return aggregate(
        array_literal(steps, "array<double>"), lit(float(initial_rate)), apply_step
    )


def _run_projected_gradient_descent(
    df: DataFrame,
    overlaps: np.ndarray,
    desired: np.ndarray,
    initial_rate: float,
    targets: MixTargets,
) -> tuple[list[list[float]], np.ndarray]:
    """Return the gradient steps taken and the resulting expected token count of each domain.

    Residuals are weighted by the pseudo-inverse of the overlap matrix, which makes a step size of 1
    safe. When projection clips part of a step, the next step size increases (Barzilai and Borwein,
    1988).
    """
    preconditioner = np.linalg.pinv(overlaps, 1e-9, hermitian=True)

    def loss(totals: np.ndarray) -> float:
        return (desired - totals) @ preconditioner @ (desired - totals)

    def compute_expected_tokens(steps: list[list[float]]) -> np.ndarray:
        tokens = (
            col("n_tokens") * _sampling_rate(initial_rate, steps, targets.max_rate)
        ).alias("tokens")
        sums = (F.sum(col("tokens") * col("posterior")[d]) for d in range(len(desired)))
        return np.array(
            df.select(tokens, "posterior").agg(*map(zeroifnull, sums)).first()
        )

    steps = []
    step_size = 1.0
    expected = initial_rate * overlaps.sum(axis=1)
    for _ in range(targets.max_steps):
        step = step_size * preconditioner @ (desired - expected)
        new_expected = compute_expected_tokens([*steps, step.tolist()])
        if step_size > 1 and loss(new_expected) > loss(expected):
            step_size = 1.0
            continue
        steps.append(step.tolist())
        delta = new_expected - expected
        expected = new_expected
        if (
            min(abs(delta).max(), abs(desired - expected).max())
            <= targets.tolerance * desired.sum()
        ):
            break
        step_size = step @ overlaps @ step / (step @ delta)
    return steps, expected


def fit_mix(
    memberships: DataFrame,
    domains: list[str],
    targets: MixTargets = MixTargets(),
    id_col: str = "doc_id",
) -> DomainMix:
    """Fit a sampling `rate` for each row of `memberships` and draw its number of `copies`.

    All rates start equal. Each step sums the expected tokens per domain over all documents, moves
    every rate against the gradient of the squared error, and projects it onto [0, `max_rate`].
    Infeasible targets are approximated as closely as possible.

    `copies` is the rate, stochastically rounded by a hash of the id so that it is unbiased.
    Other columns are dropped, and empty input gives no rows.
    """
    df = materialize(
        memberships.select(col(id_col).alias("id"), "n_tokens", "posterior")
    )
    overlaps = _domain_overlap_matrix(df, len(domains))
    available = overlaps.sum(axis=1)
    desired = _target_token_counts(domains, available, targets)
    initial_rate = min(
        targets.max_rate, desired.sum() / available.sum() if available.any() else 1.0
    )
    steps, expected = _run_projected_gradient_descent(
        df, overlaps, desired, initial_rate, targets
    )
    copies = floor(col("rate") + uniform(targets.seed, "mixing", "id")).cast("int")
    rates_df = df.withColumn(
        "rate", _sampling_rate(initial_rate, steps, targets.max_rate)
    )
    rates_df = rates_df.withColumn("copies", copies).withColumnRenamed("id", id_col)
    return DomainMix(
        rates_df,
        dict(zip(domains, desired.tolist())),
        dict(zip(domains, expected.tolist())),
    )


def sample_mix(docs: DataFrame, mix: DomainMix, id_col: str = "doc_id") -> DataFrame:
    """Repeat each row of `docs` by the number of `copies` drawn for its id, keeping all columns."""
    key_col = temp_column_name()
    copies_col = temp_column_name()
    index_col = temp_column_name()
    sampled_df = (
        mix.rates.where(col("copies") > 0)
        .select(id_col, "copies")
        .toDF(key_col, copies_col)
    )
    joined_df = docs.join(sampled_df, col(id_col).eqNullSafe(col(key_col)))
    copy_index = explode(sequence(lit(1), copies_col)).alias(index_col)
    return joined_df.select("*", copy_index).drop(key_col, copies_col, index_col)
