"""Reproducible dataset splits. Each requires a unique, non-null integer id."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    when,
)

from tablelearn.functions.columns import array_literal
from tablelearn.functions.draws import keyed_hash, uniform
from tablelearn.operators.ranking import rank_by, rank_by_hash, is_at_most

# Seed and train/test weights for the holdout split.
HOLDOUT_SEED = 12345
HOLDOUT_WEIGHTS = (0.8, 0.2)

# A KLL quantile sketch of this size has a rank error below 0.02% with 99% confidence.
SKETCH_SIZE = 16384


def _to_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    return Fraction(str(fraction))


def _head_row_count(total: int, fraction: float) -> int:
    return math.floor(total * _to_fraction(fraction) + Fraction(1, 2))


def random_split(
    df: DataFrame,
    weights: Sequence[float] = HOLDOUT_WEIGHTS,
    seed: int = HOLDOUT_SEED,
    id_col: str = "id",
    names: Sequence[str] = ("train", "test"),
) -> DataFrame:
    """Assign each id independently to a split (`side`), with odds proportional to `weights`."""
    if len(weights) != len(names) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("give one non-negative weight per name, not all of them zero")
    random_value = uniform(seed, "split", col(id_col).cast("long"))
    split = lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], accumulate(weights)))):
        split = when(random_value < bound / sum(weights), name).otherwise(split)
    return df.withColumn("side", split)


class ExactSplit(NamedTuple):
    """Rows with a `side` column of 'train' or 'validation', and the row count of each split."""

    rows: DataFrame
    n_train: int
    n_validation: int

    def side(self, name: str) -> DataFrame:
        """Return the rows of the named split."""
        return self.rows.where(col("side") == name)


def exact_split(
    df: DataFrame, fraction: float = 0.8, seed: int = 0, id_col: str = "id"
) -> ExactSplit:
    """Select exactly `floor(fraction * n)` rows for training, uniformly at random.

    The hash cutoff is computed from the id column alone, so full rows are never shuffled.
    """
    hash_key = keyed_hash(seed, "exact split", col(id_col).cast("long"))
    ranking = rank_by_hash(df.select(id_col), hash_key)
    n_train = math.floor(ranking.total * _to_fraction(fraction))
    [cutoff] = ranking.keys_at([n_train - 1])
    split = when(is_at_most(hash_key, cutoff), "train").otherwise("validation")
    return ExactSplit(df.withColumn("side", split), n_train, ranking.total - n_train)


def head_conditions(
    df: DataFrame, fractions: Sequence[float], order_col: str
) -> list[Column]:
    """Build a filter per fraction that keeps the first `floor(fraction * n + 0.5)` rows of `df`."""
    ranking = rank_by(df.select(order_col), order_col)
    cutoffs = ranking.keys_at(
        [_head_row_count(ranking.total, fraction) - 1 for fraction in fractions]
    )
    return [is_at_most(col(order_col), cutoff) for cutoff in cutoffs]


def head_fraction(df: DataFrame, fraction: float, order_col: str) -> DataFrame:
    """Return the first `fraction` of rows, using a range filter that allows Parquet pushdown."""
    return df.where(head_conditions(df, [fraction], order_col)[0])


def numbered_head(df: DataFrame, fraction: float, order_col: str) -> DataFrame:
    """Return the same rows as `head_fraction`, with a zero-based `position` column."""
    ranking = rank_by(df, order_col)
    n_rows = _head_row_count(ranking.total, fraction)
    return ranking.numbered(spans=[range(n_rows)]).where(col("position") < n_rows)


def approx_head_cutoffs(
    df: DataFrame, percents: Sequence[int], order_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the percentile cutoff (`last_id`) for each group and `percent` in a single pass.

    The KLL sketch preserves 64-bit ids exactly, whereas `percentile_approx` casts them to double.
    """
    sketches_df = df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        kll_sketch_agg_bigint(order_col, SKETCH_SIZE).alias("ids"),
    )
    cutoffs = kll_sketch_get_quantile_bigint(
        "ids", lit([percent / 100 for percent in percents])
    )
    return (
        sketches_df.where(col("n_rows") > 0)
        .select(*by, "n_rows", posexplode(cutoffs).alias("index", "last_id"))
        .withColumn("percent", array_literal(list(percents), "int")[col("index")])
        .select(*by, "percent", "n_rows", "last_id")
    )
