"""Cutting examples into mini-batches and replaying them over epochs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tablelearn.functions.columns import array_literal, bind_once
from tablelearn.functions.draws import keyed_hash
from tablelearn.operators.ranking import Ranking, rank_by, rank_by_hash, is_at_most


def _with_batch_columns(numbered: DataFrame, size: int) -> DataFrame:
    if size < 1:
        raise ValueError("the batch size must be positive")
    slot = (col("position") % size).cast("int")
    return numbered.withColumns(
        {"batch_no": expr(f"position div {size:d}"), "slot": slot}
    )


def _shuffle_hash(seed: int, epoch: Column | int, id_col: str) -> Column:
    return keyed_hash(seed, "shuffle", lit(epoch), col(id_col).cast("long"))


def with_epochs(df: DataFrame, epochs: int) -> DataFrame:
    """Every row once per `epoch`, counted from 1."""
    if epochs < 1:
        raise ValueError("the number of epochs must be positive")
    return df.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))


def _rank_shuffled_epochs(
    df: DataFrame, epochs: int, seed: int, id_col: str
) -> Ranking:
    """All epochs one after another, each in a random order of its own."""
    epoch = col("epoch")
    bits = _shuffle_hash(seed, epoch, id_col)
    return rank_by_hash(with_epochs(df, epochs), bits, epoch - 1, epochs)


def assign_batches(
    df: DataFrame,
    size: int = 32,
    shuffle: bool = True,
    seed: int = 0,
    epoch: int = 1,
    id_col: str = "id",
    guide: DataFrame | None = None,
) -> DataFrame:
    """Add each row's `position`, `batch_no` and `slot` in its batch, all counted from 0.

    Rows follow the epoch's random order, or else their ids. Only the last batch may be short.
    `guide` is passed on to `rank_by`.
    """
    if shuffle:
        return _with_batch_columns(
            rank_by_hash(df, _shuffle_hash(seed, epoch, id_col)).numbered(), size
        )
    return _with_batch_columns(rank_by(df, id_col, guide).numbered(), size)


def repeat_epochs(
    df: DataFrame,
    epochs: int,
    batch_size: int = 32,
    steps_per_epoch: int | None = None,
    seed: int = 0,
    id_col: str = "id",
) -> DataFrame:
    """`assign_batches` with a new shuffle for each `epoch`, all epochs in the same two passes.

    With `steps_per_epoch`, an epoch ends after so many batches. Every row takes part in the draw,
    but the bulk of those that lose it are left out before the shuffle.
    """
    ranking = _rank_shuffled_epochs(df, epochs, seed, id_col)
    n_rows = ranking.total // epochs
    within_epoch = col("position") - (col("epoch").cast("long") - 1) * n_rows
    if steps_per_epoch is None:
        return _with_batch_columns(
            ranking.numbered().withColumn("position", within_epoch), batch_size
        )

    kept = min(n_rows, steps_per_epoch * batch_size)
    spans = [range(done * n_rows, done * n_rows + kept) for done in range(epochs)]
    drawn = ranking.numbered(spans=spans).withColumn("position", within_epoch)
    return _with_batch_columns(drawn.where(col("position") < kept), batch_size)


def _batch_start_positions(n_rows: int, batches: int) -> list[int]:
    return [-(-batch * n_rows // batches) for batch in range(1, batches)]


def _batch_index_for_key(key: Column, opening_keys: Sequence[int | None]) -> Column:
    """How many of the batches after the first open at or before `key`."""
    openings = array_literal(
        [first for first in opening_keys if first is not None], "long"
    )
    return bind_once(
        key, lambda own: F.size(F.filter(openings, lambda first: first <= own))
    )


def equal_batch_index(df: DataFrame, batches: int, id_col: str = "id") -> Column:
    """The batch floor(batches * r / n) of the row that has rank r by id, out of n.

    Only ids are ranked, to find the one that opens each batch, so no example is moved.
    """
    ranking = rank_by(df.select(id_col), id_col)
    opening_ids = ranking.keys_at(_batch_start_positions(ranking.total, batches))
    return _batch_index_for_key(col(id_col), opening_ids)


def shuffled_equal_batch_indices(
    df: DataFrame, batches: int, epochs: int, seed: int = 0, id_col: str = "id"
) -> dict[int, Column]:
    """`equal_batches` in the random order of each epoch 1..epochs, from one ranking for all."""
    ranking = _rank_shuffled_epochs(df.select(id_col), epochs, seed, id_col)
    n_rows = ranking.total // epochs
    openings = [
        position
        for position in _batch_start_positions(n_rows, batches)
        if position < n_rows
    ]
    positions = [
        done * n_rows + position for done in range(epochs) for position in openings
    ]
    keys = iter(ranking.keys_at(positions))
    return {
        epoch: _batch_index_for_key(
            _shuffle_hash(seed, epoch, id_col), [next(keys) for _ in openings]
        )
        for epoch in range(1, epochs + 1)
    }


def with_batch_weights(
    df: DataFrame, size: int, seed: int = 0, id_col: str = "id"
) -> DataFrame:
    """Add a `weight` of one over the size of the row's batch, as `assign_batches` would cut them.

    A mean with these weights is the mean of batch means, and needs no grouping by batch.
    """
    bits = _shuffle_hash(seed, 1, id_col)
    ranking = rank_by_hash(df.select(id_col), bits)
    left_over = ranking.total % size
    [last_in_full_batch] = ranking.keys_at([ranking.total - left_over - 1])
    batch_size = when(is_at_most(bits, last_in_full_batch), size).otherwise(
        max(1, left_over)
    )
    return df.withColumn("weight", 1 / batch_size)


def stack_batches(batched: DataFrame, *columns: str) -> DataFrame:
    """One row per `batch_no`, with `n_rows` and each given column as an array in batch order."""
    members = sort_array(collect_list(struct("slot", *columns))).alias("members")
    stacked = [col("members")[name].alias(name) for name in columns]
    return (
        batched.groupBy("batch_no")
        .agg(members)
        .select("batch_no", F.size("members").alias("n_rows"), *stacked)
    )
