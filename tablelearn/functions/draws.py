"""Deterministic random values derived by hashing a seed and a row's keys.

Unlike `rand`, results do not depend on row order or executor count, and stay the same when a lost
partition is recomputed. Values generated with different salts are independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from tablelearn.functions.columns import ColumnOrName, as_column, bind_once


def keyed_hash(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a seeded 64-bit hash. Rows that differ only in a final bigint key never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) * 2.0**-53


def uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniform random value in [0, 1)."""
    return hash_to_uniform(keyed_hash(seed, salt, *keys))


def uniform_index(count: int, seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniform random integer in 0..count-1."""
    return (uniform(seed, salt, *keys) * count).cast("int")


def uniform_vector(length: int, seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return an array of independent uniform random values in [0, 1)."""
    if length < 1:
        raise ValueError("length must be positive")
    indices = sequence(lit(0), lit(length - 1))
    return bind_once(
        keyed_hash(seed, salt, *keys),
        lambda row_hash: transform(
            indices, lambda i: hash_to_uniform(xxhash64(row_hash, i))
        ),
    )


def dropout(
    features: ColumnOrName,
    id_col: ColumnOrName,
    rate: float,
    seed: int,
    epoch: Column | int,
) -> Column:
    """Zero each feature with probability `rate` and divide the rest by `1 - rate`.

    This preserves each feature's expected value, so inference needs no rescaling.
    """
    if not 0 <= rate < 1:
        raise ValueError("rate must lie in [0, 1)")

    def apply_dropout(row_hash: Column) -> Column:
        def drop_or_scale(value: Column, i: Column) -> Column:
            is_dropped = (value != 0) & (hash_to_uniform(xxhash64(row_hash, i)) < rate)
            return when(is_dropped, 0.0).otherwise(value / (1 - rate))

        return transform(features, drop_or_scale)

    return bind_once(
        keyed_hash(seed, "dropout", lit(epoch), as_column(id_col)), apply_dropout
    )
