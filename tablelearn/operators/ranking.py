"""Global row numbering without moving all rows to a single partition.

Rows are range-partitioned into buckets of similar size. A row's position is the number of rows in
preceding buckets plus its index within its own bucket. Only one count per bucket is collected to
the driver, and the number of buckets scales with the cluster rather than the data.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from tablelearn.functions.columns import array_literal
from tablelearn.session import parallelism

MAX_BUCKETS = 1 << 16
KEY, BUCKET = "_rank_key", "_rank_bucket"


@dataclass(frozen=True)
class Ranking:
    """Bucketed rows with a unique sort key, and the start offset of each bucket."""

    rows: DataFrame
    starts: list[int]

    @classmethod
    def count(cls, df: DataFrame, n_buckets: int) -> "Ranking":
        """Build a ranking by counting the rows in each of the buckets 0..n_buckets-1."""
        sizes = dict(df.groupBy(BUCKET).count().collect())
        return cls(
            df, list(accumulate((sizes.get(b, 0) for b in range(n_buckets)), initial=0))
        )

    @property
    def total(self) -> int:
        """The total number of rows."""
        return self.starts[-1]

    def _bucket_of(self, position: int) -> int:
        return bisect_right(self.starts, position) - 1

    def numbered(
        self, output_col: str = "position", spans: Iterable[range] | None = None
    ) -> DataFrame:
        """Return the rows with their zero-based position in `output_col`.

        If `spans` is given, only buckets overlapping those ranges are shuffled and returned.
        """
        return self._numbered(output_col, spans).drop(KEY, BUCKET)

    def _numbered(self, output_col: str, spans: Iterable[range] | None) -> DataFrame:
        df = self.rows
        if spans is not None:
            bucket_mask = [False] * (len(self.starts) - 1)
            for span in filter(None, spans):
                for bucket in range(
                    self._bucket_of(span[0]), self._bucket_of(span[-1]) + 1
                ):
                    bucket_mask[bucket] = True
            df = df.where(array_literal(bucket_mask, "boolean")[col(BUCKET)])
        row_number = F.row_number().over(Window.partitionBy(BUCKET).orderBy(KEY))
        return df.withColumn(
            output_col, array_literal(self.starts, "long")[col(BUCKET)] + row_number - 1
        )

    def keys_at(self, positions: Sequence[int]) -> list[int | None]:
        """Collect the sort keys at a small number of positions, with None for any out of range."""
        valid_positions = [
            position for position in positions if 0 <= position < self.total
        ]
        numbered_df = self._numbered(
            "_position", [range(position, position + 1) for position in valid_positions]
        )
        key_by_position = dict(
            numbered_df.where(col("_position").isin(valid_positions))
            .select("_position", KEY)
            .collect()
        )
        return [key_by_position.get(position) for position in positions]


def _bucket_count(df: DataFrame) -> int:
    """Return a power-of-two bucket count that gives each shuffle task a few buckets."""
    spark = df.sparkSession
    n_tasks = max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(MAX_BUCKETS, 1 << (4 * n_tasks - 1).bit_length())


def rank_by(
    df: DataFrame, order_col: str, reference_df: DataFrame | None = None
) -> Ranking:
    """Rank rows by a unique, non-null numeric column, even if its distribution is skewed.

    Bucket boundaries are approximate quantiles, which only affect load balancing. They are computed
    from `reference_df` if given: a table with a similar distribution that is cheaper to scan, such
    as `df` before validation.
    """
    n_buckets = _bucket_count(df)
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    bounds = (df if reference_df is None else reference_df).approxQuantile(
        order_col, probabilities, 0.25 / n_buckets
    )
    splits = [float("-inf"), *sorted(set(bounds) or {0.0}), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol=BUCKET
    ).transform(df)
    keyed_df = bucketed_df.withColumns(
        {KEY: col(order_col), BUCKET: col(BUCKET).cast("int")}
    )
    return Ranking.count(keyed_df, len(splits) - 1)


def rank_by_hash(
    df: DataFrame,
    hash_key: Column,
    group_index: Column | None = None,
    n_groups: int = 1,
) -> Ranking:
    """Rank rows by a 64-bit hash, whose leading bits give balanced buckets without sampling.

    If `group_index` (in 0..n_groups-1) is given, rows are ordered by it first, then by the hash.
    """
    n_buckets = _bucket_count(df)
    while n_buckets > 2 and n_buckets * n_groups > 16 * MAX_BUCKETS:
        n_buckets //= 2
    bucket = shiftright(KEY, 65 - n_buckets.bit_length()) + n_buckets // 2
    if group_index is not None:
        bucket += group_index * n_buckets
    keyed_df = df.withColumn(KEY, hash_key).withColumn(BUCKET, bucket.cast("int"))
    return Ranking.count(keyed_df, n_buckets * n_groups)


def is_at_most(key: Column, cutoff: int | None) -> Column:
    """Build the predicate `key <= cutoff`; a cutoff of None matches no rows."""
    return lit(False) if cutoff is None else key <= cutoff
