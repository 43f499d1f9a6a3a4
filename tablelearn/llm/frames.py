"""DataFrame helpers shared by several operators, using only built-in Spark functions."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    xxhash64,
)

from tablelearn.functions.columns import ColumnOrName
from tablelearn.functions.draws import uniform


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name.

    The struct is passed through a generator so that Spark evaluates it once per row, regardless of
    how many downstream filters and projections reference its fields.
    """
    rename_map = {
        temp_column_name(): name
        for name in df.select(struct_col).schema[0].dataType.names
    }
    expanded = df.select("*", inline(array(struct_col)).alias(*rename_map))
    return expanded.drop(*rename_map.values()).withColumnsRenamed(rename_map)


def bounded_sample(
    df: DataFrame, max_rows: int, key: ColumnOrName, seed: int = 0
) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `key`, keeping all rows if they fit the limit."""
    random_value = uniform(seed, "sample", key)
    # Pre-filter so that the input to the final sort stays close to the sample size.
    fraction = (max_rows + 6 * max_rows**0.5) / max(1, df.count())
    return df.where(random_value < fraction).orderBy(random_value).limit(max_rows)


def allocate_quotas[K](sizes: Mapping[K, int], total: int) -> dict[K, int]:
    """Split `total` evenly among groups, reallocating small groups' unused quota to larger ones."""
    quotas = {}
    for group in sorted(sizes, key=lambda group: (sizes[group], group)):
        quotas[group] = min(sizes[group], total // (len(sizes) - len(quotas)))
        total -= quotas[group]
    return quotas


class SaltedGroups:
    """Joins per-group aggregates back to their rows, using salting to avoid skew on large groups.

    Rows are salted by a hash of `salt_by`. Groups are partially aggregated within partitions and
    record which salts they contain; each aggregate row is then replicated to only those salts.
    Keys must not be null.
    """

    def __init__(self, rows: DataFrame, key: str, salt_by: ColumnOrName):
        n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.key, self.salt = key, temp_column_name()
        self.rows = rows.withColumn(self.salt, pmod(xxhash64(salt_by), lit(n_salts)))

    def agg(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. The result may be filtered or extended before `attach`."""
        salts = collect_set(self.salt).alias(self.salt)
        return self.rows.groupBy(self.key).agg(*aggregates, salts)

    def attach(self, aggregated: DataFrame) -> DataFrame:
        """Inner join the rows to their group's aggregates on the key and salt."""
        replicated = aggregated.withColumn(self.salt, explode(self.salt))
        return self.rows.join(replicated, [self.key, self.salt]).drop(self.salt)
