"""Convert examples between narrow (one feature array) and wide (scalar columns) layouts."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    greatest,
    lit,
    posexplode_outer,
)

from tablelearn.functions.arrays import columns_to_array, one_hot
from tablelearn.functions.columns import ColumnOrName, array_literal, as_column, quoted

# A classifier has one output per class, so exceeding this limit suggests the wrong label column.
MAX_CLASSES = 65536


def feature_array(df: DataFrame, features_col: str) -> Column:
    """Return the features column, converted to an array if it holds MLlib vectors."""
    features = col(features_col)
    is_vector = isinstance(df.schema[features_col].dataType, VectorUDT)
    return vector_to_array(features) if is_vector else features


def to_labeled_vectors(
    df: DataFrame, id_col: str, features_col: str, label_col: str
) -> DataFrame:
    """Any table of vectors as `id long, features array<double>, label int`."""
    return df.select(
        col(id_col).cast("long").alias("id"),
        feature_array(df, features_col).cast("array<double>").alias("features"),
        col(label_col).cast("int").alias("label"),
    )


def to_wide(df: DataFrame, layout: Mapping[str, Sequence[str]]) -> DataFrame:
    """Expand each array column in `layout` into scalar columns with the listed names.

    Positions past the end of an array are null.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in layout]
    element_exprs = [
        f"get({quoted(array_col)}, {position}) AS {quoted(name)}"
        for array_col, names in layout.items()
        for position, name in enumerate(names)
    ]
    return df.selectExpr(*passthrough_cols, *element_exprs)


def assemble_features(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Combine the given scalar columns into a new array column, in the order listed."""
    return df.withColumn(output_col, columns_to_array(columns))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per listed numeric column, with `n_rows`, `n_nonzero` and `total`.

    Unpivoting first requires only three aggregates in total, instead of three per column.
    """
    # Spark only generates code for the unpivot when its input is narrow. `posexplode_outer` avoids
    # an empty-array check, which would build the array a second time.
    narrow_df = df.select(columns_to_array(columns).alias("row"))
    unpivoted_df = narrow_df.select(
        posexplode_outer("row").alias("index", "value"), lit(1).alias("rows")
    )
    # Add a placeholder row per column so that every column is reported even for empty input.
    indices_df = df.sparkSession.range(0, len(columns), numPartitions=1)
    by_column = unpivoted_df.union(indices_df.selectExpr("int(id)", "0d", "0")).groupBy(
        "index"
    )
    profile_df = by_column.agg(
        F.sum("rows").alias("n_rows"),
        count_if(col("value") != 0).alias("n_nonzero"),
        F.sum("value").alias("total"),
    )
    column_name = array_literal(list(columns), "string")[col("index")]
    return profile_df.select(
        column_name.alias("column_name"), "n_rows", "n_nonzero", "total"
    )


def fit_label_depth(
    df: DataFrame, label_col: str = "label", max_depth: int = MAX_CLASSES
) -> int:
    """Return the one-hot depth: the highest non-negative label plus one, or 0 if there is none.

    Raises ValueError if the depth exceeds `max_depth`; filter out known invalid labels first.
    """
    depth = 1 + df.agg(greatest(F.max(label_col), lit(-1))).first()[0]
    if depth > max_depth:
        raise ValueError(
            f"{label_col} holds the label {depth - 1}, but max_depth is {max_depth}"
        )
    return depth


def encode_labels(
    df: DataFrame,
    label_col: str = "label",
    fit_on: DataFrame | None = None,
    drop_last: bool = False,
    max_depth: int = MAX_CLASSES,
) -> DataFrame:
    """Add the one-hot `encoded` label and its `depth`, fitted on `fit_on` (`df` by default).

    Null, negative and out-of-range labels are encoded as null.
    """
    depth = fit_label_depth(df if fit_on is None else fit_on, label_col, max_depth)
    encoded = one_hot(label_col, depth, outside="null")
    if drop_last:
        encoded = F.slice(encoded, 1, max(0, depth - 1))
    return df.withColumns({"depth": lit(depth), "encoded": encoded})


class LabelIndex:
    """Maps a DataFrame's distinct labels to 0-based indices in ascending order, with their counts.

    Labels are integers or strings; strings are sorted by code point.
    """

    def __init__(self, df: DataFrame, label_col: str = "label"):
        labeled_df = df.where(col(label_col).isNotNull())
        label_counts = labeled_df.groupBy(label_col).count().take(MAX_CLASSES + 1)
        if len(label_counts) > MAX_CLASSES:
            raise ValueError(
                f"{label_col} holds more than {MAX_CLASSES} different labels"
            )
        self.counts: dict[int | str, int] = dict(sorted(label_counts))
        self.labels = list(self.counts)
        self._known = array_literal(
            self.labels, df.schema[label_col].dataType.simpleString()
        )

    def __len__(self) -> int:
        return len(self.labels)

    def index_of(self, label: ColumnOrName) -> Column:
        """Return the index of a label."""
        position = array_position(self._known, as_column(label))
        return (position - 1).cast("int")

    def label_at(self, index: ColumnOrName) -> Column:
        """Return the label at an index."""
        return self._known[as_column(index)]


def select_prediction_columns(
    df: DataFrame, columns: Sequence[str] = ("features", "label", "prediction")
) -> DataFrame:
    """Select the listed columns, skipping missing ones such as `label` in unlabeled data."""
    return df.select(*[name for name in columns if name in df.columns])


def preview(
    df: DataFrame, n: int = 10, order_by: ColumnOrName | None = None
) -> DataFrame:
    """Return any `n` rows without a full scan, or the first `n` by `order_by` for repeatability."""
    return (df if order_by is None else df.orderBy(order_by)).limit(n)
