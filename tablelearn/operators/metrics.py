"""Count, accuracy and loss metrics, grouped by the `by` columns.

Rows with a null label or prediction are not scored. All metrics use partial aggregation within
each partition, so skewed groups add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tablelearn.functions.columns import ColumnOrName, as_column
from tablelearn.functions.scores import logit_loss, one_hot_loss, probability_loss


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows in each group as `n_rows`."""
    return df.groupBy(*by).agg(count("*").alias("n_rows"))


def class_count(
    df: DataFrame, label_col: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` and the count, exact distinct count and maximum of non-negative labels."""
    valid_label = when(col(label_col) >= 0, col(label_col)).alias("_class")
    class_counts_df = row_count(df.select(*by, valid_label), [*by, "_class"])
    labelled_count = when(col("_class").isNotNull(), col("n_rows"))
    return class_counts_df.groupBy(*by).agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        zeroifnull(F.sum(labelled_count)).alias("n_labelled"),
        count("_class").alias("n_classes"),
        F.max("_class").alias("max_label"),
    )


def accuracy_aggregates(is_correct: ColumnOrName) -> list[Column]:
    """Build the `n_scored`, `n_correct` and `accuracy` aggregates for a boolean column."""
    n_scored = count(is_correct)
    n_correct = count_if(as_column(is_correct))
    ratio = try_divide(n_correct, n_scored)
    return [
        n_scored.alias("n_scored"),
        n_correct.alias("n_correct"),
        ratio.alias("accuracy"),
    ]


def accuracy(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_scored`, `n_correct` and `accuracy`, which is null if no rows were scored."""
    return df.groupBy(*by).agg(
        *accuracy_aggregates(col(label_col) == col(prediction_col))
    )


def cross_entropy(
    df: DataFrame,
    scores_col: str,
    label_col: str = "label",
    from_logits: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_scored` and `mean_loss` of logits or probabilities for index or one-hot labels."""
    if isinstance(df.schema[label_col].dataType, ArrayType):
        loss = one_hot_loss(scores_col, label_col, from_logits)
    else:
        loss = (logit_loss if from_logits else probability_loss)(scores_col, label_col)
    losses = df.select(*by, loss.alias("_loss")).groupBy(*by)
    return losses.agg(count("_loss").alias("n_scored"), avg("_loss").alias("mean_loss"))


def mean_squared_error(
    df: DataFrame,
    target_col: str = "target",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_scored`, `n_skipped` and `mse`."""
    error = col(target_col).cast("double") - col(prediction_col)
    errors = df.select(*by, error.alias("_error")).groupBy(*by)
    return errors.agg(
        count("_error").alias("n_scored"),
        count_if(isnull("_error")).alias("n_skipped"),
        avg(col("_error") * col("_error")).alias("mse"),
    )


def _aggregate_per_batch(
    df: DataFrame, loss_col: str, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    loss_aggs = F.sum(loss_col).alias("_loss_sum"), count(loss_col).alias("_n_losses")
    batch_mean = try_divide("_loss_sum", "_n_losses")
    return (
        df.groupBy(*keys)
        .agg(*loss_aggs, *extra_aggs)
        .withColumn("_batch_loss", batch_mean)
    )


def epoch_loss(
    df: DataFrame,
    loss_col: str = "loss",
    batch_col: str = "batch_no",
    by: Sequence[str] = ("epoch",),
) -> DataFrame:
    """Compute the mean of per-batch losses, as a training loop reports it, and the per-row mean.

    The two differ when batch sizes are unequal.
    """
    batches_df = _aggregate_per_batch(df, loss_col, [*by, batch_col])
    return batches_df.groupBy(*by).agg(
        count("_batch_loss").alias("n_batches"),
        avg("_batch_loss").alias("batch_mean_loss"),
        try_divide(F.sum("_loss_sum"), F.sum("_n_losses")).alias("row_mean_loss"),
    )


def metrics_report(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format each epoch's losses to four decimals and its validation accuracy as a percentage.

    `scored_df` must have `epoch`, `phase` ('train' or 'validation'), `batch_no`, `loss` and `hit`.
    """

    def when_phase(phase: str, column: str) -> Column:
        return when(col("phase") == phase, col(column))

    batches_df = _aggregate_per_batch(
        scored_df,
        "loss",
        [*by, "epoch", "phase", "batch_no"],
        *accuracy_aggregates("hit"),
    )
    n_correct, n_scored = (
        F.sum(when_phase("validation", name)) for name in ("n_correct", "n_scored")
    )
    epochs_df = batches_df.groupBy(*by, "epoch").agg(
        avg(when_phase("train", "_batch_loss")).alias("train_loss"),
        avg(when_phase("validation", "_batch_loss")).alias("val_loss"),
        try_divide(100 * n_correct, n_scored).alias("percent"),
    )
    last_epoch = F.max("epoch").over(Window.partitionBy(*by))
    return epochs_df.select(
        *by,
        "epoch",
        format_string("Epoch %d/%d", "epoch", last_epoch).alias("heading"),
        expr("format_number(train_loss, '0.0000')").alias("train_loss"),
        expr("format_number(val_loss, '0.0000')").alias("val_loss"),
        expr("format_number(percent, '0.00') || '%'").alias("val_accuracy"),
    )


def confusion_matrix(
    df: DataFrame,
    n_classes: int,
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute `n_rows` and per-label `share` for every label/prediction pair, including zeros."""
    keys = [label_col, prediction_col]
    empty_cells_df = df.sparkSession.range(
        0, n_classes**2, numPartitions=1
    ).selectExpr(f"int(id div {n_classes:d})", f"int(id % {n_classes:d})", "0L")
    cells_df = df.select(*keys, lit(1).alias("n_rows")).union(empty_cells_df)
    label_total = F.sum("n_rows").over(Window.partitionBy(label_col))
    return (
        cells_df.groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("share", try_divide("n_rows", label_total))
    )
