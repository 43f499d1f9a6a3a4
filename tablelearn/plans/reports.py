"""Console output helpers for jobs."""

from pyspark.sql import DataFrame

from tablelearn.operators.features import select_prediction_columns, preview
from tablelearn.training.recipes import EpochResult


def _format_metric(value: float | None, format_spec: str) -> str:
    return "n/a" if value is None else format(value, format_spec)


def show_predictions(scored_df: DataFrame, n_rows: int = 10) -> None:
    """Print the features, label and prediction for up to `n_rows` rows."""
    preview(select_prediction_columns(scored_df), n_rows).show(n_rows)


def report_accuracy(accuracy: float | None) -> None:
    """Print the test accuracy as a percentage with two decimals."""
    print(f"Test accuracy: {_format_metric(accuracy, '.2%')}")


def report_epoch(epoch_result: EpochResult, total_epochs: int) -> None:
    """Print an epoch's losses to four decimals and its validation accuracy to two."""
    print(
        f"Epoch {epoch_result.epoch}/{total_epochs}: "
        f"train loss {_format_metric(epoch_result.train.mean_loss, '.4f')}, "
        f"validation loss {_format_metric(epoch_result.validation.mean_loss, '.4f')}, "
        f"validation accuracy {_format_metric(epoch_result.validation.accuracy, '.2%')}"
    )
