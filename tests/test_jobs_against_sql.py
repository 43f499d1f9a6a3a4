"""Test every job that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from tablelearn.plans import (
    continued_training,
    continued_training_sql,
    features,
    features_sql,
    run_logs,
    run_logs_sql,
    sampling,
    sampling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    continued_training.network_save_overwrite: continued_training_sql.NETWORK_SAVE_OVERWRITE,
    features.digits_to_wide: features_sql.DIGITS_TO_WIDE,
    features.wide_assemble_features: features_sql.WIDE_ASSEMBLE_FEATURES,
    features.feed_parse_records: features_sql.FEED_PARSE_RECORDS,
    features.fitted_label_encoding: features_sql.FITTED_LABEL_ENCODING,
    features.hidden_activations: features_sql.HIDDEN_ACTIVATIONS,
    features.user_function_map: features_sql.USER_FUNCTION_MAP,
    run_logs.logit_probabilities: run_logs_sql.LOGIT_PROBABILITIES,
    run_logs.epoch_accuracy: run_logs_sql.EPOCH_ACCURACY,
    run_logs.run_cross_entropy: run_logs_sql.RUN_CROSS_ENTROPY,
    run_logs.epoch_batch_loss: run_logs_sql.EPOCH_BATCH_LOSS,
    run_logs.epoch_metrics_report: run_logs_sql.EPOCH_METRICS_REPORT,
    run_logs.writer_accuracy: run_logs_sql.WRITER_ACCURACY,
    run_logs.best_epoch_per_run: run_logs_sql.BEST_EPOCH_PER_RUN,
    run_logs.worst_prediction_preview: run_logs_sql.WORST_PREDICTION_PREVIEW,
    sampling.train_head_slice: sampling_sql.TRAIN_HEAD_SLICE,
    sampling.ordered_batches: sampling_sql.ORDERED_BATCHES,
    scoring.logistic_batch_scoring: scoring_sql.LOGISTIC_BATCH_SCORING,
    scoring.network_batch_scoring: scoring_sql.NETWORK_BATCH_SCORING,
    scoring.prediction_preview: scoring_sql.PREDICTION_PREVIEW,
    scoring.class_confusion: scoring_sql.CLASS_CONFUSION,
    scoring.stored_model_comparison: scoring_sql.STORED_MODEL_COMPARISON,
    scoring.one_hot_cross_entropy: scoring_sql.ONE_HOT_CROSS_ENTROPY,
    scoring.line_squared_error: scoring_sql.LINE_SQUARED_ERROR,
    scoring.line_batch_scoring: scoring_sql.LINE_BATCH_SCORING,
    streams.stream_feed_scoring: streams_sql.STREAM_FEED_SCORING,
    streams.stream_daily_accuracy: streams_sql.STREAM_DAILY_ACCURACY,
    streams.stream_epoch_metrics: streams_sql.STREAM_EPOCH_METRICS,
    streams.stream_feed_upsert: streams_sql.STREAM_FEED_UPSERT,
}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, folder):
    input_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, input_dir), SQL_BY_JOB[job], input_dir)
