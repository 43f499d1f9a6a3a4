"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pyarrow.parquet as pq
import pytest

from tablelearn.plans import features, photos, run_logs, sampling, scoring
from tablelearn.session import (
    parallelism,
    get_num_partitions,
    repartition_across_cores,
    temporary_defaults,
)
from tests.builders import make_noise, png, write_table


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain_job(job) -> str:
        result_df = job(spark, odd_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        features.hidden_activations,
        features.wide_assemble_features,
        features.feed_parse_records,
        sampling.seeded_holdout_split,
        sampling.exact_size_split,
        scoring.prediction_preview,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_non_vectorized_udfs(plan_of, job):
    assert not re.search("Exchange|BatchEvalPython", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        sampling.train_head_slice,
        sampling.ordered_batches,
        sampling.shuffled_epoch_batches,
        sampling.capped_epoch_replay,
        run_logs.epoch_metrics_report,
        run_logs.writer_accuracy,
        run_logs.worst_prediction_preview,
    ],
)
def test_ranking_and_reports_stay_parallel_and_in_the_jvm(plan_of, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan_of(job)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(sampling.train_head_slice)
    assert "EqualTo(split,train)" in plan and "image:" not in plan
    plan = plan_of(run_logs.writer_accuracy)
    assert "EqualTo(phase,validation)" in plan and "image:" not in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(run_logs.worst_prediction_preview)
    )


@pytest.mark.parametrize("splits_per_core", [1, 2])
def test_repartitions_only_when_input_has_too_few_partitions(spark, splits_per_core):
    min_partitions = splits_per_core * parallelism(spark)
    large_df = spark.range(0, 100, 1, min_partitions)
    small_df = spark.range(0, 100, 1, min_partitions - 1)
    assert repartition_across_cores(large_df, "id", splits_per_core) is large_df
    assert get_num_partitions(
        repartition_across_cores(small_df, "id", splits_per_core)
    ) == parallelism(spark)


def test_temporary_defaults_do_not_override_session_config(spark):
    with temporary_defaults(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_tensors_are_written_in_bounded_row_groups(spark, data_dir, tmp_path):
    rows = [
        (i, "train", "a/b.png", png(make_noise(1, 1, 3)), 0)
        for i in range(80 * parallelism(spark))
    ]
    write_table(tmp_path, data_dir, "plant_photos", rows)
    photos.photo_tensor_table(spark, str(tmp_path), f"{tmp_path}/output")
    footers = [
        pq.read_metadata(path) for path in tmp_path.glob("output/tensors/*/*.parquet")
    ]
    sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(sizes) == len(rows) and max(sizes) <= 64
