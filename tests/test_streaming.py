"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablelearn import storage
from tablelearn.plans import streams, streams_sql
from tablelearn.sources import tables as input_tables
from tablelearn.sources.models import load_weights
from tablelearn.sources.tables import input_path, create_small_df
from tablelearn.streaming.ingest import LATEST_RECORD_UPSERT
from tablelearn.streaming.sinks import Upsert, append_batch, read_appended
from tests import brute_force
from tests.builders import make_edge_case_archives, write_files
from tests.comparing import assert_matches_sql, assert_rows_equal

SIMULATED_FAILURE_MESSAGE = "made-up stop"


@contextmanager
def stopped_at_write(number: int, finished: bool):
    """Inject and expect a failure at write `number`: after commit if `finished`, else before."""
    original_write_bytes = storage.write_bytes
    write_counter = count(1)

    def failing_write_bytes(*args):
        should_fail = next(write_counter) == number
        if finished or not should_fail:
            original_write_bytes(*args)
        if should_fail:
            raise OSError(SIMULATED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=SIMULATED_FAILURE_MESSAGE
    ):
        patch.setattr(storage, "write_bytes", failing_write_bytes)
        yield


def write_incremental_files(
    folder: str, table_name: str, landing_dir, sort_key, n_files: int
):
    """Split a sorted table into Parquet files, yielding the landing directory after each write."""
    landing_dir.mkdir()
    table = pq.read_table(input_path(folder, table_name)).sort_by(sort_key)
    for file_index, row_indices in enumerate(
        np.array_split(np.arange(table.num_rows), n_files)
    ):
        pq.write_table(table.take(row_indices), landing_dir / f"{file_index}.parquet")
        yield str(landing_dir)


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (streams.stream_feed_upsert, streams_sql.STREAM_FEED_UPSERT, "digit_feed"),
        (
            streams.stream_daily_accuracy,
            streams_sql.STREAM_DAILY_ACCURACY,
            "digit_feed",
        ),
        (streams.stream_epoch_metrics, streams_sql.STREAM_EPOCH_METRICS, "score_log"),
    ],
    ids=["upsert", "daily_accuracy", "epoch_metrics"],
)
def test_replay_after_failure_is_idempotent(spark, odd_dir, tmp_path, job, sql, table):
    output_dir = str(tmp_path / "output")
    file_writer = write_incremental_files(
        odd_dir, table, tmp_path / "landing", "label", 3
    )
    for finished in (False, True):
        with stopped_at_write(1, finished):
            job(spark, odd_dir, output_dir, next(file_writer))
    assert_matches_sql(job(spark, odd_dir, output_dir, next(file_writer)), sql, odd_dir)


def test_log_entries_are_deduplicated_across_runs(spark, odd_dir, tmp_path):
    score_log = pq.read_table(input_path(odd_dir, "score_log"))
    (tmp_path / "in").mkdir()
    for name, rows in {"first": score_log[::2], "again": score_log}.items():
        pq.write_table(rows, tmp_path / "in" / f"{name}.parquet")
        result_df = streams.stream_epoch_metrics(
            spark, odd_dir, f"{tmp_path}/out", f"{tmp_path}/in"
        )
    assert_matches_sql(result_df, streams_sql.STREAM_EPOCH_METRICS, odd_dir)


def test_feed_rows_are_scored_exactly_once_across_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(input_tables, "BATCH_BYTES_PER_CORE", 1)
    file_writer = write_incremental_files(
        odd_dir, "digit_feed", tmp_path / "landing", "arrived_at", 3
    )
    streams.stream_feed_scoring(spark, odd_dir, f"{tmp_path}/output", next(file_writer))
    *_, landing_dir = file_writer
    result_df = streams.stream_feed_scoring(
        spark, odd_dir, f"{tmp_path}/output", landing_dir
    )
    assert_matches_sql(result_df, streams_sql.STREAM_FEED_SCORING, odd_dir)
    assert (tmp_path / "output/checkpoint/commits/2").exists()


def test_upsert_keeps_highest_version_per_key(spark, tmp_path):
    batches = [[(1, 5), (2, 5)], [(1, 4)], [(2, 6), (3, 1)], [], [(3, 2), (3, 0)]]
    batch_dfs = [
        create_small_df(spark, rows, "key int, version int") for rows in batches
    ]
    upsert = Upsert(["key"], "version")
    folder = str(tmp_path)
    assert upsert.read(spark, folder, batch_dfs[0].schema).collect() == []
    for batch_id, batch_df in enumerate(batch_dfs):
        upsert.write(batch_df, batch_id, folder)
    upsert.write(batch_dfs[-1], len(batch_dfs) - 1, folder)
    assert sorted(upsert.read(spark, folder).collect()) == [(1, 5), (2, 6), (3, 2)]
    type_counts = Counter(
        version_dir.name.split("-")[1] for version_dir in tmp_path.glob("v*")
    )
    assert (
        type_counts.total() == len(batch_dfs)
        and type_counts["changes"]
        and type_counts["full"] > 1
    )


def test_read_appended_lists_committed_batches_without_exists_calls(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(3):
        append_batch(spark.range(batch_id, batch_id + 1), batch_id, str(tmp_path))
    monkeypatch.delattr(storage, "exists")
    assert sorted(read_appended(spark, str(tmp_path)).collect()) == [(0,), (1,), (2,)]


def test_commit_marker_applies_only_to_its_own_version(spark, tmp_path):
    write_files(tmp_path, {"v000001/_COMPLETE": b"", "_COMPLETE-v000002": b""})
    versions = storage.VersionedFolder(spark, tmp_path)
    with pytest.raises(
        OSError, match=SIMULATED_FAILURE_MESSAGE
    ), versions.new_version() as path:
        spark.range(1).write.parquet(path)
        raise OSError(SIMULATED_FAILURE_MESSAGE)
    assert [version.number for version in versions.newest_first()] == [1]


def test_feed_upsert_preserves_pixels_and_quarantines_invalid_rows(
    spark, odd_dir, tmp_path
):
    n_records = streams.stream_feed_upsert(spark, odd_dir, str(tmp_path)).count()
    valid_rows = brute_force.usable_feed(odd_dir)
    source_records = {
        (row["record_id"], row["label"], bytes(row["pixels"])) for row in valid_rows
    }
    stored_rows = LATEST_RECORD_UPSERT.read(spark, f"{tmp_path}/examples").collect()
    assert len(stored_rows) == n_records
    assert all(
        (row.record_id, row.label, bytes(row.pixels)) in source_records
        for row in stored_rows
    )
    n_rejected = read_appended(spark, f"{tmp_path}/rejected").count()
    assert n_rejected == len(brute_force.rows(odd_dir, "digit_feed")) - len(valid_rows)


def test_daily_updates_match_single_node_reference(spark, tables, tmp_path):
    expected, expected_weights = brute_force.daily_updates(tables)
    assert_rows_equal(
        streams.stream_model_updates(spark, tables, str(tmp_path)), expected
    )
    saved_weights = brute_force.flatten_layers(load_weights(spark, f"{tmp_path}/model"))
    assert np.allclose(
        np.concatenate(saved_weights, axis=None),
        np.concatenate(expected_weights, axis=None),
    )


def test_daily_updates_handle_out_of_order_single_file_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(input_tables, "BATCH_BYTES_PER_CORE", 1)
    *_, landing_dir = write_incremental_files(
        odd_dir, "digit_feed", tmp_path / "landing", "label", 3
    )
    result_df = streams.stream_model_updates(
        spark, odd_dir, f"{tmp_path}/output", landing_dir
    )
    assert_rows_equal(result_df, brute_force.daily_updates(odd_dir)[0])
    assert (tmp_path / "output/checkpoint/commits/2").exists()


def test_daily_updates_handle_failures_and_days_split_across_batches(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path / "output")
    file_writer = write_incremental_files(
        odd_dir, "digit_feed", tmp_path / "landing", "arrived_at", 3
    )
    streams.stream_model_updates(spark, odd_dir, output_dir, next(file_writer))
    *_, landing_dir = file_writer
    for finished in (False, True, False, True, True):
        with stopped_at_write(1, finished):
            streams.stream_model_updates(spark, odd_dir, output_dir, landing_dir)
    result_df = streams.stream_model_updates(spark, odd_dir, output_dir, landing_dir)
    assert_rows_equal(result_df, brute_force.daily_updates(odd_dir)[0])


def test_late_rows_for_finalized_day_are_quarantined(spark, odd_dir, tmp_path):
    [landing_dir] = write_incremental_files(
        odd_dir, "digit_feed", tmp_path / "landing", "arrived_at", 1
    )
    output_dir, (expected, _) = f"{tmp_path}/output", brute_force.daily_updates(odd_dir)
    streams.stream_model_updates(spark, odd_dir, output_dir, landing_dir)
    first_day, _, n_rows, *_ = expected[0]
    feed = pq.read_table(input_path(odd_dir, "digit_feed"))
    first_day_rows = feed.filter(
        [ts.date() == first_day for ts in feed["arrived_at"].to_pylist()]
    )
    pq.write_table(first_day_rows, tmp_path / "landing" / "late.parquet")
    for _ in range(2):
        assert_rows_equal(
            streams.stream_model_updates(spark, odd_dir, output_dir, landing_dir),
            expected,
        )
    late_rows = read_appended(spark, f"{output_dir}/late").collect()
    assert [row.day for row in late_rows] == [first_day] * n_rows


def compute_accuracy(rows) -> float:
    return np.mean([row.prediction == row.label for row in rows])


def test_online_network_retains_accuracy_after_incremental_updates(
    spark, data_dir, tmp_path
):
    def run_job():
        return streams.feed_online_network(
            spark, str(tmp_path), f"{tmp_path}/output"
        ).collect()

    landing_dir = tmp_path / "digit_feed.parquet"
    *_, baseline_rows = [
        run_job()
        for _ in write_incremental_files(
            data_dir, "digit_feed", landing_dir, "label", 2
        )
    ]
    assert compute_accuracy(baseline_rows) >= 0.7 and baseline_rows[
        0
    ].n_fed == 10 * len(baseline_rows)

    schema = pq.read_schema(input_path(data_dir, "digit_feed"))
    for file_index, record in enumerate(brute_force.usable_feed(data_dir)[:3]):
        pq.write_table(
            pa.Table.from_pylist([record], schema),
            landing_dir / f"late{file_index}.parquet",
        )
        rows = run_job()
    assert compute_accuracy(rows) > compute_accuracy(baseline_rows) - 0.01
    assert rows[0].n_fed == 10 * (len(baseline_rows) + 3)


def test_online_network_trains_on_each_valid_row_ten_times(spark, tables):
    rows = streams.feed_online_network(spark, tables).collect()
    valid_rows = brute_force.usable_feed(tables)
    assert sorted(row[:2] for row in rows) == sorted(
        (r["record_id"], r["label"]) for r in valid_rows
    )
    assert {row.n_fed for row in rows} == {10 * len(valid_rows)}
    if len(rows) >= 500:
        assert compute_accuracy(rows) >= 0.7


def test_each_archive_is_ingested_exactly_once(spark, odd_dir, tmp_path):
    archive_rows = brute_force.rows(odd_dir, "digit_archives")
    files = {f"digits_{row['archive_id']}.npz": row["content"] for row in archive_rows}
    output_dir = f"{tmp_path}/output"
    landing_dir = tmp_path / "landing"
    write_files(landing_dir, dict(list(files.items())[::2]))
    job_args = spark, odd_dir, output_dir, str(landing_dir), r"digits_(-?\d+)"
    with stopped_at_write(2, finished=True):
        streams.stream_archive_ingest(*job_args)
    write_files(landing_dir / "sent again", files)
    assert_rows_equal(
        streams.stream_archive_ingest(*job_args), brute_force.archive_summary(odd_dir)
    )

    statuses = [
        "empty" if content == b"" else content and name.split(":")[0]
        for name, content in make_edge_case_archives().items()
    ]
    expected = Counter(
        status for status in statuses + statuses[::2] if status not in ("ok", None)
    )
    ids_with_examples = {
        archive_id for archive_id, *_ in brute_force.archive_summary(odd_dir)
    }
    expected["repeated_id"] = sum(
        row["archive_id"] in ids_with_examples for row in archive_rows[::2]
    )
    rejected_rows = read_appended(spark, f"{output_dir}/rejected").collect()
    assert Counter(row.status for row in rejected_rows) == expected
