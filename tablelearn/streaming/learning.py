"""Online training of a network from a stream of examples.

Incoming examples are written to `examples` in bounded micro-batches. Each snapshot records the
current batch and the progress within it, so training resumes from that exact point after a restart.
"""

from collections import defaultdict
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablelearn.networks.adam import DEFAULT_LEARNING_RATE
from tablelearn.networks.network import Network
from tablelearn.session import cached
from tablelearn.sources.models import save_weights
from tablelearn.storage import VersionedFolder, join, list_folder
from tablelearn.streaming.sinks import (
    append_batch,
    get_batch_id,
    run_foreach_batch,
    read_appended,
)
from tablelearn.training.examples import HeldExamples, as_uncached_examples
from tablelearn.training.passes import Tally
from tablelearn.training.recipes import TrainingConfig
from tablelearn.training.snapshots import Snapshot, SnapshotStore
from tablelearn.training.synchronous import TrainingState, compute_mean_gradient

DAY_PARTITION_COL = "of_day"


class StreamFitResult(NamedTuple):
    """A trained network and the number of examples it processed, counted across all epochs."""

    network: Network
    n_fed: int


class _Course(NamedTuple):
    """Training progress after completing `epoch` over all micro-batches up to `batch`."""

    state: TrainingState
    n_fed: int = 0
    batch: int = -1
    epoch: int = 1

    def continued(
        self, shards: HeldExamples, config: TrainingConfig, batch_id: int, epoch: int
    ) -> "_Course":
        state, metrics = config.train_shards(self.state, shards, [epoch])
        return _Course(state, self.n_fed + metrics.n_rows, batch_id, epoch)

    def save(self, store: SnapshotStore) -> None:
        snapshot = Snapshot.of(self.state, {"course": self[1:]})
        store.save(snapshot, f"batch{self.batch}-epoch{self.epoch}")

    @classmethod
    def latest(cls, store: SnapshotStore) -> "_Course | None":
        snapshot = store.latest()
        return snapshot and cls(snapshot.training_state(), *snapshot.notes["course"])


def _train_remaining_epochs(
    online_progress: _Course,
    history_df: DataFrame,
    config: TrainingConfig,
    store: SnapshotStore,
) -> _Course:
    """Run the epochs after the first, each as a full pass over the stored examples."""
    saved_progress = _Course.latest(store)
    progress = (
        saved_progress
        if saved_progress and saved_progress.batch == online_progress.batch
        else online_progress
    )
    if progress.epoch >= config.epochs or not progress.n_fed:
        return progress
    with config.held_shards(history_df) as shards:
        for epoch in range(progress.epoch + 1, config.epochs + 1):
            progress = progress.continued(shards, config, online_progress.batch, epoch)
            progress.save(store)
    return progress


def fit_stream(
    examples: DataFrame, initial_network: Network, config: TrainingConfig, folder: str
) -> StreamFitResult:
    """Train on examples as they arrive, then replay all of them once the stream has caught up.

    The online pass is the first of `config.epochs`, and optimizer state carries across all epochs.
    A later run extends the first epoch with its new examples and reruns the remaining epochs from
    there, so every example is used equally often regardless of when it arrived. Snapshots are saved
    in `state` and `replay`, and the final weights in `model`.
    """
    if config.epochs < 1:
        raise ValueError("a stream is fed at least once")
    spark, examples_path = examples.sparkSession, join(folder, "examples")
    store = SnapshotStore(spark, join(folder, "state"))
    online_progress = _Course.latest(store) or _Course(
        TrainingState.start(initial_network.astype(config.precision))
    )

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal online_progress
        if batch_id <= online_progress.batch:
            return
        with cached(batch_df):
            append_batch(batch_df, batch_id, examples_path)
            with config.held_shards(batch_df) as shards:
                online_progress = online_progress.continued(shards, config, batch_id, 1)
        online_progress.save(store)

    run_foreach_batch(examples, train_batch, folder)
    history_df = read_appended(spark, examples_path, examples.schema)
    final_progress = _train_remaining_epochs(
        online_progress,
        history_df,
        config,
        SnapshotStore(spark, join(folder, "replay")),
    )
    save_weights(spark, final_progress.state.network, join(folder, "model"))
    return StreamFitResult(
        final_progress.state.network.astype(np.float64), final_progress.n_fed
    )


class DailyUpdate(NamedTuple):
    """Metrics for one daily update: the loss before it and the L2 norm of all parameters after it."""

    day: date
    step: int
    n_rows: int
    mean_loss: float
    weight_norm: float


@dataclass(frozen=True)
class _Ledger:
    """Training state as of the last closed day, plus the running totals for the open day."""

    state: TrainingState
    gradient_sum: np.ndarray
    tally: Tally = Tally()
    open_day: date | None = None
    updates: list[DailyUpdate] = field(default_factory=list)
    started_batch: int = -1
    finished_batch: int = -1

    def with_rows(
        self, day: date, metrics: Tally, mean_gradient: np.ndarray
    ) -> "_Ledger":
        """Return a copy with the metrics and gradient of new rows accumulated into the open day."""
        gradient_sum = self.gradient_sum + metrics.n_rows * mean_gradient
        return replace(
            self,
            open_day=day,
            tally=self.tally.plus(metrics),
            gradient_sum=gradient_sum,
        )

    def closed(self, learning_rate: float) -> "_Ledger":
        """Return a copy with the open day's gradient update applied and the running totals reset."""
        if self.open_day is None:
            return self
        n_rows = self.tally.n_rows
        loss = self.tally.mean_loss
        state = self.state.updated(self.gradient_sum / n_rows, learning_rate)
        norm = float(np.sqrt(np.square(state.network.parameters).sum()))
        updates = [
            *self.updates,
            DailyUpdate(self.open_day, state.adam.steps, n_rows, loss, norm),
        ]
        zeros = np.zeros_like(self.gradient_sum)
        return replace(
            self,
            state=state,
            gradient_sum=zeros,
            tally=Tally(),
            open_day=None,
            updates=updates,
        )

    def snapshot(self) -> Snapshot:
        metadata = {
            "tally": self.tally,
            "open_day": self.open_day and self.open_day.isoformat(),
            "updates": [(day.isoformat(), *metrics) for day, *metrics in self.updates],
            "batches": (self.started_batch, self.finished_batch),
        }
        return Snapshot.of(self.state, metadata, gradient_sum=self.gradient_sum)

    @classmethod
    def restore(cls, snapshot: Snapshot) -> "_Ledger":
        metadata = snapshot.notes
        return cls(
            snapshot.training_state(),
            snapshot.vectors["gradient_sum"],
            Tally(*metadata["tally"]),
            metadata["open_day"] and date.fromisoformat(metadata["open_day"]),
            [
                DailyUpdate(date.fromisoformat(day), *metrics)
                for day, *metrics in metadata["updates"]
            ],
            *metadata["batches"],
        )


def _list_folders_by_day(
    versions: VersionedFolder, after_batch: int, until_batch: int
) -> dict[date, list[str]]:
    """Return each day's partition paths for the batch ids in (`after_batch`, `until_batch`]."""
    paths_by_day = defaultdict(list)
    for version in takewhile(
        lambda version: get_batch_id(version) > after_batch, versions.newest_first()
    ):
        for name in (
            list_folder(versions.spark, version.path)
            if get_batch_id(version) <= until_batch
            else []
        ):
            column, _, day = name.partition("=")
            if column == DAY_PARTITION_COL:
                paths_by_day[date.fromisoformat(day)].append(join(version.path, name))
    return paths_by_day


def update_daily(
    examples: DataFrame,
    initial_network: Network,
    folder: str,
    learning_rate: float = DEFAULT_LEARNING_RATE,
) -> list[DailyUpdate]:
    """Apply one synchronous gradient update per `day` in a stream. `day` must not be null.

    Rows may arrive in any order. They are stored partitioned by day, and each new day is then read
    once. A day is closed and its update applied when a later day appears. Once the stream has caught
    up, the open day's update is also applied and the result is saved in `final_state` and `model`.
    That day stays open in `state`, so a later run can add to it. Rows for a day closed by an earlier
    run are quarantined in `late`.
    """
    spark = examples.sparkSession
    example_versions = VersionedFolder(spark, join(folder, "examples"))
    store = SnapshotStore(spark, join(folder, "state"))
    if snapshot := store.latest():
        progress = _Ledger.restore(snapshot)
    else:
        progress = _Ledger(
            TrainingState.start(initial_network),
            np.zeros_like(initial_network.parameters),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumn(DAY_PARTITION_COL, col("day"))
        append_batch(output_df, batch_id, example_versions.path, [DAY_PARTITION_COL])

    def read_partitions(paths: list[str]) -> DataFrame:
        return spark.read.schema(examples.schema).parquet(*paths)

    def process_pending_batches(progress: _Ledger, batch_id: int) -> _Ledger:
        paths_by_day = _list_folders_by_day(
            example_versions, progress.finished_batch, batch_id
        )
        days = sorted(paths_by_day)
        if batch_id == progress.started_batch:
            # Resuming an interrupted run: skip the days whose updates were already saved.
            days = [day for day in days if day > progress.updates[-1].day]
        elif late_days := [
            day for day in days if progress.open_day and day < progress.open_day
        ]:
            paths = [path for day in late_days for path in paths_by_day[day]]
            append_batch(read_partitions(paths), batch_id, join(folder, "late"))
            days = days[len(late_days) :]
        for day in days:
            if progress.open_day not in (None, day):
                progress = replace(progress, started_batch=batch_id).closed(
                    learning_rate
                )
                store.save(progress.snapshot(), f"step{len(progress.updates)}")
            day_examples = as_uncached_examples(read_partitions(paths_by_day[day]))
            progress = progress.with_rows(
                day, *compute_mean_gradient(progress.state.network, day_examples)
            )
        progress = replace(progress, finished_batch=batch_id)
        store.save(progress.snapshot(), f"batch{batch_id}")
        return progress

    run_foreach_batch(examples, write_batch, folder)
    for batch_id in (progress.started_batch, get_batch_id(example_versions.newest())):
        if batch_id > progress.finished_batch:
            progress = process_pending_batches(progress, batch_id)
    final_progress = progress.closed(learning_rate)
    SnapshotStore(spark, join(folder, "final_state")).save(
        final_progress.snapshot(), ""
    )
    save_weights(spark, final_progress.state.network, join(folder, "model"))
    return final_progress.updates
