"""Snapshots of training state, so that a run can be interrupted at any time and resumed later."""

import dataclasses
import json
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tablelearn.arrow import matrix_to_list_array
from tablelearn.networks.adam import Adam
from tablelearn.networks.layers import Dense, Dropout, MeanPool, Patches, Rescale
from tablelearn.networks.network import Network
from tablelearn.sources.models import write_small_table
from tablelearn.storage import VersionedFolder
from tablelearn.training.examples import HeldExamples
from tablelearn.training.passes import Tally, evaluate
from tablelearn.training.synchronous import TrainingState, train_on_batches

LAYER_TYPES = {
    layer_type.__name__: layer_type
    for layer_type in (Dense, Dropout, MeanPool, Patches, Rescale)
}


class Snapshot(NamedTuple):
    """A network, additional parameter-sized vectors, and JSON-serializable metadata (`notes`)."""

    network: Network
    vectors: dict[str, np.ndarray]
    notes: dict[str, Any]

    @classmethod
    def of(
        cls, state: TrainingState, notes: dict[str, Any], **vectors: np.ndarray
    ) -> "Snapshot":
        """Create a snapshot that includes the optimizer's moments and step count."""
        moments = {"first_moment": state.adam.first, "second_moment": state.adam.second}
        return cls(
            state.network, moments | vectors, notes | {"steps": state.adam.steps}
        )

    def training_state(self) -> TrainingState:
        """Restore the training state that was passed to `of`."""
        moments = self.vectors["first_moment"], self.vectors["second_moment"]
        return TrainingState(self.network, Adam(*moments, self.notes["steps"]))


class SnapshotStore:
    """A versioned folder of snapshots. Partially written snapshots are never loaded."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)

    def save(self, snapshot: Snapshot, tag: str) -> None:
        """Write a new snapshot, with `tag` as a human-readable label in its folder name."""
        network, vectors, notes = snapshot
        layer_specs = [
            [type(layer).__name__, dataclasses.asdict(layer)]
            for layer in network.layers
        ]
        if unsupported_types := {name for name, _ in layer_specs} - set(LAYER_TYPES):
            raise ValueError(
                f"a snapshot cannot hold layers of type {', '.join(sorted(unsupported_types))}"
            )
        arrays = {"parameters": network.parameters} | vectors
        columns = {
            name: matrix_to_list_array(values[None]) for name, values in arrays.items()
        }
        table = pa.table(
            columns
            | {"layers": [json.dumps(layer_specs)], "notes": [json.dumps(notes)]}
        )
        with self._versions.new_version(tag) as path:
            write_small_table(self._spark, table, path)

    def latest(self) -> Snapshot | None:
        """Load the latest complete snapshot, or return None if there is none."""
        version = self._versions.newest()
        if version is None:
            return None
        table = self._spark.read.parquet(version.path).toArrow()
        row = {name: table[name][0] for name in table.column_names}
        layer_specs, notes = (
            json.loads(row.pop(name).as_py()) for name in ("layers", "notes")
        )
        layers = tuple(LAYER_TYPES[name](**fields) for name, fields in layer_specs)
        vectors = {name: cell.values.to_numpy() for name, cell in row.items()}
        return Snapshot(Network(layers, vectors.pop("parameters")), vectors, notes)


def train_resumably(
    store: SnapshotStore,
    train_examples: HeldExamples,
    validation_examples: HeldExamples,
    n_batches: int,
    until_epoch: int,
    initial_network: Network | None = None,
) -> tuple[Network, list[Tally]]:
    """Train synchronously using the examples' `batch` column, saving a snapshot after every epoch.

    Resumes from the latest snapshot; `initial_network` is required only if the store is empty.
    Returns the network and the validation metrics per epoch, starting at epoch 0 (before training).
    """
    if snapshot := store.latest():
        state = snapshot.training_state()
        history = [Tally(*metrics) for metrics in snapshot.notes["history"]]
    elif initial_network is None:
        raise FileNotFoundError("there is no saved state to resume from")
    else:
        state = TrainingState.start(initial_network)
        history = [evaluate(initial_network, validation_examples)]
    for epoch in range(len(history), until_epoch + 1):
        state, _ = train_on_batches(state, train_examples, n_batches)
        history.append(evaluate(state.network, validation_examples))
        store.save(Snapshot.of(state, {"history": history}), f"epoch{epoch}")
    return state.network, history
