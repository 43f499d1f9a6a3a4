"""Pack document pieces into training sequences with sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by their remaining capacity, or gap, and
places each piece so as to minimize the sum of the squared counts. This keeps gaps of all sizes
available, so most sequences are closed by a piece that fits exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import AtomicType, StructType

from tablelearn.functions.columns import quoted
from tablelearn.functions.draws import uniform
from tablelearn.llm.batches import offsets, releasing_memory
from tablelearn.llm.frames import temp_column_name
from tablelearn.llm.tokens import MAX_SEQUENCE_TOKENS

# Only a document's first piece can be short, so a task buffers about this many pieces in memory.
DOCUMENTS_PER_SHARD = 16384

# A shard skewed by duplicate rows is packed in chunks of this many short pieces.
MAX_HELD_PIECES = 4 * DOCUMENTS_PER_SHARD


def estimate_num_shards(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the number of shards to partition these documents' pieces into."""
    return max(1, math.ceil(docs.count() / documents_per_shard))


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each piece, in order, a zero-based sequence id. Ties go to the tightest fit."""
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = [[] for _ in gap_counts]
    assignments, n_sequences = [], 0
    for length in lengths.tolist():
        # One count falls by 1 and another rises by 1; full and unopened sequences are not counted.
        source_counts = gap_counts[length:]
        target_counts = gap_counts[: capacity + 1 - length]
        cost_delta = np.where(
            source_counts > 0, 2 * (target_counts - source_counts + 1), np.inf
        )
        cost_delta[-1] = 2 * target_counts[-1] + 1
        cost_delta[0] -= 1
        new_gap = int(cost_delta.argmin())
        if new_gap + length == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[new_gap + length].pop()
            gap_counts[new_gap + length] -= 1
        if new_gap:
            sequences_by_gap[new_gap].append(sequence_id)
            gap_counts[new_gap] += 1
        assignments.append(sequence_id)
    return np.array(assignments, np.int64)


def _pack_and_refine(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack the pieces, then repeatedly repack a shrinking subset of the least-filled sequences.

    The gaps that the algorithm keeps open are wasted space once the last piece has been placed.
    """
    sequence_ids = pack_sum_of_squares(lengths, capacity)
    sequence_lengths = np.bincount(sequence_ids, lengths)
    n_reopened = np.count_nonzero(sequence_lengths < capacity)
    while n_reopened > 1:
        reopened_ids = np.argsort(sequence_lengths, kind="stable")[:n_reopened]
        repack_mask = np.isin(sequence_ids, reopened_ids)
        repacked_ids = pack_sum_of_squares(lengths[repack_mask], capacity)
        if repacked_ids.max() < len(reopened_ids):
            sequence_ids[repack_mask] = reopened_ids[repacked_ids]
            _, sequence_ids = np.unique(sequence_ids, return_inverse=True)
            sequence_lengths = np.bincount(sequence_ids, lengths)
        n_reopened = n_reopened * 2 // 3
    return sequence_ids


def _buffer_pieces(
    batches: Iterator[pa.RecordBatch], max_tokens: int, max_held: int
) -> Iterator[pa.RecordBatch]:
    """Yield full-length pieces immediately and short pieces in chunks of up to `max_held`.

    The input must be sorted by descending length.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        lengths = batch["length"].fill_null(0).to_numpy()
        if ((lengths < 1) | (lengths > max_tokens)).any():
            raise ValueError(f"a piece must have between 1 and {max_tokens} tokens")
        if n_full := np.count_nonzero(lengths == max_tokens):
            yield batch[:n_full]
        remaining = batch[n_full:]
        while len(remaining):
            buffer.append(remaining[: max_held - n_buffered])
            remaining = remaining[len(buffer[-1]) :]
            n_buffered = n_buffered + len(buffer[-1])
            if n_buffered == max_held:
                chunk = pa.concat_batches(buffer)
                buffer = []
                n_buffered = 0
                yield chunk
    if buffer:
        chunk, buffer = pa.concat_batches(buffer), []
        yield chunk


def pack_pieces(
    pieces: DataFrame,
    shards: int,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    max_held: int = MAX_HELD_PIECES,
) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence, contiguous from 0.

    `pieces` has the id, `piece` and `length` columns from `tokenize_documents`. A single shuffle
    partitions them into `shards` by a hash of all scalar columns, so texts with duplicate or null
    ids are distributed too. Each shard is packed longest piece first, with ties broken by id,
    `piece` and that hash. The result does not depend on the input's partitioning or order. The
    pieces of each sequence are adjacent and in order, so a reader only has to concatenate their
    `ids`.

    A task buffers at most `max_held` short pieces. Beyond that, it packs them in consecutive
    chunks, which drops no pieces but leaves larger gaps.

    Other columns are preserved unless an added column has the same name. Duplicate rows and null
    ids are packed normally, and empty input gives empty output. A length that is null or outside
    [1, `max_tokens`] raises an error.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def add_placement(
        batch: pa.RecordBatch, local_ids: np.ndarray, offset: np.ndarray
    ) -> pa.RecordBatch:
        global_ids = local_ids * shards + TaskContext.get().partitionId()
        batch = batch.append_column("sequence_id", pa.array(global_ids))
        return batch.append_column("offset", pa.array(offset))

    @releasing_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for chunk in _buffer_pieces(batches, max_tokens, max_held):
            lengths = chunk["length"].to_numpy()
            is_full = lengths[0] == max_tokens
            local_ids = (
                np.arange(len(chunk))
                if is_full
                else _pack_and_refine(lengths, max_tokens)
            )
            order = np.argsort(local_ids, kind="stable")
            local_ids = n_sequences + local_ids[order]
            starts = offsets(lengths[order])[:-1]
            offset = starts - starts[np.searchsorted(local_ids, local_ids)]
            for indices in np.array_split(
                np.arange(len(order)), 1 + len(order) // 1024
            ):
                yield add_placement(
                    chunk.take(order[indices]), local_ids[indices], offset[indices]
                )
            n_sequences = local_ids[-1] + 1

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    scalar_cols = (
        field.name for field in pieces.schema if isinstance(field.dataType, AtomicType)
    )
    row_hash = uniform(0, "packing", *map(quoted, scalar_cols))
    return (
        pieces.repartitionById(shards, (row_hash * shards).cast("int"))
        .sortWithinPartitions(desc("length"), id_col, "piece", row_hash)
        # Use temporary names: `mapInArrow` rejects some names, and columns are matched by position.
        .toDF(
            *(
                name if name == "length" else temp_column_name()
                for name in pieces.columns
            )
        )
        .mapInArrow(pack_partition, schema)
    )
