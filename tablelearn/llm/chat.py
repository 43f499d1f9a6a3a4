"""Chat formatting: rebuild conversations from an event log and render them for training.

The event log has these columns:

- `conv_id`: the conversation ID.
- `seq`: the event order within the conversation, of any sortable type.
- `turn` and `message_id`: the position and ID of the message that the event applies to.
- `role` and `text`.
- `kind`, one of:
  - `message`, which starts a message with its initial text;
  - `delta`, which appends streamed text;
  - `edit`, which replaces the text in place;
  - `regenerate`, which restarts the message and discards all existing later turns, since they
    were based on the old text.

A turn is rendered as `### Role: text</turn>` followed by a newline. Every `##` and `</turn>` in a
role or text is backslash-escaped, so message content cannot inject a turn.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelearn.llm.batches import (
    MAX_SLICE_BYTES,
    chunk_by_size,
    split_batches_by_bytes,
)
from tablelearn.llm.text import text_or_empty

MESSAGE, DELTA, EDIT, REGENERATE = KINDS = "message", "delta", "edit", "regenerate"
MIN_TURN_NUMBER = -(2**63)

ROLE_TO_TITLE = {"system": "System", "user": "User", "assistant": "Assistant"}
TITLE_TO_ROLE = {title: role for role, title in ROLE_TO_TITLE.items()}
TURN_END = "</turn>\n"
CONTROL_PATTERN = re.compile(r"\\|#(?<=##)|/(?<=</)(?=turn>)")
ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
TURN_PATTERN = re.compile(r"### ((?:\\.|[^\\:])*): (.*?)" + TURN_END, re.DOTALL)

RENDERED_SCHEMA = (
    "part long, n_parts long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)


class Turn(NamedTuple):
    """The final state of a message after all events are applied."""

    role: str
    text: str


class Event(NamedTuple):
    """One row of the event log. `stamp` is a hash of its `seq`."""

    stamp: int
    turn: int
    message_id: object
    kind: str
    role: str | None
    text: str


@dataclass
class _MessageBuffer:
    role: str = ""
    pieces: list[str] = field(default_factory=list)


def escape(text: str) -> str:
    """Backslash-escape the chat template's control sequences in `text`."""
    return CONTROL_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Remove the escaping added by `escape`."""
    return ESCAPE_PATTERN.sub(r"\1", text)


def _format_role(role: str) -> str:
    if role in TITLE_TO_ROLE:
        return "\\" + role
    return ROLE_TO_TITLE.get(role) or escape(role).replace(":", "\\:")


def render_turns(
    turns: Iterable[Turn], loss_role: str = "assistant"
) -> tuple[str, list[tuple[int, int]]]:
    """Return the rendered text and the code point spans of the `loss_role` message bodies."""
    fragments, loss_spans, offset = [], [], 0
    for role, text in turns:
        header, body = f"### {_format_role(role)}: ", escape(text)
        fragments += header, body, TURN_END
        offset += len(header) + len(body)
        if role == loss_role:
            loss_spans.append((offset - len(body), offset))
        offset += len(TURN_END)
    return "".join(fragments), loss_spans


def parse_turns(rendered_text: str) -> list[Turn]:
    """Parse text produced by `render_turns` back into turns."""
    return [
        Turn(TITLE_TO_ROLE.get(title) or unescape(title), unescape(body))
        for title, body in TURN_PATTERN.findall(rendered_text)
    ]


def replay_events(events: Iterable[Event]) -> list[Turn]:
    """Apply events in order, skipping consecutive duplicates, and return the final messages."""
    buffers: dict[tuple, _MessageBuffer] = {}
    for event, _duplicates in groupby(events):
        if event.kind == REGENERATE:
            buffers = {
                key: buffer for key, buffer in buffers.items() if key[0] <= event.turn
            }
        buffer = buffers.setdefault((event.turn, event.message_id), _MessageBuffer())
        buffer.role = event.role or buffer.role
        if event.kind != DELTA:
            buffer.pieces.clear()
        buffer.pieces.append(event.text)
    messages = sorted(
        (key[0], buffer.role, "".join(buffer.pieces)) for key, buffer in buffers.items()
    )
    return [Turn(role, text) for _, role, text in messages]


def _group_events_by_part(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Partition and sort events by part, masking those an earlier part's regenerate discards."""
    turn = coalesce(col("turn").cast("long"), lit(MIN_TURN_NUMBER))
    valid_events = (
        events.where(col("conv_id").isNotNull() & col("kind").isin(*KINDS))
        .select(
            "conv_id", "seq", turn.alias("turn"), "message_id", "kind", "role", "text"
        )
        .withColumn("text", text_or_empty("text"))
        .withColumn("part", expr(f"greatest(turn, 0) div {turns_per_part:d}"))
    )
    conv_window = Window.partitionBy("conv_id")
    prior_parts_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_stats = (
        valid_events.groupBy("conv_id", "part")
        .agg(F.max(when(col("kind") == REGENERATE, col("seq"))).alias("regenerated"))
        .withColumn("n_parts", count("*").over(conv_window))
        .withColumn("regenerated", F.max("regenerated").over(prior_parts_window))
    )
    # Keep discarded events with a null `kind` so that their part still appears in the output.
    is_active = col("regenerated").isNull() | (col("seq") >= col("regenerated"))
    return (
        valid_events.repartition("conv_id", "part")
        .join(part_stats, ["conv_id", "part"], "left")
        .withColumns({"kind": when(is_active, col("kind")), "stamp": xxhash64("seq")})
        .sortWithinPartitions(
            "conv_id", "part", "seq", "turn", col("kind") == DELTA, *Event._fields[2:]
        )
        .select("conv_id", "part", "n_parts", *Event._fields)
    )


def format_conversations(
    events: DataFrame, turns_per_part: int = 256, loss_role: str = "assistant"
) -> DataFrame:
    """Replay an event log into final messages and render them, shuffling the text only once.

    Conversations are split into parts of `turns_per_part` turn numbers so that no task has to hold
    a very long one. The output has one row per `conv_id` and `part`, with the conversation's
    `n_parts` and the part's `n_turns`, `text` and `loss_spans`. Concatenating the parts in order
    gives the full conversation. Spans are end-exclusive code point offsets into the part's text.

    Rows with a null `conv_id` or an unknown or null `kind` are ignored, as are extra columns. A
    null text is treated as empty; a null role keeps the previous role, which is initially empty. A
    null `seq` or `turn` sorts first. Duplicate rows are treated as redeliveries and applied once.
    Ties on `seq` are broken by putting deltas last, then by content. Messages that share a turn are
    all kept, ordered by role and text. Empty input produces no rows.
    """
    schema = StructType(
        [events.schema["conv_id"], *StructType.fromDDL(RENDERED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches):
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, part_rows in groupby(iter_rows(batches), lambda row: row[:3]):
            part_events = (Event(*row[3:]) for row in part_rows)
            turns = replay_events(event for event in part_events if event.kind)
            yield dict(
                zip(
                    arrow_schema.names,
                    (*key, len(turns), *render_turns(turns, loss_role)),
                )
            )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            render_parts(batches), lambda part: len(part["text"]), MAX_SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return _group_events_by_part(events, turns_per_part).mapInArrow(
        render_partition, schema
    )
