"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablelearn.llm.chat import (
    format_conversations,
    parse_turns,
    render_turns,
    unescape,
)
from tablelearn.sources.tables import create_small_df
from tests.llm.samples import with_clashing_columns

EVENTS_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["\\", "#", "### ", "Assistant", "assistant", ": ", "</turn>", "<", "\n", "é😀"]
    )
).map("".join)


def render_conversations(spark, events: list[tuple], **options) -> dict:
    shuffled = random.Random(0).sample(events, len(events))
    events_df = with_clashing_columns(create_small_df(spark, shuffled, EVENTS_SCHEMA))
    turns_by_conv_id = {}
    for row in sorted(format_conversations(events_df, **options).collect()):
        turns = parse_turns(row.text)
        responses = [
            unescape(row.text[span.start : span.end]) for span in row.loss_spans
        ]
        assert responses == [text for role, text in turns if role == "assistant"]
        assert row.n_turns == len(turns)
        turns_by_conv_id.setdefault(row.conv_id, []).extend(turns)
    return turns_by_conv_id


@given(st.lists(st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection_via_role_or_text(turns):
    text, spans = render_turns(turns)
    assert parse_turns(text) == turns
    assert text.count("</turn>") == text.count("###") == len(turns)
    responses = [body for role, body in turns if role == "assistant"]
    assert [unescape(text[start:end]) for start, end in spans] == responses


@pytest.mark.parametrize("turns_per_part", [1, 2, 256])
def test_event_replay_is_independent_of_turns_per_part(spark, turns_per_part):
    history = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", ""),
        (1, "delta", None, "Go "),
        (1, "delta", None, "away"),
        (2, "message", "user", "Rude!"),
        (3, "message", "assistant", "Sorry"),
        (1, "regenerate", None, "Hi"),
        (1, "delta", None, " there"),
        (2, "message", "user", "Better"),
        (0, "edit", None, "Hello"),
    ]
    events = [(1, seq, turn, turn, *rest) for seq, (turn, *rest) in enumerate(history)]
    assert render_conversations(
        spark, events + events[6:8], turns_per_part=turns_per_part
    ) == {1: [("user", "Hello"), ("assistant", "Hi there"), ("user", "Better")]}


def test_handles_nulls_ties_and_long_texts(spark):
    long_text = "word </turn> " * 100_000
    events = [
        (None, 0, 0, 0, "message", "user", "nobody's"),
        (1, None, None, None, "message", None, None),
        (1, 1, 0, 1, "delta", None, " second"),
        (1, 1, 0, 1, "message", "user", "first"),
        (1, 2, 0, 1, None, "user", "no kind"),
        (1, 3, 0, 1, "typing", "user", "unknown kind"),
        (2, 0, 5, 1, "message", "user", "b"),
        (2, 0, 5, 2, "message", "user", "a"),
        (2, 1, 2**63 - 1, 3, "message", "assistant", long_text),
    ]
    assert render_conversations(spark, events) == {
        1: [("", ""), ("user", "first second")],
        2: [("user", "a"), ("user", "b"), ("assistant", long_text)],
    }


def test_empty_input_returns_no_rows(spark):
    assert render_conversations(spark, []) == {}
