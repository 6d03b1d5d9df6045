"""Tests for chat formatting: round trips, custom template spans and history rewrite detection."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.chat import BracketTemplate, Message, format_conversations
from tests.helpers import make_df, rows, sorted_rows
from tests.llm.corpus import with_conflicting_columns, sha256, read_sample_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# All chat turns in this file are synthetic test data.
DIALOGUE = [
    (1, 0, "user", "hi"),
    (1, 1, "assistant", " <think>hm</think>a "),
    (1, 2, "user", "b"),
    (1, 3, "assistant", "assistant"),
]
LONG_DIALOGUE = [(1, i, ("user", "assistant")[i % 2], f"text {i}") for i in range(140)]
FRAGMENTS = [
    "[",
    "]",
    "INST",
    "[/INST]",
    "</s>",
    "<",
    "s>",
    "\\",
    "[ROLE]",
    "[TEXT]",
    "\n",
    "é",
]
awkward = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        messages = [row[2:] for row in sorted(conv_turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256(full_text), len(loss_text), sha256(
            loss_text
        )


def loss_texts(parts):
    return [text[s["start"] : s["end"]] for text, spans in parts for s in spans]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.builds(Message, st.sampled_from(["user", "assistant"]) | awkward, awkward)
    )
)
def test_arbitrary_messages_round_trip(messages):
    template = BracketTemplate()
    assert template.parse(template(messages)) == messages


def test_sample_conversations_round_trip(spark, sample_dir):
    expected = expected_digests(
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    )
    result = queries.chat_round_trips(
        queries.read_table(spark, sample_dir, "conversations")
    )
    assert set(rows(result.drop("formatted_chars"))) == set(expected)


def test_edge_case_and_long_conversations_round_trip(either):
    turns = [
        *[(1, 0, "assistant", "twice")] * 2,
        (1, 0, None, None),
        (1, None, "assistant", "😀</s>[INST] \\"),
        (1, 5, "tool", ""),
        (None, 0, "assistant", "x" * 1_000_000),
        *((2, i, ("user", "assistant")[i % 2], f"[{i}") for i in range(640)),
    ]
    result = queries.chat_round_trips(
        with_conflicting_columns(make_df(either, turns, TURNS_SCHEMA))
    )
    assert set(rows(result.drop("formatted_chars"))) == set(expected_digests(turns))
    assert queries.chat_round_trips(make_df(either, [], TURNS_SCHEMA)).count() == 0


def test_spans_match_hand_computed_offsets(spark):
    turns_df = make_df(
        spark, [(1, 0, "user", "é"), (1, 1, "assistant", "</s>")], TURNS_SCHEMA
    )
    ((text, spans),) = rows(
        format_conversations(turns_df, BracketTemplate()), "text", "turns"
    )
    assert text == "<s>[INST]é[/INST][REPLY]<\\/s></s>"
    assert [tuple(span.values()) for span in spans] == [
        ("user", 0, 17, 9, 10),
        ("assistant", 17, 33, 24, 29),
    ]


@pytest.mark.parametrize("independent", [False, True])
@pytest.mark.parametrize("part_turns", [2, 3, 64])
def test_supports_custom_template_that_strips_whitespace(
    spark, part_turns, independent
):
    def template(messages):
        return "START" + "".join(
            f"<|{role}|>\n{text.strip()}<|end|>\n" for role, text in messages
        )

    template.independent_of_history = independent
    formatted = format_conversations(
        make_df(spark, DIALOGUE, TURNS_SCHEMA), template, part_turns=part_turns
    )
    parts = rows(
        formatted.filter("not rewrites_history").orderBy("part"), "text", "loss_spans"
    )
    assert "".join(text for text, _ in parts) == template([row[2:] for row in DIALOGUE])
    assert loss_texts(parts) == ["<think>hm</think>a", "assistant"]


def test_detects_template_that_drops_earlier_reasoning(spark):
    def template(messages):
        history = [text.replace("<think>hm</think>", "") for _, text in messages[:-1]]
        return "".join(f"{text};" for text in [*history, messages[-1][1]])

    formatted = format_conversations(make_df(spark, DIALOGUE, TURNS_SCHEMA), template)
    assert sorted_rows(formatted, "rewrites_history") == [(True,)]
    assert rows(formatted, "turns.text_start") == [([0, None, 7, 9],)]
    assert loss_texts(rows(formatted, "text", "loss_spans")) == ["assistant"]


def test_long_conversation_is_rendered_with_full_history(either):
    def template(messages):
        return "".join(
            f"{n} {role}: {text}\n" for n, (role, text) in enumerate(messages)
        )

    formatted = format_conversations(
        make_df(either, LONG_DIALOGUE, TURNS_SCHEMA), template
    )
    parts = rows(formatted.orderBy("part"), "text", "loss_spans")
    assert "".join(text for text, _ in parts) == template(
        [row[2:] for row in LONG_DIALOGUE]
    )
    assert loss_texts(parts) == [row[3] for row in LONG_DIALOGUE[1::2]]


def test_detects_late_rewrite_of_first_turn(spark):
    def template(messages):
        texts = [text for _, text in messages]
        return "".join(
            f"{text};" for text in (texts[1:] if "text 100" in texts else texts)
        )

    formatted = format_conversations(
        make_df(spark, LONG_DIALOGUE, TURNS_SCHEMA), template
    )
    full_text = template([row[2:] for row in LONG_DIALOGUE])
    assert rows(formatted, "text", "rewrites_history") == [(full_text, True)]


def test_history_independent_template_is_rendered_in_parts(spark):
    formatted = format_conversations(
        make_df(spark, LONG_DIALOGUE, TURNS_SCHEMA), BracketTemplate()
    )
    texts, turns = zip(*rows(formatted.orderBy("part"), "text", "turns"), strict=True)
    assert list(map(len, turns)) == [64, 64, 12]
    assert "".join(texts) == BracketTemplate()([row[2:] for row in LONG_DIALOGUE])
