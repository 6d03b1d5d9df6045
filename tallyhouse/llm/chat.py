"""Format conversations with any chat template and compute the offsets of each turn.

The template is treated as a black box that maps a list of messages to a string. Turn spans are
found by rendering one more turn at a time and diffing consecutive outputs, which also detects
templates that rewrite earlier output. The text span within a turn is found by rendering the turn
with two different placeholders.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm.batches import map_values
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.operators.ordered import row_number, scan_in_order


class Message(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Message]], str]

_RENDERED_SCHEMA = """struct<
    text: string,
    turns: array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>,
    rewrites_history: boolean>"""

# Use one full exchange as context so that templates that validate role alternation accept it.
_CONTEXT_TURNS = 2


class BracketTemplate:
    """A chat template whose output can be parsed losslessly for any text and role.

    Text is escaped by doubling backslashes and inserting one after the first character of each
    control token, so control tokens only appear where the template emitted them.
    """

    # Subclasses must set this to False if a turn's rendering depends on other turns.
    independent_of_history = True

    _BEGIN = "<s>"
    _MARKS = {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }
    _ROLE_OF = {open_token: role for role, (open_token, _) in _MARKS.items()}
    _CONTROL = re.compile(r"(</?s>|\[/?(?:SYS|INST|REPLY|ROLE|TEXT)\])")
    _ESCAPED = re.compile(r"\\(.)", re.DOTALL)

    def __call__(self, messages: Sequence[Message]) -> str:
        parts = [self._BEGIN]
        for role, text in messages:
            delimiters = self._MARKS.get(role) or (
                f"[ROLE]{self.escape(role)}[TEXT]",
                "[/TEXT]",
            )
            parts += delimiters[0], self.escape(text), delimiters[1]
        return "".join(parts)

    def escape(self, text: str) -> str:
        return self._CONTROL.sub(
            lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\")
        )

    def unescape(self, text: str) -> str:
        return self._ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> list[Message]:
        """Parse any sequence of complete formatted turns back into messages."""
        parts = self._CONTROL.split(formatted)
        messages, custom_role = [], ""
        for token, content in zip(
            parts[1::2], map(self.unescape, parts[2::2]), strict=True
        ):
            if token == "[ROLE]":
                custom_role = content
            elif token == "[TEXT]" or token in self._ROLE_OF:
                messages.append(Message(self._ROLE_OF.get(token, custom_role), content))
        return messages


def format_conversations(
    turns: DataFrame,
    template: Template,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 64,
) -> DataFrame:
    """Render conversations from the ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Other columns are ignored. Returns one row per ``conv_id`` and zero-based ``part``.
    Concatenating the parts gives the full conversation. By default there is a single part, with
    each turn rendered against its full history. It must fit in one task's memory, and rendering
    time is quadratic in the number of turns.

    A template can set ``independent_of_history`` to declare that a turn's rendering does not depend
    on its position or on any other turn except the previous two. This is not validated. Only then
    are conversations split into parts of at most ``part_turns`` turns, which bounds row and task
    size. Each later part is rendered with the previous two turns as context, which is then trimmed.

    - ``text``: the formatted text;
    - ``turns``: each turn's ``role``, full span (``start``, ``end``) and text span
      (``text_start``, ``text_end``), as code point offsets with an exclusive end;
    - ``loss_spans``: ``start`` and ``end`` of the text of each turn with a role in ``loss_roles``;
    - ``rewrites_history``: whether adding a turn changed earlier output. Turns whose rendering was
      not preserved have null spans and are excluded from the loss.

    Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form one
    conversation. Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are
    kept as separate turns.
    """
    if part_turns < _CONTEXT_TURNS:
        raise ValueError(f"part_turns must be at least {_CONTEXT_TURNS}")
    rows = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    order_by = [col("turn").isNull(), "turn", "role", "text"]
    numbered = scan_in_order(rows, ["conv_id"], order_by, {"number": row_number()})
    current_part = next_part = lit(0).cast("long")
    if getattr(template, "independent_of_history", False):
        current_part, next_part = (
            floor((col("number") - 1 + offset) / part_turns)
            for offset in (0, _CONTEXT_TURNS)
        )
    exploded = numbered.withColumn("part", explode(sequence(current_part, next_part)))
    message = struct(
        "number", (col("part") != current_part).alias("is_context"), "role", "text"
    )
    parts = (
        exploded.groupBy("conv_id", "part")
        .agg(sort_array(collect_list(message)).alias("messages"))
        .filter(~element_at("messages", -1)["is_context"])
    )
    rendered = map_values(
        col("messages"), functools.partial(_render_part, template), _RENDERED_SCHEMA
    )
    loss_turns = F.filter(
        "turns", lambda turn: turn.role.isin(*loss_roles) & turn.text_start.isNotNull()
    )
    loss_spans = transform(
        loss_turns,
        lambda turn: struct(turn.text_start.alias("start"), turn.text_end.alias("end")),
    )
    return (
        parts.select("conv_id", "part", rendered.alias("rendered"))
        .select("conv_id", "part", "rendered.*")
        .withColumn("loss_spans", loss_spans)
    )


def _render_part(template: Template, rows: list[dict]) -> tuple[str, list[tuple], bool]:
    messages = [Message(row["role"], row["text"]) for row in rows]
    n_context = sum(row["is_context"] for row in rows)
    full_output = template(messages)
    prev_output = template(messages[:n_context]) if n_context else ""
    context_end = _common_prefix_length(prev_output, full_output)
    turns, rewrites_history = [], False
    for n in range(n_context + 1, len(messages) + 1):
        output = template(messages[:n])
        rewrites_history |= not output.startswith(prev_output)
        offsets = (None,) * 4
        if full_output.startswith(output):
            start = _common_prefix_length(prev_output, output)
            offsets = (
                start,
                len(output),
                *_locate_last_text(template, messages[:n], output),
            )
        part_offsets = (
            None if pos is None else max(pos - context_end, 0) for pos in offsets
        )
        turns.append((messages[n - 1].role, *part_offsets))
        prev_output = output
    return full_output[context_end:], turns, rewrites_history


def _locate_last_text(
    template: Template, messages: list[Message], output: str
) -> tuple[int | None, int | None]:
    """Find the last message's text span by diffing renderings with two different placeholders.

    Returns ``(None, None)`` if the template omits the text.
    """
    a, b = (template([*messages[:-1], Message(messages[-1].role, x)]) for x in "ab")
    if a == b:
        return None, None
    start = min(_common_prefix_length(a, b), _common_prefix_length(a, output))
    a, b, tail = (text[start:][::-1] for text in (a, b, output))
    return start, len(output) - min(
        _common_prefix_length(a, b), _common_prefix_length(a, tail)
    )


def _common_prefix_length(a: str, b: str) -> int:
    """Return the length of the longest common prefix."""
    if b.startswith(a):
        return len(a)
    return bisect_left(range(len(a)), True, key=lambda n: not b.startswith(a[: n + 1]))
