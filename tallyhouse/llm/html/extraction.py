"""Remove boilerplate from web pages using a minimum cut over their text blocks.

A block's score is the cost of overriding the classifier's label. Adjacent and sibling blocks also
incur a penalty if their labels differ, which keeps short lines inside an article and drops long
lines inside a menu. Pages are processed within their input partitions, with no shuffle.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    rint,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.batches import map_values
from tallyhouse.llm.columns import unique_column_name
from tallyhouse.llm.html.classifier import BlockModel, extract_blocks, content_log_odds
from tallyhouse.llm.html.minimum_cut import find_source_side

# Scale log-odds to integer capacities so that flow arithmetic is exact.
_SCORE_SCALE = 10


@dataclass(frozen=True)
class SmoothnessPenalties:
    """Log-odds penalties for a label that differs from the previous block or previous sibling."""

    adjacent: float = 0.4
    sibling: float = 1.6


def extract_main_text(
    pages: DataFrame,
    model: BlockModel = BlockModel(),
    smoothness: SmoothnessPenalties = SmoothnessPenalties(),
    *,
    html_column: str = "html",
) -> DataFrame:
    """Add or replace ``text`` with all of a page's content blocks, in order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Block-level elements and ``<br>`` end a block. Null, empty and boilerplate-only pages yield an
    empty string. Unclosed and unmatched tags are tolerated, and duplicate rows get the same text.
    """
    temp_column = unique_column_name(pages, "blocks")
    blocks = col(temp_column)
    scores = transform(
        blocks, lambda b: rint(content_log_odds(b, model) * _SCORE_SCALE).cast("int")
    )
    graph = struct(scores.alias("scores"), blocks["parent"].alias("parents"))
    content_mask = map_values(
        graph, functools.partial(_label_blocks, smoothness), "array<boolean>"
    )
    lines = zip_with(
        blocks["text"], content_mask, lambda text, is_content: when(is_content, text)
    )
    parsed = pages.withColumn(temp_column, extract_blocks(html_column))
    return parsed.withColumn("text", array_join(lines, "\n")).drop(temp_column)


def _label_blocks(
    smoothness: SmoothnessPenalties, graph: dict[str, list[int]]
) -> list[bool]:
    adjacent_cost = round(smoothness.adjacent * _SCORE_SCALE)
    sibling_cost = round(smoothness.sibling * _SCORE_SCALE)
    edges, last_child = [], {}
    for index, parent in enumerate(graph["parents"]):
        if index:
            edges.append((index - 1, index, adjacent_cost))
        if parent in last_child:
            edges.append((last_child[parent], index, sibling_cost))
        last_child[parent] = index
    return find_source_side(graph["scores"], edges)
