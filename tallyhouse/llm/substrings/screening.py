"""Filter out text that cannot contain a repeated window before sorting suffixes.

Following the winnowing algorithm of Schleimer et al. (2003), each window gets an *anchor*: a
substring two thirds its length, selected by content alone. Equal windows have equal anchors, so a
window whose anchor was selected at only one position cannot repeat. The filter has no false
negatives, and a hash collision only passes more text on to the suffix sort.
"""

from __future__ import annotations

import functools

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.llm.batches import map_values
from tallyhouse.llm.columns import merge_spans
from tallyhouse.operators.skew import salted_join
from tallyhouse.session import ScratchTable

# Longer texts are split into segments that overlap by one byte less than a window.
_SEGMENT_WINDOWS = 1 << 16

_ANCHOR_RUNS_SCHEMA = (
    "struct<anchor: array<long>, start: array<int>, end: array<int>, n: array<int>>"
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_candidate_passages(texts: DataFrame, length: int) -> ScratchTable:
    """Return the passages that may contain repeated windows, each with its ``offset``.

    ``texts`` must have a unique ``key`` and binary ``content``. Every repeated window of ``length``
    bytes is contained in exactly one passage of its row.
    """
    last_window_start = F.length("content") - length
    segments = (
        texts.filter(last_window_start >= 0)
        .withColumn(
            "base", explode(sequence(lit(0), last_window_start, lit(_SEGMENT_WINDOWS)))
        )
        .select(
            "key",
            "base",
            xxhash64("key", "base").alias("segment"),
            substring("content", col("base") + 1, _SEGMENT_WINDOWS + length - 1).alias(
                "bytes"
            ),
        )
    )
    anchors = map_values(
        col("bytes"),
        functools.partial(_find_anchor_runs, length=length),
        _ANCHOR_RUNS_SCHEMA,
    )
    fields = (
        col("picked")[name].alias(name) for name in ("anchor", "start", "end", "n")
    )
    segment_anchors = segments.select("segment", anchors.alias("picked"))
    with ScratchTable(
        segment_anchors.select("segment", inline(arrays_zip(*fields)))
    ) as anchor_runs:
        repeated_anchors = (
            anchor_runs.groupBy("anchor")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") > 1)
        )
        candidates = salted_join(
            anchor_runs, repeated_anchors, ["anchor"], "left_semi", row_id="segment"
        )
        merged_runs = merge_spans(collect_set(struct("start", "end"))).alias("runs")
        runs_per_segment = ScratchTable(candidates.groupBy("segment").agg(merged_runs))
    with runs_per_segment as candidate_runs:
        exploded = segments.join(candidate_runs, "segment").select(
            "key", "base", "bytes", inline("runs")
        )
        size = col("end") - col("start") + length - 1
        passages = exploded.select(
            "key",
            (col("base") + col("start")).alias("offset"),
            substring("bytes", col("start") + 1, size).alias("content"),
        )
        return ScratchTable(passages.filter(last_window_start >= 0))


def _find_anchor_runs(content: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows with equal anchors.

    Returns each run's anchor hash, start, exclusive end and number of distinct anchor positions.
    """
    anchor_bytes = length - length // 3
    anchors_per_window = length - anchor_bytes + 1
    n_positions = len(content) - anchor_bytes + 1
    prefixes = np.ndarray(n_positions, "<u8", content + bytes(7), strides=1)
    prefixes = prefixes << np.uint64(8 * max(0, 8 - anchor_bytes))
    minimizers = prefixes * _GOLDEN_RATIO & ~_POSITION_MASK | np.arange(
        n_positions, dtype=np.uint64
    )
    width = 1
    while width < anchors_per_window:
        step = min(width, anchors_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    minimizer_starts = _run_starts(minimizers)
    positions = (minimizers[minimizer_starts] & _POSITION_MASK).tolist()
    hashes = [
        xxhash.xxh3_64_intdigest(content[pos : pos + anchor_bytes]) for pos in positions
    ]
    anchors = np.array(hashes, np.uint64).view(np.int64)
    run_starts = _run_starts(anchors)
    boundaries = np.append(minimizer_starts[run_starts], len(minimizers)).astype(
        np.int32
    )
    anchor_counts = np.diff(run_starts, append=len(anchors)).astype(np.int32)
    return anchors[run_starts], boundaries[:-1], boundaries[1:], anchor_counts


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)
