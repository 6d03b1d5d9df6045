"""Skew-tolerant running totals, row numbers and lags over ordered groups of any size.

A window function sends a whole group to one task. ``scan_in_order`` does that for non-skewed
groups only. Groups with hot keys are range-partitioned into contiguous, evenly sized slices.
The window is evaluated per slice, and a small table of per-slice summaries supplies the
contribution of the other slices. The result is the same as that of a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.money import null_to_zero
from tallyhouse.operators.skew import HotKeys, find_hot_keys
from tallyhouse.session import materialize, get_shuffle_partitions

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation decomposed into steps that can be evaluated per slice.

    Attributes:
        local: computes the value over a single ordered window.
        summary: aggregates a slice to one value, given the rows' sort key.
        carry: computes the other slices' contribution from a window over the group's summaries.
        combine: merges the local and carried values into the final result.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def running_sum(value: Column) -> WindowMeasure:
    """Sum ``value`` up to and including each row, treating nulls as 0."""
    sum_expr = F.sum(null_to_zero(value))
    return WindowMeasure(
        local=lambda window: sum_expr.over(_cumulative_frame(window, 0)),
        summary=lambda _: sum_expr,
        carry=lambda sums, window: null_to_zero(
            F.sum(sums).over(_cumulative_frame(window, -1))
        ),
        combine=lambda local, carry: local + carry,
    )


def row_number() -> WindowMeasure:
    """Assign each row its 1-based position in its group, as a 64-bit integer."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Sum ``value`` over the whole group, treating nulls as 0."""
    end = Window.unboundedFollowing
    return replace(
        running_sum(value),
        local=lambda window: F.sum(null_to_zero(value)).over(
            _cumulative_frame(window, end)
        ),
        carry=lambda sums, window: F.sum(sums).over(_cumulative_frame(window, end))
        - sums,
    )


def forward_fill(value: Column) -> WindowMeasure:
    """Take the last non-null ``value`` up to and including each row."""
    return WindowMeasure(
        local=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda last_values, window: last(last_values, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        combine=coalesce,
    )


def previous(value: Column) -> WindowMeasure:
    """Take the last non-null ``value`` strictly before each row."""
    return replace(
        forward_fill(value),
        local=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *stages: Mapping[str, WindowMeasure],
    lookup: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column per measure, partitioned by ``keys`` and sorted by ``order``.

    Args:
        keys: the grouping columns. Null is treated as a regular key value.
        order: ascending sort expressions; negate a number to sort descending. The last should be
            a unique column, because tied rows cannot be split across slices.
        stages: measures by output name. A later stage may use the columns of an earlier one.
        lookup: a table with at most one row per key, to inner-join first. The join shares the
            scan's shuffle of ``df``.
        hot: the precomputed hot keys of ``df``, if available.

    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    window = Window.partitionBy(*keys).orderBy(*order)
    regular_df = df.filter(~hot.holds_row) if hot else df
    if lookup is not None:
        regular_df = regular_df.join(lookup, list(keys))
    for stage in stages:
        regular_df = regular_df.withColumns(
            {name: m.local(window) for name, m in stage.items()}
        )
    if not hot:
        return regular_df

    hot_df = df.filter(hot.holds_row)
    if lookup is not None:
        # Safe to broadcast: one row per hot key, so at most one per shuffle partition.
        hot_df = hot_df.join(broadcast(lookup.filter(hot.holds_row)), list(keys))
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    n_slices = get_shuffle_partitions(df.sparkSession)
    range_partitioned = hot_df.repartitionByRange(n_slices, *keys, *order)
    sliced = materialize(range_partitioned.withColumn(_SLICE, spark_partition_id()))
    # Assign one slice per task; hash partitioning on the slice ID would give some tasks several.
    partitioned = sliced.repartitionById(n_slices, _SLICE)
    for stage in stages:
        sliced = partitioned = _scan_slices(sliced, partitioned, keys, order, stage)
    casts = [
        col(field.name).cast(field.dataType) for field in regular_df.schema.toNullable()
    ]
    return regular_df.unionByName(sliced.select(casts))


def _scan_slices(
    sliced: DataFrame,
    partitioned: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add the measures to ``partitioned``.

    Summaries are computed from ``sliced``, which has the same rows with any partitioning.
    """
    slice_keys = [*keys, _SLICE]
    summaries = sliced.groupBy(slice_keys).agg(
        *(m.summary(struct(*order)).alias(name) for name, m in measures.items())
    )
    carry_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_cols = [
        m.carry(col(name), carry_window).alias(name) for name, m in measures.items()
    ]
    carries = summaries.select(
        struct(*slice_keys).alias("_of"), struct(*carry_cols).alias("_carry")
    )
    # Safe to broadcast: one row per hot key and per slice boundary, which is less than twice the
    # number of shuffle partitions.
    join_condition = [col(key).eqNullSafe(col("_of")[key]) for key in slice_keys]
    joined = partitioned.join(broadcast(carries), join_condition)
    window = Window.partitionBy(slice_keys).orderBy(*order)
    return joined.withColumns(
        {
            name: m.combine(m.local(window), col("_carry")[name])
            for name, m in measures.items()
        }
    ).drop("_of", "_carry")


def asof_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    *,
    event_time: str,
    event_id: str,
    state_time: str,
    state_id: str,
    into: str,
) -> DataFrame:
    """Add the struct ``into`` to each event, holding its key's latest state at or before its time.

    Ties on time are broken by the greatest ``state_id``. Events with a null time or no prior state
    get null. The inputs are unioned and forward-filled, which avoids a many-to-many join.
    """
    state_rows = states.filter(col(state_time).isNotNull()).select(
        *keys,
        col(state_time).alias("_time"),
        col(state_id).alias("_state_id"),
        struct(*(name for name in states.columns if name not in keys)).alias("_state"),
    )
    timeline = events.withColumn("_time", col(event_time)).unionByName(
        state_rows, allowMissingColumns=True
    )
    is_event = col("_state").isNull()
    order = ["_time", is_event, "_state_id", event_id]
    filled = scan_in_order(timeline, keys, order, {into: forward_fill(col("_state"))})
    return filled.filter(is_event).select(*events.columns, into)
