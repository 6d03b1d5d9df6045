"""Operators on monthly time series.

Inputs are already aggregated to one row per key and month, so the size of a window partition
is bounded by the number of months, regardless of the number of underlying bills.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_union,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tallyhouse.functions.calendar import month_diff
from tallyhouse.functions.money import null_to_zero


def monthly_window(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``month``."""
    return Window.partitionBy(*keys).orderBy("month")


def so_far(window: WindowSpec) -> WindowSpec:
    """Apply a cumulative frame to an ordered window, up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cross_join_months(df: DataFrame) -> DataFrame:
    """Repeat each row twelve times, with ``month_number`` from 1 to 12."""
    return df.withColumn("month_number", explode(sequence(lit(1), lit(12))))


def fill_months(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    *,
    first: date | None = None,
    last: date,
) -> DataFrame:
    """Fill each key's missing months from ``first`` (default: its earliest month) to ``last``.

    Returns ``key``, ``month``, the ``value_cols`` and ``filled``. Added rows have values of 0 and
    are flagged as ``filled``. All input rows are kept, including those outside the range. Each row
    is exploded into the months up to the next row, which avoids a join to a calendar table.
    """
    window = monthly_window(key)
    start = col("month")
    if first is not None:
        start = greatest(when(row_number().over(window) > 1, start), lit(first))
    end = least(add_months(lead("month").over(window), -1), lit(last))
    spans = df.select(
        key,
        "month",
        *value_cols,
        month_diff("month", start).alias("_from"),
        month_diff("month", end).alias("_to"),
    )
    zero_offset = array(lit(0))
    offsets = when(
        col("_from") <= col("_to"), array_union(sequence("_from", "_to"), zero_offset)
    )
    is_filled = col("_offset") != 0
    return spans.withColumn("_offset", explode(offsets.otherwise(zero_offset))).select(
        key,
        add_months("month", col("_offset")).alias("month"),
        *(when(is_filled, 0).otherwise(col(name)).alias(name) for name in value_cols),
        is_filled.alias("filled"),
    )


def densify_months(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    *,
    first: date | None = None,
    last: date,
) -> DataFrame:
    """Apply ``fill_months`` and drop rows outside the range, giving a gap-free series per key."""
    filled = fill_months(df, key, value_cols, first=first, last=last).filter(
        col("month") <= last
    )
    return filled if first is None else filled.filter(col("month") >= first)


def missing_months(df: DataFrame, key: str, first: date, last: date) -> DataFrame:
    """Return the months from ``first`` to ``last`` for which a key has no row."""
    return (
        fill_months(df, key, [], first=first, last=last).filter("filled").drop("filled")
    )


def run_id(value: Column, window: WindowSpec) -> Column:
    """Return the running count of non-zero values, which identifies each run of zeros."""
    return count_if(value != 0).over(so_far(window)).cast("int")


def zero_streak(value: Column, window: WindowSpec) -> Column:
    """Count the consecutive zeros ending at each row. A refund also resets the streak."""
    row_num = row_number().over(window)
    return row_num - null_to_zero(F.max(when(value != 0, row_num)).over(so_far(window)))


def streak_alert(streak: Column, threshold: int) -> Column:
    """Return ``streak`` if it is at least ``threshold``, otherwise null."""
    return when(streak >= threshold, streak)


def flag_zero_windows(
    df: DataFrame, value: Column, window: WindowSpec, sizes: Sequence[int]
) -> DataFrame:
    """Add ``warning``: the largest of ``sizes`` for which a rolling window containing the row
    sums to exactly 0, or null. Nulls count as 0; positive and negative amounts may cancel out.
    """
    zero_sum_flags = {}
    tiers = [lit(None).cast("int")]
    for size in sizes:
        name = f"_closes_{size}"
        # Lagging past the first row returns null, so incomplete windows are never flagged.
        lagged = (
            lag(null_to_zero(value), offset).over(window) for offset in range(1, size)
        )
        zero_sum_flags[name] = sum(lagged, null_to_zero(value)) == 0
        tiers.append(when(F.max(name).over(window.rowsBetween(0, size - 1)), size))
    flagged = df.withColumns(zero_sum_flags).withColumn("warning", greatest(*tiers))
    return flagged.drop(*zero_sum_flags)
