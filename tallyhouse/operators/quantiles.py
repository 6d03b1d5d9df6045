"""Exact quantiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators.ordered import (
    WindowMeasure,
    group_sum,
    row_number,
    scan_in_order,
)


def with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *,
    row_id: str,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Return rows with a non-null ``value_col``, adding the group size ``n`` and named quantiles.

    Uses the nearest-rank method: quantile q > 0 is the value at rank ``ceil(q * n)`` in ascending
    order, so it is always an observed value. ``row_id`` breaks ties so that equal values can be
    split across slices, and ``lookup`` is passed to ``scan_in_order``.
    """

    def build_measure(quantile: Fraction) -> WindowMeasure:
        rank_offset = (
            col("_position") * quantile.denominator - col("n") * quantile.numerator
        )
        return group_sum(
            when(rank_offset.between(0, quantile.denominator - 1), col(value_col))
        )

    return scan_in_order(
        df.filter(col(value_col).isNotNull()),
        keys,
        [value_col, row_id],
        {"_position": row_number(), "n": group_sum(lit(1))},
        {name: build_measure(quantile) for name, quantile in quantiles.items()},
        lookup=lookup,
    ).drop("_position")
