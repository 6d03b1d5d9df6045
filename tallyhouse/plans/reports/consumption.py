"""Spend per company by calendar month and fiscal period.

All functions take the output of ``ledger.monthly_totals``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.calendar import (
    date_parts,
    fiscal_month,
    format_month,
    in_period,
    label_period,
    pivot_periods,
)
from tallyhouse.functions.money import pct_change, round_scaled, total
from tallyhouse.operators.series import monthly_window, flag_zero_windows, so_far
from tallyhouse.settings import REPORTED_PERIODS, Period


def monthly_consumption(monthly: DataFrame) -> DataFrame:
    """Return spend per company and billed month."""
    return monthly.select(
        "societyId",
        "societyName",
        format_month("month").alias("yearMonth"),
        *date_parts("month"),
        "totalAmount",
    )


def fiscal_grid(monthly: DataFrame) -> DataFrame:
    """Label monthly totals with the fiscal month ``mois`` and pad each company to all 12 months.

    Each month of the year in which a company was never billed gets a placeholder row with null
    ``month`` and ``totalAmount``. Placeholders are exploded from the company's last row.
    """
    window = monthly_window("societyId")
    month_num = F.month("month")
    billed_mask = bit_or(call_function("shiftleft", lit(1), month_num)).over(
        so_far(window)
    )
    is_last = lead("month").over(window).isNull()
    with_mask = monthly.withColumn("billed_bits", when(is_last, billed_mask))

    skip_padding = col("billed_bits").isNull()
    month_nums = when(skip_padding, array(month_num)).otherwise(
        sequence(lit(1), lit(12))
    )
    is_source_row = col("slot") == month_num
    return (
        with_mask.withColumn("slot", explode(month_nums))
        .filter(is_source_row | (bit_get("billed_bits", "slot") == 0))
        .select(
            "societyName",
            "societyId",
            fiscal_month(col("slot")).alias("mois"),
            when(is_source_row, col("month")).alias("month"),
            when(is_source_row, col("totalAmount")).alias("totalAmount"),
        )
    )


def _fiscal_grid_with_warnings(monthly: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Build the fiscal grid with zero-spend warnings over adjacent rows, not calendar months."""
    window = Window.partitionBy("societyId").orderBy(asc_nulls_last("month"), "mois")
    flagged = flag_zero_windows(fiscal_grid(monthly), col("totalAmount"), window, sizes)
    return flagged.withColumn("yearMonth", format_month("month"))


def fiscal_consumption(
    monthly: DataFrame,
    periods: Sequence[Period] = REPORTED_PERIODS,
    sizes: Sequence[int] = (3,),
) -> DataFrame:
    """Return the fiscal grid with amounts pivoted by period, a ``warning`` and the period name.

    A month billed in two years produces two rows, and a month outside all periods has no amount.
    By default, ``warning`` is 3 on any three consecutive rows that sum to zero.
    """
    month = col("month")
    return _fiscal_grid_with_warnings(monthly, sizes).select(
        "societyName",
        "societyId",
        "mois",
        "yearMonth",
        *pivot_periods(month, col("totalAmount"), periods),
        "warning",
        label_period(month, periods).alias("range"),
    )


def zero_spend_tiers(monthly: DataFrame, sizes: Sequence[int] = (3, 2)) -> DataFrame:
    """Return the fiscal grid with ``warning`` tiered by how many consecutive rows sum to zero."""
    flagged = _fiscal_grid_with_warnings(monthly, sizes)
    return flagged.select("societyId", "mois", "yearMonth", "totalAmount", "warning")


def yoy_variation(monthly: DataFrame, current: Period, previous: Period) -> DataFrame:
    """Compare spend year over year for each billed company and fiscal month."""

    def sum_spend(period: Period) -> Column:
        return total("totalAmount", where=in_period(col("month"), period))

    return (
        fiscal_grid(monthly)
        .groupBy("societyName", "societyId", "mois")
        .agg(sum_spend(previous).alias("N_1"), sum_spend(current).alias("N"))
        .withColumn("variation_pct", round_scaled(pct_change(col("N"), col("N_1"))))
    )
