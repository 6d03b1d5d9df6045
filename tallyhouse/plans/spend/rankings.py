"""Rankings and breakdowns of fiscal year spend by month and company.

Functions that take ``yearly`` expect the output of ``ledger.yearly_totals``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    grouping,
    grouping_id,
    max_by,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.calendar import (
    fiscal_start_year,
    fiscal_year_name,
    format_month,
)
from tallyhouse.functions.company import pack_name, report_name
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.operators.ordered import (
    group_sum,
    forward_fill,
    previous,
    row_number,
    running_sum,
    scan_in_order,
)
from tallyhouse.plans.ledger import join_known_companies, yearly_totals
from tallyhouse.session import materialize


def peak_month(monthly: DataFrame) -> DataFrame:
    """Return the highest billed month per company and fiscal year, taking the earliest on ties."""
    month_row = struct("month", "totalAmount", "n_bills")
    sort_key = struct("totalAmount", -unix_date("month"))
    yearly_peaks = monthly.groupBy(
        "societyId", fiscal_start_year("month").alias("year")
    ).agg(
        max_by(month_row, sort_key).alias("peak"),
        F.sum("totalAmount").alias("year_spend"),
    )
    year_spend = col("year_spend")
    return yearly_peaks.select(
        "societyId",
        fiscal_year_name(col("year")).alias("fiscal_year"),
        format_month("peak.month").alias("yearMonth"),
        "peak.totalAmount",
        "peak.n_bills",
        year_spend,
        when(year_spend > 0, safe_divide(col("peak.totalAmount"), year_spend)).alias(
            "share"
        ),
    )


def top_spenders(yearly: DataFrame, societies: DataFrame, top: int = 20) -> DataFrame:
    """Return companies ranked ``top`` or better in each fiscal year, with their prior-year rank.

    Ties share a rank. All companies are ranked before filtering, since a top spender may have
    had any rank in the prior year.
    """
    spend, year = col("spend"), col("year")
    tie_group_start = when(~spend.eqNullSafe(col("above")), col("position"))
    ranked = scan_in_order(
        materialize(yearly.select("societyId", year, spend)),
        ["year"],
        [-spend, "societyId"],
        {"position": row_number(), "above": previous(spend)},
        {"spend_rank": forward_fill(tie_group_start)},
    )
    prior_year_window = (
        Window.partitionBy("societyId").orderBy(year).rangeBetween(-1, -1)
    )
    with_prior = ranked.withColumn(
        "previous_rank", F.max("spend_rank").over(prior_year_window)
    )
    top_ranked = with_prior.filter(col("spend_rank") <= top)
    return join_known_companies(
        top_ranked, societies, report_name().alias("societyName")
    ).select(
        fiscal_year_name(col("year")).alias("fiscal_year"),
        "societyId",
        "societyName",
        "spend",
        "spend_rank",
        "previous_rank",
    )


def spend_concentration(
    yearly: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes per fiscal year to companies with positive spend, largest first.

    A company is in class A if the cumulative share of the companies ranked above it is below
    ``a_percent``, in class B if it is below ``b_percent``, and in class C otherwise.
    """
    spend = col("spend")
    spenders = materialize(
        yearly.filter(spend > 0).select("year", "societyId", "spend")
    )
    measures = {
        "position": row_number(),
        "so_far": running_sum(spend),
        "all": group_sum(spend),
    }
    ranked = scan_in_order(spenders, ["year"], [-spend, "societyId"], measures)
    preceding_spend_x100 = (col("so_far") - spend) * 100
    year_total = col("all")
    return ranked.select(
        fiscal_year_name(col("year")).alias("fiscal_year"),
        "societyId",
        spend,
        "position",
        safe_divide(col("so_far"), year_total).alias("cumulative_share"),
        when(preceding_spend_x100 < year_total * a_percent, "A")
        .when(preceding_spend_x100 < year_total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def spend_bridge(yearly: DataFrame, years: Sequence[int]) -> DataFrame:
    """Break down the spend change by movement type for fiscal years starting in ``years``."""
    year = col("year")
    target_year = col("compared")
    yoy_spend = (
        yearly.withColumn("compared", explode(array(year, year + 1)))
        .filter(target_year.isin(*years))
        .groupBy("compared", "societyId")
        .agg(
            total("spend", where=year < target_year).alias("before"),
            total("spend", where=year == target_year).alias("after"),
        )
    )
    previous_spend = col("before")
    current_spend = col("after")
    movement = (
        when((current_spend > 0) & (previous_spend <= 0), "won")
        .when((previous_spend > 0) & (current_spend <= 0), "lost")
        .when((previous_spend > 0) & (current_spend > previous_spend), "grew")
        .when((previous_spend > 0) & (current_spend < previous_spend), "shrank")
        .otherwise("other")
    )
    return yoy_spend.groupBy(
        fiscal_year_name(target_year).alias("fiscal_year"), movement.alias("movement")
    ).agg(
        count("*").alias("n_companies"),
        F.sum(previous_spend).alias("previous_spend"),
        F.sum(current_spend).alias("current_spend"),
        (F.sum(current_spend) - F.sum(previous_spend)).alias("delta"),
    )


def spend_cube(summary: DataFrame, societies: DataFrame) -> DataFrame:
    """Aggregate bills, companies and spend by fiscal year, sales rep and pack, with all subtotals.

    ``totalled`` is the grouping id, with bits 4, 2 and 1 marking the rolled-up dimensions in that
    order. Each company has one rep and one pack, so counting it only in its first year gives
    exact distinct counts across years from plain sums. This lets the cube run on pre-aggregated
    rows instead of company-level rows.
    """
    yearly = yearly_totals(
        summary, societies, "salesName", pack_name().alias("pack_name")
    )
    is_first_year = (
        F.row_number().over(Window.partitionBy("societyId").orderBy("year")) == 1
    )
    pre_aggregated = (
        yearly.withColumn("is_first", is_first_year)
        .groupBy(
            fiscal_year_name(col("year")).alias("fiscal_year"), "salesName", "pack_name"
        )
        .agg(
            F.sum("n_bills").alias("n_bills"),
            count("*").alias("n_billed"),
            count_if("is_first").alias("n_new"),
            F.sum("spend").alias("spend"),
        )
    )
    is_year_rollup = grouping("fiscal_year") == 1
    cube = pre_aggregated.cube("fiscal_year", "salesName", "pack_name").agg(
        F.sum("n_bills").alias("n_bills"),
        when(is_year_rollup, F.sum("n_new"))
        .otherwise(F.sum("n_billed"))
        .alias("n_companies"),
        F.sum("spend").alias("spend"),
        grouping_id().cast("int").alias("totalled"),
    )
    return cube.select("totalled", *cube.columns[:-1])
