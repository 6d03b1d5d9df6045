"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    when,
)

from tallyhouse.functions.calendar import (
    fiscal_start_year,
    fiscal_year,
    fiscal_year_name,
    format_month,
    utc_day,
)
from tallyhouse.plans.ledger import counted_bills

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def company_sketches(monthly: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute the bill count and a HyperLogLog sketch of company ids for each month.

    With the default precision a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    return monthly.groupBy("month").agg(
        F.sum("n_bills").alias("n_bills"),
        hll_sketch_agg("societyId", precision_bits).alias("companies"),
    )


def approx_billed_companies(sketches: DataFrame) -> DataFrame:
    """Estimate distinct billed companies by month, fiscal year and overall from monthly sketches."""
    levels = ["month", "fiscal_year"]
    level = coalesce(
        *(when(col(name).isNotNull(), name) for name in levels), lit("all")
    )
    return (
        sketches.withColumns(
            {"fiscal_year": fiscal_year("month"), "month": format_month("month")}
        )
        .rollup("fiscal_year", "month")
        .agg(
            F.sum("n_bills").alias("n_bills"),
            hll_sketch_estimate(hll_union_agg("companies")).alias("approx_companies"),
        )
        .select(
            level.alias("level"),
            coalesce(*levels, lit("all")).alias("period"),
            "n_bills",
            "approx_companies",
        )
    )


def approx_bill_quantiles(
    summary: DataFrame, societies: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the median and upper percentiles of bill amounts, per month and overall.

    Each estimate is an observed amount with a relative rank error of at most ``1 / accuracy``.
    """
    priced_bills = summary.filter(col("amount").isNotNull())
    probabilities = list(_PERCENTILES.values())
    estimates = percentile_approx(col("amount").cast("double"), probabilities, accuracy)
    return (
        counted_bills(priced_bills, societies)
        .rollup("month")
        .agg(
            count("*").alias("n_bills"),
            F.max("amount").alias("max_amount"),
            estimates.alias("estimates"),
        )
        .select(
            coalesce(format_month("month"), lit("all")).alias("period"),
            "n_bills",
            "max_amount",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def approx_heavy_companies(bills: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the heavy-hitter company ids, including unknown ones, in each fiscal year's raw bills.

    Returns every id with at least ``min_share`` of the year's bills and none below half that share.
    Each task emits one frequent-items sketch per year, regardless of id cardinality.
    """
    # With m counters, the count error is under 4/m of the rows: here a tenth of `min_share`.
    n_counters = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    frequent_items = call_function(
        "approx_top_k", lower("societyId"), lit(top_k), lit(n_counters)
    )
    return (
        bills.dropna(subset=["societyId", "createdAt"])
        .groupBy(fiscal_start_year(utc_day("createdAt")).alias("year"))
        .agg(count("*").alias("year_bills"), frequent_items.alias("frequent"))
        .select("year", "year_bills", inline("frequent"))
        .filter(col("count") >= col("year_bills") * min_share * 0.75)
        .select(
            fiscal_year_name(col("year")).alias("fiscal_year"),
            col("item").alias("societyId"),
            "year_bills",
            col("count").alias("approx_bills"),
        )
    )
