"""Spend time series per company. All functions take the output of ``ledger.monthly_totals``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    var_pop,
    when,
)

from tallyhouse.functions.calendar import (
    fiscal_start_year,
    format_month,
    month_of,
    month_diff,
)
from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.series import (
    monthly_window,
    densify_months,
    run_id,
    so_far,
    zero_streak,
)
from tallyhouse.settings import ALERT_THRESHOLD, Period

# Months between the first month of the prior-year quarter and the last month of the current one.
DROP_HISTORY_MONTHS = 14


def dense_totals(
    monthly: DataFrame, last: date, first: date | None = None
) -> DataFrame:
    """Zero-fill each company's ``totalAmount`` through ``last``; ``filled`` flags added months."""
    return densify_months(monthly, "societyId", ["totalAmount"], first=first, last=last)


def dense_monthly_spend(monthly: DataFrame, last: date) -> DataFrame:
    """Return a gap-filled series from each company's first billed month, with zero streaks."""
    amount = col("totalAmount")
    window = monthly_window("societyId")
    return dense_totals(monthly, last).select(
        "societyId",
        format_month("month").alias("yearMonth"),
        "totalAmount",
        "filled",
        run_id(amount, window).alias("run_id"),
        zero_streak(amount, window).alias("zero_streak"),
    )


def dormancy_spells(
    monthly: DataFrame, last: date, min_months: int = ALERT_THRESHOLD
) -> DataFrame:
    """Find dormant periods through ``last``, with the spend before and after each one.

    A dormant period is a gap of at least ``min_months`` between months with non-zero spend.
    Leading zero-spend months have a null ``spend_before``, and trailing ones are ``ongoing``.
    """
    amount = col("totalAmount")
    window = monthly_window("societyId")
    boundaries = (
        monthly.filter(col("month") <= last)
        .withColumn("opens_series", row_number().over(window) == 1)
        .filter((amount != 0) | col("opens_series"))
    )
    gaps = boundaries.select(
        "societyId",
        add_months("month", (amount != 0).cast("int")).alias("start"),
        coalesce(add_months(lead("month").over(window), -1), lit(last)).alias("end"),
        when(amount != 0, amount).alias("spend_before"),
        lead(amount).over(window).alias("spend_after"),
    )
    return gaps.select(
        "societyId",
        format_month("start").alias("first_month"),
        format_month("end").alias("last_month"),
        (month_diff("start", "end") + 1).alias("n_months"),
        col("spend_after").isNull().alias("ongoing"),
        "spend_before",
        "spend_after",
    ).filter(col("n_months") >= min_months)


def fiscal_year_to_date(
    monthly: DataFrame, first_year: Period, last: date
) -> DataFrame:
    """Compare fiscal year-to-date spend with the prior year, starting from ``first_year``."""
    ytd_window = so_far(monthly_window("societyId", fiscal_start_year("month")))
    ytd, prior_ytd = col("ytd"), col("prior_ytd")
    return (
        dense_totals(monthly, last, first=month_of(first_year.first_day, -12))
        .withColumn("ytd", F.sum("totalAmount").over(ytd_window))
        .withColumn("prior_ytd", lag("ytd", 12).over(monthly_window("societyId")))
        .filter(col("month") >= first_year.first_day)
        .select(
            "societyId",
            format_month("month").alias("yearMonth"),
            "totalAmount",
            ytd,
            prior_ytd,
            safe_divide((ytd - prior_ytd) * 100, F.abs(prior_ytd)).alias("change_pct"),
        )
    )


def spend_drop_alerts(monthly: DataFrame, first: date, last: date) -> DataFrame:
    """Return the months from ``first`` to ``last`` where rolling three-month spend fell sharply.

    Spend must be positive and below half of both the previous quarter and the same quarter a year
    earlier. The year-over-year check prevents alerts on seasonal lows.
    """
    window = monthly_window("societyId")
    recent = col("recent")
    previous = col("previous")
    last_year = col("last_year")
    return (
        dense_totals(monthly, last, first=month_of(first, -DROP_HISTORY_MONTHS))
        .withColumn("recent", F.sum("totalAmount").over(window.rowsBetween(-2, 0)))
        .withColumn("previous", lag(recent, 3).over(window))
        .withColumn("last_year", lag(recent, 12).over(window))
        .filter(col("month") >= first)
        .filter((recent > 0) & (recent * 2 < previous) & (recent * 2 < last_year))
        .select(
            "societyId",
            format_month("month").alias("yearMonth"),
            recent,
            previous,
            last_year,
            safe_divide((previous - recent) * 100, previous).alias("drop_pct"),
        )
    )


def spend_trend(monthly: DataFrame, last: date, min_months: int = 12) -> DataFrame:
    """Fit a least-squares trend to each company's spend from its first month through ``last``.

    Unbilled months count as zero. Their contribution to each sum has a closed form, so the fit
    needs only one aggregation over the billed months.
    """
    amount = col("totalAmount")
    months_ago = month_diff("month", lit(last))
    stats = (
        monthly.filter(col("month") <= last)
        .groupBy("societyId")
        .agg(
            (F.max(months_ago) + 1).alias("n_months"),
            count("*").alias("n_billed"),
            F.sum(amount).alias("spend"),
            F.sum(amount * months_ago).alias("aged_spend"),
            var_pop(amount).alias("billed_variance"),
            (F.min(amount) == F.max(amount)).alias("billed_alike"),
        )
        .filter(col("n_months") >= min_months)
    )
    n = col("n_months").cast("double")
    n_billed = col("n_billed")
    spend = col("spend")
    is_constant = col("billed_alike") & ((n_billed == n) | (spend == 0))
    ss_xy = (spend * (col("n_months") - 1) - col("aged_spend") * 2).cast("double") / 2
    ss_xx = n * (n * n - 1) / 12
    ss_yy = (
        n_billed * col("billed_variance")
        + F.pow(spend, 2) * (n - n_billed) / n_billed / n
    )
    return stats.select(
        "societyId",
        "n_months",
        safe_divide(spend, n).alias("mean_spend"),
        when(is_constant, 0.0).otherwise(ss_xy / ss_xx).alias("slope"),
        when(~is_constant, safe_divide(ss_xy * ss_xy, ss_xx * ss_yy)).alias(
            "r_squared"
        ),
    )


def cohort_retention(monthly: DataFrame, last: date) -> DataFrame:
    """Compute active company counts and retention per cohort and month, through ``last``.

    A company is active in any month with positive spend. Its cohort is its first active month.
    """
    cohort_activity = (
        monthly.filter((col("month") <= last) & (col("totalAmount") > 0))
        .withColumn("cohort", F.first("month").over(monthly_window("societyId")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_active"), F.sum("totalAmount").alias("spend"))
    )
    cohort_size = F.first("n_active").over(monthly_window("cohort"))
    return (
        densify_months(cohort_activity, "cohort", ["n_active", "spend"], last=last)
        .withColumn("cohort_size", cohort_size)
        .select(
            format_month("cohort").alias("cohort"),
            month_diff("cohort", "month").alias("age"),
            "cohort_size",
            "n_active",
            safe_divide(col("n_active"), col("cohort_size")).alias("retention"),
            "spend",
        )
    )
