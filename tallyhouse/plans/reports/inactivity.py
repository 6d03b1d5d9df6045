"""Inactivity alerts for companies that have stopped spending."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    dayofmonth,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.calendar import (
    format_month,
    month_of,
    month_spine,
    month_diff,
    utc_day,
)
from tallyhouse.functions.money import MONEY, total
from tallyhouse.operators.series import monthly_window, densify_months, zero_streak
from tallyhouse.plans.ledger import join_known_companies
from tallyhouse.settings import ALERT_THRESHOLD, LOOK_BACK_MONTHS


def months_inactive(run_date: date, look_back: int = LOOK_BACK_MONTHS) -> Column:
    """Return an aggregate counting a company's consecutive zero-spend months up to the run month.

    A month has zero spend if it has no bills or its bills net to zero. The count is the number of
    months since the last non-zero total, capped by the look-back window, so no gap filling is
    needed.
    """
    spine = month_spine(run_date, look_back)
    current_month = lit(spine[-1])
    has_spend = (col("totalAmount") != 0) & (col("month") <= current_month)
    last_active_month = F.max(when(has_spend, col("month")))
    return least(month_diff(last_active_month, current_month), lit(len(spine)))


def inactivity_alerts(
    monthly: DataFrame,
    run_date: date,
    look_back: int = LOOK_BACK_MONTHS,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Return billed companies whose inactive month count, ``warning_month``, is >= ``threshold``."""
    return (
        monthly.groupBy("societyId", "societyName")
        .agg(months_inactive(run_date, look_back).alias("warning_month"))
        .filter(col("warning_month") >= threshold)
        .select(
            lit(0).cast(MONEY).alias("totalAmount"),
            "societyName",
            "societyId",
            format_month(lit(run_date)).alias("yearMonth"),
            "warning_month",
        )
    )


def inactivity_alert_history(
    summary: DataFrame,
    societies: DataFrame,
    first_run: date,
    last_run: date,
    run_days: Sequence[int] = (1, 15),
    look_back: int = LOOK_BACK_MONTHS,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Backfill the alerts for runs on ``run_days`` of each month in a single pass.

    Each run includes only bills created before its run date. Earlier months are complete by then,
    so only the run month needs a separate month-to-date total.
    """
    if not all(1 <= day <= 28 for day in run_days):
        raise ValueError("Run days must occur in every month")
    day_of_month = dayofmonth(utc_day("createdAt"))
    measures = {"totalAmount": total("amount")}
    for day in run_days:
        measures[f"bills_before_{day}"] = count_if(day_of_month < day)
        measures[f"spend_before_{day}"] = total("amount", where=day_of_month < day)
    monthly = summary.groupBy("societyId", "month").agg(
        *(m.alias(n) for n, m in measures.items())
    )

    window = monthly_window("societyId")
    dense = densify_months(
        join_known_companies(monthly, societies),
        "societyId",
        [*measures],
        last=month_of(last_run),
    ).withColumns(
        {
            "streak": zero_streak(col("totalAmount"), window),
            "age": row_number().over(window),
        }
    )
    # Months before a company's first bill also count as zero spend, so a streak that begins at
    # the start of its series covers the entire look-back window.
    adjusted_streak = when(col("streak") == col("age"), look_back).otherwise(
        col("streak")
    )
    dense = dense.withColumn(
        "streak_before", lag(adjusted_streak, 1, look_back).over(window)
    )

    def build_alert(day: int) -> Column:
        has_prior_bills = (col("age") > 1) | (col(f"bills_before_{day}") > 0)
        max_streak = len(month_spine(last_run.replace(day=day), look_back))
        streak = least(col("streak_before") + 1, lit(max_streak))
        return struct(
            date_add("month", day - 1).alias("run_date"),
            when(has_prior_bills & (col(f"spend_before_{day}") == 0), streak).alias(
                "warning_month"
            ),
        )

    return (
        dense.select("societyId", inline(array(*map(build_alert, run_days))))
        .filter(col("run_date").between(first_run, last_run))
        .filter(col("warning_month") >= threshold)
        .select("run_date", "societyId", "warning_month")
    )
