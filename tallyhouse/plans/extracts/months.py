"""Company-month extracts: the intermediate steps from bills to the fiscal grid and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lag, lit, when

from tallyhouse.functions import calendar
from tallyhouse.functions.company import report_name
from tallyhouse.functions.money import (
    cast_decimals_to_double,
    pct_change,
    safe_divide,
    round_scaled,
)
from tallyhouse.operators import series
from tallyhouse.operators.relational import left_join_keys, top_row_per_group
from tallyhouse.plans.ledger import (
    companies,
    monthly_sums,
    load_monthly_totals,
    join_known_companies,
    summary_bills,
)
from tallyhouse.plans.spend.trends import dense_totals
from tallyhouse.settings import ALERT_THRESHOLD, DEFAULT_RUN_DATE, REPORTED_PERIODS
from tallyhouse.sources.tables import Tables


def _load_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_monthly_totals(Tables(spark, data_dir))


def _load_look_back_totals(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    spine = calendar.month_spine(run_date)
    return dense_totals(
        _load_monthly_totals(spark, data_dir), spine[-1], first=spine[0]
    )


def _format_monthly_output(df: DataFrame, *columns: Column | str) -> DataFrame:
    year_month = calendar.format_month("month").alias("yearMonth")
    return cast_decimals_to_double(df.select("societyId", year_month, *columns))


def totals_by_typed_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per company id found on bills, including ids that match no company."""
    return _format_monthly_output(
        monthly_sums(summary_bills(Tables(spark, data_dir).bills)), "totalAmount"
    )


def billed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that have an in-scope bill and therefore appear in the spend reports."""
    tables = Tables(spark, data_dir)
    billed_ids = summary_bills(tables.bills).select("societyId").distinct()
    return join_known_companies(
        billed_ids, tables.societies, report_name().alias("societyName")
    )


def company_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join billed companies with the twelve month numbers to form the fiscal grid's spine."""
    return series.cross_join_months(billed_companies(spark, data_dir))


def calendar_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each billed company's twelve months to their totals, one per year billed."""
    totals = _load_monthly_totals(spark, data_dir).withColumn(
        "month_number", F.month("month")
    )
    join_keys = ["societyName", "societyId", "month_number"]
    joined = left_join_keys(company_calendar(spark, data_dir), totals, join_keys)
    return _format_monthly_output(joined, "month_number", "totalAmount")


def totals_by_fiscal_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with their fiscal month label."""
    label = calendar.fiscal_month(F.month("month")).alias("mois")
    return _format_monthly_output(
        _load_monthly_totals(spark, data_dir), label, "totalAmount"
    )


def totals_with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label monthly totals with their reporting period, or null if outside all periods."""
    period = calendar.label_period(col("month"), REPORTED_PERIODS).alias("range")
    return _format_monthly_output(
        _load_monthly_totals(spark, data_dir), period, "totalAmount"
    )


def totals_in_period_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly totals into one column per fiscal year."""
    year_columns = calendar.pivot_periods(
        col("month"), col("totalAmount"), REPORTED_PERIODS
    )
    return _format_monthly_output(_load_monthly_totals(spark, data_dir), *year_columns)


def average_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's average bill amount per month, rounded to cents."""
    average = round_scaled(safe_divide(col("totalAmount"), col("n_bills"))).alias(
        "average_bill"
    )
    return _format_monthly_output(
        _load_monthly_totals(spark, data_dir), "n_bills", average
    )


def best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's highest-spend month in the reporting periods, if any.

    Ties are broken by the earliest month.
    """
    is_reported = calendar.label_period(col("month"), REPORTED_PERIODS).isNotNull()
    score = when(is_reported, col("totalAmount"))
    top_months = top_row_per_group(
        _load_monthly_totals(spark, data_dir), ["societyId"], score, ["month"]
    )
    return _format_monthly_output(top_months, "totalAmount")


def look_back_calendar(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row per company and month in the lookback window."""
    month = explode(array(*map(lit, calendar.month_spine(run_date)))).alias("month")
    return _format_monthly_output(companies(Tables(spark, data_dir).societies, month))


def look_back_billed_months(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the monthly totals within the lookback window."""
    in_lookback = col("month").isin(calendar.month_spine(run_date))
    return _format_monthly_output(
        _load_monthly_totals(spark, data_dir).filter(in_lookback), "totalAmount"
    )


def look_back_unbilled_months(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each billed company's months with no bills in the lookback window."""
    spine = calendar.month_spine(run_date)
    monthly_totals = _load_monthly_totals(spark, data_dir)
    return _format_monthly_output(
        series.missing_months(monthly_totals, "societyId", spine[0], spine[-1])
    )


def filled_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return all monthly totals, with missing lookback months zero-filled and flagged ``filled``."""
    first_month, *_, last_month = calendar.month_spine(run_date)
    monthly_totals = _load_monthly_totals(spark, data_dir)
    filled = series.fill_months(
        monthly_totals, "societyId", ["totalAmount"], first=first_month, last=last_month
    )
    return _format_monthly_output(filled, "totalAmount", "filled")


def look_back_changes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the month-over-month percentage change in spend within the lookback window."""
    amount = col("totalAmount")
    totals = _load_look_back_totals(spark, data_dir, run_date)
    with_previous = totals.withColumn(
        "before", lag(amount).over(series.monthly_window("societyId"))
    ).dropna()
    return _format_monthly_output(
        with_previous, pct_change(amount, col("before")).alias("change_pct")
    )


def look_back_runs(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the lookback months with a ``run_id`` shared by consecutive zero-spend months."""
    run_id = series.run_id(col("totalAmount"), series.monthly_window("societyId"))
    return _format_monthly_output(
        _load_look_back_totals(spark, data_dir, run_date), run_id.alias("run_id")
    )


def look_back_streaks(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the consecutive zero-spend months ending at each month in the lookback window."""
    streak = series.zero_streak(col("totalAmount"), series.monthly_window("societyId"))
    return _format_monthly_output(
        _load_look_back_totals(spark, data_dir, run_date), streak.alias("zero_streak")
    )


def look_back_warnings(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return lookback streaks, setting ``warning_month`` if the current streak triggers an alert."""
    alert = series.streak_alert(col("zero_streak"), ALERT_THRESHOLD)
    is_current_month = col("yearMonth") == f"{run_date:%Y-%m}"
    streaks = look_back_streaks(spark, data_dir, run_date)
    return streaks.withColumn("warning_month", when(is_current_month, alert))


def warned_months(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return only the lookback rows that have a warning."""
    return look_back_warnings(spark, data_dir, run_date).dropna(subset="warning_month")


def zero_quarters(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each company's months, setting ``warning`` to 3 in three-month windows that sum to 0."""
    return _flag_zero_spend_windows(
        _load_monthly_totals(spark, data_dir), run_date, sizes=(3,)
    )


def graded_zero_stretches(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each company's months, setting ``warning`` to the zero-sum window size (3 or 2)."""
    return _flag_zero_spend_windows(
        _load_monthly_totals(spark, data_dir), run_date, sizes=(3, 2)
    )


def _flag_zero_spend_windows(
    monthly_totals: DataFrame, run_date: date, sizes: Sequence[int]
) -> DataFrame:
    filled = dense_totals(monthly_totals, calendar.month_of(run_date))
    window = series.monthly_window("societyId")
    return _format_monthly_output(
        series.flag_zero_windows(filled, col("totalAmount"), window, sizes), "warning"
    )
