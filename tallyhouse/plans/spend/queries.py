"""Spend analysis queries over a directory of input tables.

Queries that compare months end at the last complete month before the run date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.calendar import month_of
from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.plans.ledger import load_monthly_totals, summary_bills, yearly_totals
from tallyhouse.plans.spend import rankings, trends
from tallyhouse.settings import CUTOFF, DEFAULT_RUN_DATE, REPORTED_PERIODS
from tallyhouse.sources.tables import Tables


def _load_yearly_totals(tables: Tables) -> DataFrame:
    return yearly_totals(summary_bills(tables.bills), tables.societies)


def dense_monthly_spend(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a gap-filled monthly series per company, with its running zero-spend streak."""
    monthly = load_monthly_totals(Tables(spark, data_dir))
    return cast_decimals_to_double(
        trends.dense_monthly_spend(monthly, month_of(run_date))
    )


def dormancy_spells(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find periods of two or more zero-spend months and flag those that are still ongoing."""
    monthly = load_monthly_totals(Tables(spark, data_dir))
    return cast_decimals_to_double(trends.dormancy_spells(monthly, month_of(run_date)))


def fiscal_year_to_date(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare fiscal year-to-date spend with the same period of the prior year."""
    monthly = load_monthly_totals(Tables(spark, data_dir))
    ytd = trends.fiscal_year_to_date(monthly, REPORTED_PERIODS[1], month_of(run_date))
    return cast_decimals_to_double(ytd)


def spend_drop_alerts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find rolling quarters with spend down over 50% on both the prior quarter and prior year."""
    monthly = load_monthly_totals(Tables(spark, data_dir))
    first_comparable = month_of(CUTOFF, trends.DROP_HISTORY_MONTHS)
    alerts = trends.spend_drop_alerts(monthly, first_comparable, month_of(run_date, -1))
    return cast_decimals_to_double(alerts)


def spend_trend(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Fit a linear trend to each company's monthly spend to measure growth or decline."""
    return trends.spend_trend(
        load_monthly_totals(Tables(spark, data_dir)), month_of(run_date, -1)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute monthly retention for company cohorts defined by their first month of spend."""
    monthly = load_monthly_totals(Tables(spark, data_dir))
    return cast_decimals_to_double(
        trends.cohort_retention(monthly, month_of(run_date, -1))
    )


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-spend month per company and fiscal year."""
    return cast_decimals_to_double(
        rankings.peak_month(load_monthly_totals(Tables(spark, data_dir)))
    )


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by spend per fiscal year, with their prior-year rank."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        rankings.top_spenders(_load_yearly_totals(tables), tables.societies)
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify companies as A, B or C by their cumulative share of each fiscal year's spend."""
    return cast_decimals_to_double(
        rankings.spend_concentration(_load_yearly_totals(Tables(spark, data_dir)))
    )


def spend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each fiscal year's spend change by won, lost, growing and shrinking companies."""
    years = [period.first_day.year for period in REPORTED_PERIODS[1:]]
    return cast_decimals_to_double(
        rankings.spend_bridge(_load_yearly_totals(Tables(spark, data_dir)), years)
    )


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and billed companies by fiscal year, sales rep and pack, with subtotals."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        rankings.spend_cube(summary_bills(tables.bills), tables.societies)
    )
