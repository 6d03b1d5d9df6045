"""Variants of the scheduled reports, run over a directory of input tables.

The scheduled reports themselves write files, so they are defined in ``jobs.queries``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.calendar import month_of
from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.plans.ledger import load_monthly_totals, summary_bills
from tallyhouse.plans.reports import consumption, inactivity
from tallyhouse.settings import CUTOFF, DEFAULT_RUN_DATE
from tallyhouse.sources.tables import Tables


def zero_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fiscal grid with two zero-spend warning tiers: three or two consecutive rows."""
    monthly = load_monthly_totals(Tables(spark, data_dir))
    return cast_decimals_to_double(consumption.zero_spend_tiers(monthly))


def inactivity_alert_history(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backfill inactivity alerts for the 1st and 15th of every month after the cutoff month."""
    tables = Tables(spark, data_dir)
    return inactivity.inactivity_alert_history(
        summary_bills(tables.bills), tables.societies, month_of(CUTOFF, 1), run_date
    )
