"""Entry points that fit each model on a directory of input tables.

Models with holdout metrics write them to ``metrics`` under ``output_dir``. The holdout quarter
is the last three full months before the run date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.calendar import month_of
from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.models import anomalies, churn, dormancy, forecast, seasonality
from tallyhouse.plans.ledger import load_monthly_totals, summary_bills
from tallyhouse.settings import DEFAULT_RUN_DATE, REPORTED_PERIODS
from tallyhouse.sources.tables import Tables


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the predicted churn risk and actual outcome for each recently billed company."""
    tables = Tables(spark, data_dir)
    scored = churn.churn_risk(
        summary_bills(tables.bills), tables.societies, month_of(run_date, -3)
    )
    return scored.report("churn_risk", output_dir)


def spend_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return each company's forecast and actual spend for the holdout months."""
    monthly = load_monthly_totals(Tables(spark, data_dir))
    forecasts = forecast.spend_forecast(monthly, month_of(run_date, -3))
    return forecasts.report("spend_forecast", output_dir)


def seasonality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into four segments by their seasonal spend profile."""
    start = REPORTED_PERIODS[0].first_day
    end = REPORTED_PERIODS[-1].last_day
    return seasonality.seasonality_segments(
        load_monthly_totals(Tables(spark, data_dir)), start, end
    )


def dormancy_outlook(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Project the number of active and dormant companies for each of the next 24 months."""
    monthly = load_monthly_totals(Tables(spark, data_dir))
    return dormancy.dormancy_outlook(monthly, month_of(run_date, -1))


def bill_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each counted bill for anomalies in its amount, timing, entity and kind."""
    tables = Tables(spark, data_dir)
    scores = anomalies.bill_anomaly_scores(
        summary_bills(tables.bills), tables.societies
    )
    return cast_decimals_to_double(scores)
