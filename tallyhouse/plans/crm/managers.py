"""Call lists and totals per account manager. Companies without a manager form one group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.calendar import in_period
from tallyhouse.functions.money import total
from tallyhouse.operators.ordered import row_number, scan_in_order
from tallyhouse.plans.ledger import in_trailing_year
from tallyhouse.plans.reports.inactivity import months_inactive
from tallyhouse.session import materialize
from tallyhouse.settings import (
    ALERT_THRESHOLD,
    CRM_ACTIVE,
    CRM_INACTIVE,
    CRM_TEST,
    REPORTED_PERIODS,
    Period,
)
from tallyhouse.sources.crm import company_records, has_status


def manager_call_list(
    monthly_totals: DataFrame, societies: DataFrame, orgs: DataFrame, run_date: date
) -> DataFrame:
    """Return companies that are marked active in the CRM but have an inactivity alert.

    ``priority`` ranks each manager's companies by descending spend in the last twelve full months.
    """
    alerts = (
        monthly_totals.groupBy("societyId")
        .agg(
            months_inactive(run_date).alias("warning_month"),
            total("totalAmount", where=in_trailing_year(run_date)).alias(
                "spend_at_risk"
            ),
        )
        .filter(col("warning_month") >= ALERT_THRESHOLD)
    )
    crm_records = company_records(orgs, societies, "account", "status_code")
    call_list = materialize(
        alerts.join(crm_records.filter(has_status(CRM_ACTIVE)), "societyId").select(
            "societyId", "account", "warning_month", "spend_at_risk"
        )
    )
    sort_keys = [-col("spend_at_risk"), "societyId"]
    return scan_in_order(call_list, ["account"], sort_keys, {"priority": row_number()})


def manager_portfolios(
    summary: DataFrame,
    societies: DataFrame,
    orgs: DataFrame,
    periods: Sequence[Period] = REPORTED_PERIODS,
) -> DataFrame:
    """Count each manager's companies by CRM status and sum their spend per period."""
    spend = summary.groupBy("societyId").agg(
        *(
            total("amount", where=in_period(col("month"), p)).alias(p.column)
            for p in periods
        )
    )
    return (
        company_records(orgs, societies, "account", "status_code")
        .join(spend, "societyId", "left")
        .groupBy("account")
        .agg(
            count("*").alias("n_companies"),
            count_if(has_status(CRM_ACTIVE)).alias("n_active"),
            count_if(has_status(CRM_INACTIVE)).alias("n_inactive"),
            count_if(has_status(CRM_TEST)).alias("n_test"),
            *(total(period.column).alias(period.column) for period in periods),
        )
    )
