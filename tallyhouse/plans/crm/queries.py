"""Entry points that run the CRM analyses on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.plans.crm import agreements, managers, matching
from tallyhouse.plans.ledger import load_monthly_totals, summary_bills
from tallyhouse.settings import DEFAULT_RUN_DATE, REPORTED_PERIODS, Period
from tallyhouse.sources.tables import Tables


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return summary_bills(tables.bills), tables.societies, tables.organisations


def manager_call_list(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank each account manager's companies that are active in the CRM but no longer spending."""
    tables = Tables(spark, data_dir)
    call_list = managers.manager_call_list(
        load_monthly_totals(tables), tables.societies, tables.organisations, run_date
    )
    return cast_decimals_to_double(call_list)


def manager_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account manager's companies by CRM status and sum their spend per fiscal year."""
    return cast_decimals_to_double(
        managers.manager_portfolios(*_load_inputs(spark, data_dir))
    )


def award_attainment(
    spark: SparkSession, data_dir: str, year: Period = REPORTED_PERIODS[-1]
) -> DataFrame:
    """Compare each company's spend in a fiscal year with its awarded volume."""
    return cast_decimals_to_double(
        agreements.award_attainment(*_load_inputs(spark, data_dir), year)
    )


def renewals_due(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return client contracts that end within 180 days, with the spend at risk."""
    return cast_decimals_to_double(
        agreements.renewals_due(*_load_inputs(spark, data_dir), run_date)
    )


def spend_outside_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend billed before a contract was signed, after it ended or after churn."""
    return cast_decimals_to_double(
        agreements.spend_outside_contract(*_load_inputs(spark, data_dir))
    )


def onboarding_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signed, live and billed clients per signature month, with the median delays."""
    return agreements.onboarding_delays(*_load_inputs(spark, data_dir))


def crm_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag companies missing from either source, CRM duplicates and status conflicts."""
    tables = Tables(spark, data_dir)
    return matching.crm_reconciliation(tables.societies, tables.organisations)


def crm_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a company for each unlinked CRM organisation by fuzzy name matching."""
    tables = Tables(spark, data_dir)
    return matching.crm_name_match(tables.societies, tables.organisations)


def crm_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CRM organisations that represent the same client."""
    return matching.crm_duplicate_clusters(Tables(spark, data_dir).organisations)
