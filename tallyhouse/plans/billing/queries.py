"""Entry points that run billing statements, controls and estimates on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.plans.billing import controls, estimates, statements
from tallyhouse.plans.ledger import load_monthly_totals, summary_bills
from tallyhouse.session import resolve_output_folder
from tallyhouse.settings import DEFAULT_RUN_DATE
from tallyhouse.sinks.delivery import write_table
from tallyhouse.sources.tables import Tables


def _load_bills_and_companies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return summary_bills(tables.bills), tables.societies


def company_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's summary bills, numbered chronologically, with a running total."""
    return cast_decimals_to_double(
        statements.company_statements(*_load_bills_and_companies(spark, data_dir))
    )


def spend_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend by payment method: lodged card, direct debit or transfer."""
    inputs = _load_bills_and_companies(spark, data_dir)
    return cast_decimals_to_double(statements.spend_by_payment_method(*inputs))


def late_bill_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving bills restated each month's spend."""
    inputs = _load_bills_and_companies(spark, data_dir)
    return cast_decimals_to_double(statements.late_bill_restatements(*inputs))


def bill_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that are unusually large for their company, such as data entry errors."""
    return cast_decimals_to_double(
        controls.bill_outliers(*_load_bills_and_companies(spark, data_dir))
    )


def double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate summary bills submitted within minutes of each other."""
    return cast_decimals_to_double(
        controls.double_billing(*_load_bills_and_companies(spark, data_dir))
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the bill it most likely reverses."""
    return cast_decimals_to_double(
        controls.refund_matching(*_load_bills_and_companies(spark, data_dir))
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic monetary-unit sample of each fiscal year's bills."""
    return cast_decimals_to_double(
        controls.audit_sample(*_load_bills_and_companies(spark, data_dir))
    )


def inactive_entity_spend(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find deactivated billing entities that were billed in the last six months."""
    tables = Tables(spark, data_dir)
    spend = controls.inactive_entity_spend(
        summary_bills(tables.bills), tables.societies, tables.billings, run_date
    )
    return cast_decimals_to_double(spend)


def misaddressed_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spend whose billing entity is not registered to the billed company."""
    tables = Tables(spark, data_dir)
    summary = summary_bills(tables.bills)
    findings = controls.misaddressed_bills(summary, tables.societies, tables.billings)
    return cast_decimals_to_double(findings)


def item_bill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills whose amount differs from the total of their booked items."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        controls.item_bill_reconciliation(tables.trip_items, tables.bills)
    )


def approx_billed_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct billed companies by month, fiscal year and overall from stored sketches."""
    sketches = estimates.company_sketches(load_monthly_totals(Tables(spark, data_dir)))
    output_table = write_table(
        sketches, resolve_output_folder(spark, output_dir), "company_sketches"
    )
    return estimates.approx_billed_companies(output_table.read())


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of bill amounts, per month and overall."""
    inputs = _load_bills_and_companies(spark, data_dir)
    return cast_decimals_to_double(estimates.approx_bill_quantiles(*inputs))


def approx_heavy_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which company ids account for at least 1% of a fiscal year's raw bills."""
    return estimates.approx_heavy_companies(Tables(spark, data_dir).bills)
