"""Spend filters and the monthly totals that most analyses build on.

A bill counts as spend if it is a summary bill, was created after the cutoff, and references a
known company id (case-insensitive). Refunds are included, and null amounts contribute 0.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, lower, struct, when

from tallyhouse.functions.calendar import (
    fiscal_start_year,
    start_of_day,
    month_of,
    utc_month,
)
from tallyhouse.functions.company import report_name
from tallyhouse.functions.ids import is_malformed_id, normalize_id
from tallyhouse.functions.money import total
from tallyhouse.operators.skew import salted_join
from tallyhouse.settings import CUTOFF, SUMMARY_BILL
from tallyhouse.sources.tables import Tables


def in_scope(since: datetime = CUTOFF) -> Column:
    """Return a predicate for summary bills created after ``since``, regardless of company."""
    return (col("type") == SUMMARY_BILL) & (col("createdAt") > lit(since))


def summary_bills(
    bills: DataFrame, since: datetime = CUTOFF, *extra_columns: Column
) -> DataFrame:
    """Return flattened in-scope bills with their ``month`` and a lowercase company id.

    Company ids are not yet checked against the company table. Plans defer that join until after
    aggregation where possible, when there are far fewer rows and no skew by company.
    """
    return bills.filter(in_scope(since) & col("societyId").isNotNull()).select(
        col("_id").alias("bill_id"),
        lower("societyId").alias("societyId"),
        "billingId",
        "createdAt",
        "storedAt",
        utc_month("createdAt").alias("month"),
        col("price.amount").alias("amount"),
        *extra_columns,
    )


def created_in(first_month: date, last_month: date) -> Column:
    """Return a pushdown-friendly predicate for bills created in an inclusive range of months."""
    created_at = col("createdAt")
    start = start_of_day(month_of(first_month))
    end = start_of_day(month_of(last_month, 1))
    return (created_at >= lit(start)) & (created_at < lit(end))


def companies(societies: DataFrame, *attributes: Column | str) -> DataFrame:
    """Select ``societyId`` and the given attributes for every company."""
    return societies.select(col("_id").alias("societyId"), *attributes)


def join_known_companies(
    totals: DataFrame, societies: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Inner join aggregated rows to the company table, adding the given attributes."""
    return totals.join(companies(societies, *attributes), "societyId")


def counted_bills(summary: DataFrame, societies: DataFrame) -> DataFrame:
    """Filter summary bills to known companies, using a salted semi join to handle skew."""
    company_ids = companies(societies)
    return salted_join(
        summary, company_ids, ["societyId"], "left_semi", row_id="bill_id"
    )


def monthly_sums(summary: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``n_bills`` and ``totalAmount`` by company id, known or not, and ``month``."""
    return summary.groupBy("societyId", "month", *extra_keys).agg(
        count("*").alias("n_bills"), total("amount").alias("totalAmount")
    )


def monthly_sums_with_malformed(
    bills: DataFrame, since: datetime = CUTOFF
) -> DataFrame:
    """Compute monthly sums, keeping each bill with a malformed company id as a separate row.

    The ``malformed`` struct holds the full bill, so it can be quarantined without a second scan.
    """
    malformed_bill = when(is_malformed_id(col("societyId")), struct(bills.columns))
    return monthly_sums(
        summary_bills(bills, since, malformed_bill.alias("malformed")), "malformed"
    )


def join_company_names(
    totals: DataFrame, societies: DataFrame, strict: bool = False
) -> DataFrame:
    """Filter monthly sums to known companies and add ``societyName``.

    If ``strict``, a malformed company id fails the query instead of being dropped.
    """
    if strict:
        totals = totals.withColumn(
            "societyId", normalize_id(col("societyId"), strict=True)
        )
    return join_known_companies(totals, societies, report_name().alias("societyName"))


def monthly_totals(
    summary: DataFrame, societies: DataFrame, strict: bool = False
) -> DataFrame:
    """Aggregate summary bills by company and month, then apply ``join_company_names``."""
    return join_company_names(monthly_sums(summary), societies, strict)


def yearly_totals(
    summary: DataFrame, societies: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Aggregate ``n_bills`` and ``spend`` by known company and fiscal start ``year``."""
    totals = summary.groupBy("societyId", fiscal_start_year("month").alias("year")).agg(
        count("*").alias("n_bills"), total("amount").alias("spend")
    )
    return join_known_companies(totals, societies, *attributes)


def load_monthly_totals(tables: Tables) -> DataFrame:
    """Compute monthly totals from the input tables."""
    return monthly_totals(summary_bills(tables.bills), tables.societies)


def in_trailing_year(run_date: date, years_back: int = 0) -> Column:
    """Return a predicate for ``month`` falling in the twelve full months before ``run_date``.

    ``years_back`` shifts the window back by that many years.
    """
    first_month, last_month = (
        month_of(run_date, offset - 12 * years_back) for offset in (-12, -1)
    )
    return col("month").between(first_month, last_month)
