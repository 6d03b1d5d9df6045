"""Extracts with one row per bill, billing record or booked item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tallyhouse.functions.calendar import date_parts, fiscal_year, format_month, utc_day
from tallyhouse.functions.ids import is_malformed_id, normalize_id
from tallyhouse.functions.money import cast_decimals_to_double, null_to_zero
from tallyhouse.functions.text import null_to_empty
from tallyhouse.operators.relational import first_per_group, flatten_struct
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.ledger import companies, join_known_companies, summary_bills
from tallyhouse.settings import CUTOFF, SUMMARY_BILL
from tallyhouse.sources.bill_export import accepted_bills, parse_export
from tallyhouse.sources.tables import Tables


def _build_bill_register(bills: DataFrame, *extra_columns: str) -> DataFrame:
    columns = ["_id", "type", "societyId", "createdAt", "price.amount", *extra_columns]
    return cast_decimals_to_double(bills.select(columns))


def summary_bill_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills whose type exactly matches ``SUMMARY_BILL``, regardless of date."""
    return _build_bill_register(
        Tables(spark, data_dir).bills.filter(col("type") == SUMMARY_BILL)
    )


def bills_since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills of any type created strictly after the cutoff."""
    return _build_bill_register(
        Tables(spark, data_dir).bills.filter(col("createdAt") > CUTOFF)
    )


def classified_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bill with its fiscal year and a refund flag."""
    derived_columns = {
        "fiscal_year": fiscal_year(utc_day("createdAt")),
        "is_refund": col("price.amount") < 0,
    }
    return _build_bill_register(
        Tables(spark, data_dir).bills.withColumns(derived_columns), *derived_columns
    )


def bills_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills with null text as empty strings and null amounts as 0, for spreadsheets."""
    filled_bills = Tables(spark, data_dir).bills.select(
        "_id",
        *(null_to_empty(name).alias(name) for name in ("type", "societyId")),
        null_to_zero("price.amount").alias("amount"),
    )
    return cast_decimals_to_double(filled_bills)


def bill_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's raw and normalized company id, with a flag for malformed ids."""
    raw_id = col("societyId")
    return Tables(spark, data_dir).bills.select(
        "_id",
        raw_id,
        normalize_id(raw_id).alias("normalized"),
        is_malformed_id(raw_id).alias("malformed"),
    )


def bill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC reporting month of each bill."""
    month = format_month(utc_day("createdAt")).alias("yearMonth")
    return Tables(spark, data_dir).bills.select("_id", "createdAt", month)


def bill_calendar_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC year and month number of each bill."""
    return Tables(spark, data_dir).bills.select(
        "_id", *date_parts(utc_day("createdAt"))
    )


def bills_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills that reference a known company, with that company's stored name."""
    tables = Tables(spark, data_dir)
    bills = tables.bills.withColumn("societyId", lower("societyId"))
    joined = salted_join(
        bills, companies(tables.societies, "name"), ["societyId"], row_id="_id"
    )
    return _build_bill_register(joined, "name")


def first_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest in-scope bill for each known company."""
    tables = Tables(spark, data_dir)
    bills = summary_bills(tables.bills).select(
        "societyId", "bill_id", "createdAt", "amount"
    )
    earliest_bills = first_per_group(bills, ["societyId"], ["createdAt", "bill_id"])
    return cast_decimals_to_double(
        join_known_companies(earliest_bills, tables.societies)
    )


def bill_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored bills with all accepted exported versions, which carry a ``line_id``."""
    tables = Tables(spark, data_dir)
    exported_bills = accepted_bills(parse_export(tables.bill_export))
    return _build_bill_register(
        tables.bills.unionByName(exported_bills, allowMissingColumns=True), "line_id"
    )


def billing_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company id and status of each billing record, without names or addresses."""
    return Tables(spark, data_dir).billings.select("companyId", "_id", "status")


def flat_trip_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked items with their nested fields flattened into top-level columns."""
    items = flatten_struct(
        Tables(spark, data_dir).trip_items, "society", prefix="society"
    )
    return cast_decimals_to_double(flatten_struct(items, "price"))
