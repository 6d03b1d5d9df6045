"""Extracts of the company table and of the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    desc_nulls_last,
    explode,
    lower,
    posexplode,
    struct,
    substring,
)

from tallyhouse.functions import company
from tallyhouse.functions.calendar import date_prefix, parse_day, parse_month
from tallyhouse.functions.money import cast_decimals_to_double, to_number
from tallyhouse.functions.text import lacks_pattern, map_codes, stringify
from tallyhouse.operators import relational
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.ledger import companies
from tallyhouse.plans.quality.crm_extract import REQUEST_LIMIT
from tallyhouse.plans.reports.overview import crm_portfolio
from tallyhouse.settings import CRM_STATUS_LABELS, EXCLUDED_NAMES
from tallyhouse.sinks.publish import JOIN_SUFFIX_PATTERN
from tallyhouse.sources.crm import DELIVERY_ORDER
from tallyhouse.sources.tables import Tables


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's id, stored name and status, using the report column names."""
    societies = Tables(spark, data_dir).societies.select("_id", "name", "status")
    return societies.withColumnsRenamed({"_id": "societyId", "name": "societyName"})


def newest_companies_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all companies sorted by creation time, descending with nulls last."""
    societies = companies(Tables(spark, data_dir).societies, "name", "createdAt")
    return societies.orderBy(desc_nulls_last("createdAt"), "societyId")


def company_report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's stored name and its display name in reports."""
    display_name = company.report_name().alias("societyName")
    return companies(Tables(spark, data_dir).societies, "name", display_name)


def companies_not_excluded(
    spark: SparkSession, data_dir: str, exclude: str = EXCLUDED_NAMES
) -> DataFrame:
    """Return companies of any status whose name does not match the ``exclude`` pattern."""
    company_names = companies(Tables(spark, data_dir).societies, "name")
    return company_names.filter(lacks_pattern(col("name"), exclude))


def company_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each company's nested settings into columns."""
    return companies(
        Tables(spark, data_dir).societies,
        "settings.flight.bluebizz",
        col(company.FLIGHT_CODE).alias("flights"),
        col(company.HOTEL_CODE).alias("hotel"),
        "settings.config.ssoConnect",
        col(company.CARD_HOLDER).alias("amex"),
    )


def company_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company subscription, with its position in the array."""
    exploded_column = posexplode(company.SUBSCRIPTIONS).alias("place", "subscription")
    subscriptions = companies(Tables(spark, data_dir).societies, exploded_column)
    flattened = subscriptions.select(
        "societyId", "place", "subscription.name", "subscription.price.amount"
    )
    return cast_decimals_to_double(flattened)


def company_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pack name and price that reports derive from each company's subscriptions."""
    pack_columns = [
        company.pack_name().alias("pack_name"),
        company.pack_price().alias("pack_price"),
    ]
    return cast_decimals_to_double(
        companies(Tables(spark, data_dir).societies, *pack_columns)
    )


def agreed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's agreed subscription price as raw text and as a parsed number."""
    parsed_price = to_number(col("sub_price")).alias("agreed_price")
    return cast_decimals_to_double(
        companies(Tables(spark, data_dir).societies, "sub_price", parsed_price)
    )


def companies_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each company's non-string attributes to their published string format."""
    societies = Tables(spark, data_dir).societies
    attributes = companies(
        societies, "status", "createdAt", "fullVoucher", "corporateCodes"
    )
    return attributes.select(
        *(stringify(col(f.name), f.dataType).alias(f.name) for f in attributes.schema)
    )


def entity_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and payment method of each embedded billing entity."""
    card_holder = col(company.CARD_HOLDER).alias("card")
    entities = companies(
        Tables(spark, data_dir).societies, card_holder, explode("billings").alias("e")
    )
    payment = company.payment_method(col("e.mandatId"), col("card"))
    return entities.select(
        "societyId", col("e._id").alias("entity_id"), payment.alias("payment")
    )


def company_billing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's billing record ids as a comma-separated string, empty if none."""
    tables = Tables(spark, data_dir)
    nested = relational.lookup_nested(
        companies(tables.societies),
        tables.billings.select("_id", lower("companyId").alias("companyId")),
        "societyId",
        "companyId",
        child_id="_id",
        into="records",
    )
    return nested.select(
        "societyId", array_join("records._id", ",").alias("record_ids")
    )


def billing_records_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join billing records to their company, keeping the record's column when names collide."""
    tables = Tables(spark, data_dir)
    records = tables.billings.select("_id", "companyId", "status", "raison")
    company_lookup = companies(
        tables.societies, struct("_id", "name", "status", "salesName").alias("of")
    )
    keyed_records = records.withColumn("societyId", lower("companyId"))
    joined = salted_join(keyed_records, company_lookup, ["societyId"], row_id="_id")
    return relational.dedupe_column_names(joined.select(*records.columns, "of.*"))


def companies_with_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join companies to their CRM entries, keeping the name column from both sides."""
    portfolio = crm_portfolio(Tables(spark, data_dir).organisations)
    crm_entries = portfolio.select(
        "societyId", "societyName", "company_status", "account"
    )
    return relational.left_join_suffixed(
        company_directory(spark, data_dir), crm_entries, "societyId"
    )


def company_crm_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses of each company and its CRM entries, without the suffixed name columns."""
    return relational.drop_columns_matching(
        companies_with_crm(spark, data_dir), JOIN_SUFFIX_PATTERN
    )


def crm_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all organisation records with their extract position and readable custom field names."""
    return Tables(spark, data_dir).organisations


def crm_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's status code and its report label."""
    label = map_codes(col("status_code"), CRM_STATUS_LABELS).alias("company_status")
    return Tables(spark, data_dir).organisations.select(
        *DELIVERY_ORDER, "status_code", label
    )


def crm_golive_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's raw go-live value and the date prefix used in the portfolio."""
    golive_prefix = date_prefix(col("golive")).alias("company_golive")
    return Tables(spark, data_dir).organisations.select(
        *DELIVERY_ORDER, "golive", golive_prefix
    )


def crm_signature_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's raw signature date, with the month and day parsed from it."""
    signature = col("signature")
    return Tables(spark, data_dir).organisations.select(
        *DELIVERY_ORDER,
        signature,
        parse_month(substring(signature, 1, 7)).alias("signed_in"),
        parse_day(signature).alias("signed_on"),
    )


def single_request_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CRM portfolio from the first 500 organisations, the limit of a single request."""
    orgs = Tables(spark, data_dir).organisations
    return crm_portfolio(orgs.orderBy(*DELIVERY_ORDER).limit(REQUEST_LIMIT))
