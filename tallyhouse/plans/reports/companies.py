"""Reports on companies, their negotiated rates and their billing entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, to_json

from tallyhouse.functions.company import (
    CARD_HOLDER,
    FLIGHT_CODE,
    HOTEL_CODE,
    is_active,
    pack_name,
    pack_price,
    payment_method,
    report_name,
)
from tallyhouse.functions.ids import normalize_id
from tallyhouse.functions.text import lacks_pattern
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.ledger import companies
from tallyhouse.settings import EXCLUDED_NAMES, INACTIVE_ENTITY


def company_base(societies: DataFrame) -> DataFrame:
    """Return active companies with their subscription pack, sales rep and settings."""
    return companies(
        societies.filter(is_active()),
        "id",
        report_name().alias("societyName"),
        "status",
        "sub_price",
        "fceCode",
        "createdAt",
        "salesName",
        "fullVoucher",
        pack_name().alias("pack_name"),
        pack_price().alias("pack_price"),
        "settings.flight.bluebizz",
        "settings.config.ssoConnect",
    )


def negotiated_rates(
    societies: DataFrame, exclude_pattern: str = EXCLUDED_NAMES
) -> DataFrame:
    """Return the hotel, flight and corporate rate codes of active companies.

    Companies whose raw name matches ``exclude_pattern`` (case-insensitive) are dropped. Those
    without a name are kept.
    """
    return companies(
        societies.filter(is_active() & lacks_pattern(col("name"), exclude_pattern)),
        report_name().alias("societyName"),
        col(HOTEL_CODE).alias("hotel"),
        col(FLIGHT_CODE).alias("flights"),
        to_json("corporateCodes").alias("corporateCodes"),
    )


def billing_entities(societies: DataFrame) -> DataFrame:
    """Return one row per nested billing entity with its payment method, regardless of status."""
    entities = companies(
        societies,
        report_name().alias("societyName"),
        col(CARD_HOLDER).alias("amex"),
        explode("billings").alias("entity"),
    )
    return entities.select(
        "societyId",
        "societyName",
        "entity.raison",
        col("entity.address.label").alias("address"),
        "entity.service",
        "entity.mandatId",
        col("entity.status").alias("mandat_status"),
        "amex",
        payment_method(col("entity.mandatId"), col("amex")).alias("payment"),
    )


def filter_deactivated(billings: DataFrame) -> DataFrame:
    """Return the deactivated billing records."""
    return billings.filter(col("status") == INACTIVE_ENTITY)


def inactive_entities(
    billings: DataFrame, societies: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the deactivated billing records of known companies, with the raw company name.

    If ``strict`` is set, a malformed company id fails the query instead of being dropped.
    """
    company_id = normalize_id(col("companyId"), strict)
    records = filter_deactivated(billings).withColumn("societyId", company_id)
    joined = salted_join(
        records, companies(societies, "name"), ["societyId"], row_id="_id"
    )
    return joined.select(
        "_id", "name", "raison", col("address.label").alias("address"), "status"
    )
