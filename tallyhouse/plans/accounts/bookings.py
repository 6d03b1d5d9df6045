"""Booking and subscription analyses for active companies.

Items reference a company by ``id``, which is not unique; companies sharing it all get the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    create_map,
    date_diff,
    explode,
    lit,
    median,
    percentile,
    size,
)

from tallyhouse.functions.calendar import format_month, utc_day
from tallyhouse.functions.company import (
    FLIGHT_CODE,
    HOTEL_CODE,
    is_active,
    list_price,
    pack_name,
)
from tallyhouse.functions.money import safe_divide, to_number, total
from tallyhouse.operators.relational import lookup_nested, nest_in_pages
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.ledger import companies
from tallyhouse.settings import CONFIRMED_ITEM


def company_items(societies: DataFrame, trip_items: DataFrame) -> DataFrame:
    """Return each active company with its full item records in an ``items`` array, sorted by id.

    A company with a null ``id`` matches items with no company. Raises an error if a company's
    items do not fit in one row (about five million items).
    """
    active = companies(societies.filter(is_active()), "id")
    return lookup_nested(
        active, trip_items, "id", "society._id", child_id="_id", into="items"
    )


def company_item_pages(
    societies: DataFrame, trip_items: DataFrame, page_size: int
) -> DataFrame:
    """Like ``company_items``, but with one row per ``page`` to support companies of any size."""
    active = companies(societies.filter(is_active()), "id")
    return nest_in_pages(
        active,
        trip_items,
        "id",
        "society._id",
        child_id="_id",
        into="items",
        page_size=page_size,
    )


def list_item_ids(nested: DataFrame) -> DataFrame:
    """Replace ``items`` with an item count and a comma-separated list of ids."""
    ids = col("items._id")
    item_columns = {"n_items": size(ids).cast("long"), "item_ids": array_join(ids, ",")}
    return nested.withColumns(item_columns).drop("items")


def negotiated_rate_usage(societies: DataFrame, trip_items: DataFrame) -> DataFrame:
    """Compute the share of confirmed items at a negotiated rate per active company and item type.

    Items are pre-aggregated per rate code and overall. Each company joins only to its overall
    total and the totals for its own codes, never to individual items or other codes.
    """
    corporate_codes = array_distinct(array_compact("corporateCodes"))
    codes_by_type = {
        "hotel": array_compact(array(HOTEL_CODE)),
        "flight": array_compact(array(FLIGHT_CODE)),
        "train": corporate_codes,
        "car": corporate_codes,
    }
    agreements = create_map(
        *(lit(part) for entry in codes_by_type.items() for part in entry)
    )
    company_codes = (
        companies(
            societies.filter(is_active()),
            "id",
            explode(agreements).alias("type", "codes"),
        )
        .filter(col("id").isNotNull() & (size("codes") > 0))
        .withColumn("rateCode", explode(array_append("codes", None)))
    )
    item_totals = (
        trip_items.filter(col("status") == CONFIRMED_ITEM)
        .withColumn("scope", explode(array_distinct(array("rateCode", lit(None)))))
        .groupBy(col("society._id").alias("id"), "type", col("scope").alias("rateCode"))
        .agg(count("*").alias("n"), total("price.amount").alias("amount"))
    )
    # A null code means "any rate" on both sides; wrap it in an array to make the join null-safe.
    company_codes, item_totals = (
        df.withColumn("scope", array("rateCode")) for df in (company_codes, item_totals)
    )
    joined = salted_join(
        company_codes,
        item_totals.drop("rateCode"),
        ["id", "type", "scope"],
        row_id="societyId",
    )
    is_overall = col("rateCode").isNull()
    n_items = total("n", where=is_overall)
    n_negotiated = total("n", where=~is_overall)
    return joined.groupBy("societyId", "type").agg(
        n_items.alias("n_items"),
        n_negotiated.alias("n_negotiated"),
        safe_divide(n_negotiated, n_items).alias("usage"),
        (total("amount", where=is_overall) - total("amount", where=~is_overall)).alias(
            "off_rate_amount"
        ),
    )


def billing_delays(trip_items: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute confirmed items' billing delay in calendar days, per booking month and item type.

    Percentiles are exact and only include items with a dated bill. They are merged from counts
    per whole-day delay, so the aggregation state is bounded by the date range.
    """
    items = trip_items.filter(
        (col("status") == CONFIRMED_ITEM) & col("createdAt").isNotNull()
    )
    bill_dates = bills.select(
        col("_id").alias("billId"), utc_day("createdAt").alias("billed_on")
    )
    booked_on = utc_day("createdAt")
    delay_days = date_diff("billed_on", booked_on)
    return (
        salted_join(items, bill_dates, ["billId"], "left", row_id="_id")
        .groupBy(format_month(booked_on).alias("yearMonth"), "type")
        .agg(
            count("*").alias("n_items"),
            count(delay_days).alias("n_billed"),
            median(delay_days).alias("median_days"),
            percentile(delay_days, 0.9).alias("p90_days"),
            total("price.amount", where=delay_days.isNull()).alias("unbilled_amount"),
        )
    )


def subscription_revenue(societies: DataFrame) -> DataFrame:
    """Compare active companies' agreed subscription prices with list prices, per pack.

    The agreed price is free text; ``n_unreadable`` counts values that do not parse as a number.
    """
    prices = societies.filter(is_active()).select(
        pack_name().alias("pack_name"),
        "sub_price",
        list_price().alias("listed"),
        to_number(col("sub_price")).alias("agreed"),
    )
    agreed_price = col("agreed")
    return prices.groupBy("pack_name").agg(
        count("*").alias("n_companies"),
        count_if(col("sub_price").isNotNull() & agreed_price.isNull()).alias(
            "n_unreadable"
        ),
        total("listed").alias("list_total"),
        total(agreed_price).alias("agreed_total"),
        count_if(agreed_price < col("listed")).alias("n_discounted"),
    )
