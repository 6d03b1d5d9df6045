"""Attributes derived from a row of the ``societies`` table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    get,
    lit,
    replace,
    when,
)

from tallyhouse.functions.money import MONEY_SUM, null_to_zero
from tallyhouse.settings import ACTIVE_COMPANY, BANK_TRANSFER, DIRECT_DEBIT, LODGED_CARD

SUBSCRIPTIONS = "settings.subscriptions"
CARD_HOLDER = "settings.amex.cardHolderName"
HOTEL_CODE = "settings.hotel.SAB"
FLIGHT_CODE = "settings.flight.sabre.vendor"


def is_active() -> Column:
    """Return whether the company is an active client."""
    return col("status") == ACTIVE_COMPANY


def report_name(name: Column | str = "name") -> Column:
    """Format a name for reports, replacing ``+Simple``, which spreadsheets parse as a formula."""
    return replace(name, lit("+Simple"), lit("Plus Simple"))


def first_present(values: Column | str) -> Column:
    """Return the first non-null element of an array, or null if there is none."""
    return get(array_compact(values), 0)


def length_or_zero(values: Column | str) -> Column:
    """Return the length of an array, or 0 if the array is null."""
    return null_to_zero(array_size(values))


def pack_name(subscriptions_col: str = SUBSCRIPTIONS) -> Column:
    """Return the company's pack, defined as its first non-null subscription name."""
    return first_present(f"{subscriptions_col}.name")


def pack_price(subscriptions_col: str = SUBSCRIPTIONS) -> Column:
    """Return the first non-null subscription price.

    It may come from a different subscription than ``pack_name``.
    """
    return first_present(f"{subscriptions_col}.price.amount")


def list_price(subscriptions_col: str = SUBSCRIPTIONS) -> Column:
    """Sum the company's subscription prices, returning 0 if it has none."""
    total_price = aggregate(
        f"{subscriptions_col}.price.amount",
        lit(0).cast(MONEY_SUM),
        lambda acc, price: (acc + null_to_zero(price)).cast(MONEY_SUM),
    )
    return null_to_zero(total_price)


def payment_method(mandate: Column, card_holder: Column) -> Column:
    """Return an entity's payment method. The company's lodged card overrides the entity's mandate.

    Only null counts as missing; an empty string counts as present.
    """
    return (
        when(card_holder.isNotNull(), LODGED_CARD)
        .when(mandate.isNotNull(), DIRECT_DEBIT)
        .otherwise(BANK_TRANSFER)
    )
