"""Entry points that run the account analyses on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.plans.accounts import bookings, entities, history
from tallyhouse.plans.ledger import summary_bills
from tallyhouse.session import resolve_output_folder
from tallyhouse.sinks.delivery import write_table
from tallyhouse.sources.society_changes import company_states
from tallyhouse.sources.tables import Tables


def all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of embedded billing entities and standalone billing records."""
    tables = Tables(spark, data_dir)
    return entities.all_entities(tables.societies, tables.billings)


def entity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare embedded billing entities with the standalone records, field by field."""
    tables = Tables(spark, data_dir)
    return entities.entity_reconciliation(tables.societies, tables.billings)


def payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by shared mandates or cards and sum each group's spend."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        entities.payer_groups(summary_bills(tables.bills), tables.societies)
    )


def company_items_nested(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each active company with its nested item records, then return its item ids."""
    tables = Tables(spark, data_dir)
    nested = bookings.company_items(tables.societies, tables.trip_items)
    output_table = write_table(
        nested, resolve_output_folder(spark, output_dir), "company_items"
    )
    return bookings.list_item_ids(output_table.read())


def company_item_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """List each active company's booked items in pages of at most ``page_size``."""
    tables = Tables(spark, data_dir)
    pages = bookings.company_item_pages(tables.societies, tables.trip_items, page_size)
    return bookings.list_item_ids(pages)


def negotiated_rate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each active company's bookings made at its negotiated rates."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        bookings.negotiated_rate_usage(tables.societies, tables.trip_items)
    )


def billing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billing delays for confirmed items, per booking month and item type."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        bookings.billing_delays(tables.trip_items, tables.bills)
    )


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscription value won, upgraded, downgraded and lost in each month."""
    states = company_states(Tables(spark, data_dir).society_changes)
    return cast_decimals_to_double(history.subscription_movements(states))


def subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agreed subscription prices with list prices, per pack."""
    return cast_decimals_to_double(
        bookings.subscription_revenue(Tables(spark, data_dir).societies)
    )


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each company's name, status, sales rep and pack."""
    return history.company_history(
        company_states(Tables(spark, data_dir).society_changes)
    )


def spend_by_rep_at_bill_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute spend to the sales rep assigned to the company at billing time."""
    tables = Tables(spark, data_dir)
    spend_by_rep = history.spend_by_rep_at_bill_time(
        summary_bills(tables.bills),
        tables.societies,
        company_states(tables.society_changes),
    )
    return cast_decimals_to_double(spend_by_rep)
