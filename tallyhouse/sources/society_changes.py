"""Read and parse the company change log. Each change carries the document's full after-image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.functions.company import SUBSCRIPTIONS, list_price, pack_name
from tallyhouse.settings import DELETE_OP
from tallyhouse.sources.documents import typed_field, typed_fields, with_document
from tallyhouse.sources.schemas import SOCIETIES_SCHEMA
from tallyhouse.sources.text_files import read_numbered_texts

# Changes are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("changedAt", "change_id")


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read company documents from JSON Lines files as ``society_changes``, one update per line."""
    return with_document(read_numbered_texts(spark, path), "text").select(
        col("number").alias("change_id"),
        typed_field(col("document"), SOCIETIES_SCHEMA, "_id").alias("societyId"),
        lit("update").alias("op"),
        col("savedAt").alias("changedAt"),
        col("text").alias("doc"),
    )


def is_delete() -> Column:
    """Check whether a change is a delete operation."""
    return col("op") == DELETE_OP


def parse_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and parse each into ``company``, keeping the raw ``doc`` on failure."""
    document = col("document")
    return with_document(changes.distinct(), "doc").select(
        "change_id",
        "societyId",
        "op",
        "changedAt",
        when(
            document.isNotNull(), struct(typed_fields(document, SOCIETIES_SCHEMA))
        ).alias("company"),
        when(document.isNull(), col("doc")).alias("doc"),
    )


def unreadable_changes(parsed_changes: DataFrame) -> DataFrame:
    """Return the non-delete changes whose document is missing or malformed."""
    return parsed_changes.filter(col("company").isNull() & ~is_delete()).drop("company")


def company_states(changes: DataFrame) -> DataFrame:
    """Extract the company's name, status, sales rep and pack from each valid change.

    Deletes have ``deleted`` set and null attributes. Other changes without a parseable document
    are dropped. Duplicates are kept, since most consumers are unaffected by them.
    """
    valid_changes = with_document(changes, "doc").filter(
        is_delete() | col("document").isNotNull()
    )
    document = when(~is_delete(), col("document"))
    paths = ["name", "status", "salesName", SUBSCRIPTIONS]
    states = valid_changes.select(
        "societyId",
        *CHANGE_ORDER,
        is_delete().alias("deleted"),
        *(typed_field(document, SOCIETIES_SCHEMA, path) for path in paths),
    )
    return states.withColumns(
        {
            "pack_name": pack_name("subscriptions"),
            "list_price": list_price("subscriptions"),
        }
    ).drop("subscriptions")
