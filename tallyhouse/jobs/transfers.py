"""Jobs that import exported documents as typed tables and export the bill register as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.skew import salted_join
from tallyhouse.session import materialize
from tallyhouse.sinks.delivery import write_csv, write_tables
from tallyhouse.sinks.files import WrittenTable
from tallyhouse.sources.bill_export import accepted_bills, parse_export, rejected_lines
from tallyhouse.sources.society_changes import parse_changes, unreadable_changes


def import_bills(export: DataFrame, output_dir: str) -> DataFrame:
    """Write an export's accepted lines to ``bills`` and the others to ``quarantine/bill_export``.

    Returns all distinct lines as parsed.
    """
    lines = materialize(parse_export(export))
    tables = {
        "bills": accepted_bills(lines),
        "quarantine/bill_export": rejected_lines(lines),
    }
    write_tables(tables, output_dir)
    return lines


def import_companies(changes: DataFrame, output_dir: str) -> DataFrame:
    """Write each parsed company document to ``company_documents``, with its ``change_id``.

    Malformed records go to ``quarantine/society_changes``. Deletes carry no document and are
    skipped. Returns the written documents.
    """
    parsed = materialize(parse_changes(changes))
    documents = parsed.filter(col("company").isNotNull()).select(
        "change_id", "company.*"
    )
    rejected = unreadable_changes(parsed)
    tables = {"company_documents": documents, "quarantine/society_changes": rejected}
    return write_tables(tables, output_dir)[0].read()


def export_bill_register(
    bills: DataFrame, billings: DataFrame, output_dir: str
) -> WrittenTable:
    """Write all bills to the ``bill_register`` CSV, with their billing entity name and address."""
    columns = ["_id", "type", "societyId", "createdAt"]
    register = bills.select(*columns, "price.amount", "billingId")
    entities = billings.select(
        col("_id").alias("billingId"), "raison", col("address.label").alias("address")
    )
    enriched = salted_join(register, entities, ["billingId"], "left", row_id="_id")
    return write_csv(enriched.drop("billingId"), output_dir, "bill_register")
