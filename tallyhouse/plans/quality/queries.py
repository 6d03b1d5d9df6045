"""Data quality queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.plans.ledger import summary_bills
from tallyhouse.plans.quality import company_ids, crm_extract, profile, tie_outs
from tallyhouse.session import materialize, resolve_output_folder
from tallyhouse.sinks.delivery import write_table
from tallyhouse.sources.society_changes import company_states
from tallyhouse.sources.tables import Tables


def crm_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the CRM extract by page for errors, truncated responses, full pages and duplicates."""
    return crm_extract.crm_page_audit(Tables(spark, data_dir).crm_pages)


def crm_first_500(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 organisations in the CRM extract, the limit for a single request."""
    return crm_extract.first_request(Tables(spark, data_dir).organisations)


def company_id_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows per source that match a company, and quarantine rows with invalid ids."""
    tables = Tables(spark, data_dir)
    id_refs = company_ids.company_id_references(
        tables.bills, tables.billings, tables.organisations
    )
    validated_ids = materialize(
        company_ids.validate_company_ids(id_refs, tables.societies)
    )
    invalid_refs = company_ids.invalid_company_references(id_refs, validated_ids)
    write_table(
        invalid_refs, resolve_output_folder(spark, output_dir), "quarantine/company_ids"
    )
    return company_ids.company_id_audit(validated_ids)


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and frequency of every field path in the JSON sources."""
    tables = Tables(spark, data_dir)
    documents = profile.raw_documents(
        tables.bill_export, tables.society_changes, tables.crm_pages
    )
    return profile.document_field_profile(documents)


def spend_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all bills by month and outcome: reported, or the reason for exclusion."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        tie_outs.spend_waterfall(tables.bills, tables.societies)
    )


def overview_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend double-counted in the account overview due to duplicate CRM entries."""
    tables = Tables(spark, data_dir)
    overstatement = tie_outs.overview_overstatement(
        summary_bills(tables.bills), tables.societies, tables.organisations
    )
    return cast_decimals_to_double(overstatement)


def company_copy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the company snapshot with the change log as of the snapshot time."""
    tables = Tables(spark, data_dir)
    return tie_outs.company_copy_drift(
        tables.societies, company_states(tables.society_changes)
    )
