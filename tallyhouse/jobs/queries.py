"""Batch job entry points that run on a directory of input tables.

Each job writes under ``output_dir``, or to a session-scoped temporary directory, then reads its
output back and returns it. ``options`` are the fields of ``ReportOptions``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from tallyhouse.functions.calendar import start_of_day, month_of
from tallyhouse.functions.company import (
    FLIGHT_CODE,
    SUBSCRIPTIONS,
    length_or_zero,
    pack_name,
)
from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.functions.text import null_to_empty
from tallyhouse.jobs import dossiers, transfers
from tallyhouse.jobs.incremental import StoredAlerts, StoredMonthlyTotals
from tallyhouse.jobs.merges import StoredBills, StoredCompanies
from tallyhouse.jobs.reporting_run import SUCCESS, run_reporting, read_step_log
from tallyhouse.jobs.reports import ReportOptions, Reports
from tallyhouse.jobs.schedule import ChangeBatch, ReportingStore, run_scheduled
from tallyhouse.plans.crm import master_records
from tallyhouse.plans.ledger import load_monthly_totals
from tallyhouse.plans.reports import consumption
from tallyhouse.session import materialize, resolve_output_folder
from tallyhouse.settings import DEFAULT_RUN_DATE, REPORTED_PERIODS, Period
from tallyhouse.sinks.delivery import write_csv, write_tables
from tallyhouse.sinks.keyed_table import NO_VERSION
from tallyhouse.sinks.publish import publish_counts
from tallyhouse.sources.tables import Tables


def _build_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None, **options
) -> Reports:
    return Reports(
        Tables(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        ReportOptions(**options),
    )


def monthly_consumption(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return each company's monthly spend, as saved for downstream reports."""
    totals = _build_reports(
        spark, data_dir, output_dir, **options
    ).monthly_totals.read()
    return cast_decimals_to_double(consumption.monthly_consumption(totals))


def fiscal_consumption(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return monthly spend with one column per fiscal year and a zero-spend warning."""
    reports = _build_reports(spark, data_dir, output_dir, **options)
    return cast_decimals_to_double(reports.fiscal_consumption.read())


def inactivity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return companies with no spend for at least two months as of the run date."""
    reports = _build_reports(spark, data_dir, output_dir, **options)
    return cast_decimals_to_double(reports.inactivity_alerts.read())


def yoy_variation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    current: Period = REPORTED_PERIODS[-1],
    previous: Period = REPORTED_PERIODS[-2],
    **options,
) -> DataFrame:
    """Return each company's change in spend between two fiscal years, by month."""
    reports = _build_reports(spark, data_dir, output_dir, **options)
    return cast_decimals_to_double(reports.yoy_variation(current, previous).read())


def company_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return active companies with their subscription pack, sales rep and settings."""
    return cast_decimals_to_double(
        _build_reports(spark, data_dir, output_dir, **options).company_base.read()
    )


def negotiated_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return the negotiated rate codes of active companies."""
    return _build_reports(
        spark, data_dir, output_dir, **options
    ).negotiated_rates.read()


def billing_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return every embedded billing entity with its payment method."""
    return _build_reports(
        spark, data_dir, output_dir, **options
    ).billing_entities.read()


def inactive_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return deactivated billing records with their company name."""
    return _build_reports(
        spark, data_dir, output_dir, **options
    ).inactive_entities.read()


def crm_portfolio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return the status, dates, award and account manager of every CRM organisation."""
    return _build_reports(spark, data_dir, output_dir, **options).crm_portfolio.read()


def account_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return fiscal spend joined with each company's subscription and CRM records."""
    reports = _build_reports(spark, data_dir, output_dir, **options)
    return cast_decimals_to_double(reports.account_overview.read())


def published_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Clean, publish and return the account overview."""
    reports = _build_reports(spark, data_dir, output_dir, **options)
    [published] = reports.publish_reports(
        {"conso_updated": reports.account_overview.read()}
    )
    return cast_decimals_to_double(published.table.read())


def published_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Clean, publish and return the negotiated rates without running the full pipeline."""
    reports = _build_reports(spark, data_dir, output_dir, **options)
    [published] = reports.publish_reports(
        {"tarif_nego": reports.negotiated_rates.read()}
    )
    return published.table.read()


def entity_tabs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return the union of the two published entity tables with a common schema."""
    inactive, embedded = (
        tab.table.read().withColumn("tab", lit(tab.name))
        for tab in _build_reports(spark, data_dir, output_dir, **options).entity_tabs
    )
    column_mapping = {
        "_id": "row_id",
        "societyId": "row_id",
        "societyName": "name",
        "mandat_status": "status",
    }
    return (
        inactive.withColumnsRenamed(column_mapping)
        .unionByName(
            embedded.withColumnsRenamed(column_mapping), allowMissingColumns=True
        )
        .select("tab", "row_id", "name", "raison", "address", "status", "payment")
    )


def entity_tab_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return row, column and cell counts for the two published entity tables."""
    return publish_counts(
        spark, _build_reports(spark, data_dir, output_dir, **options).entity_tabs
    )


def report_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return row, column and cell counts for all seven published tables."""
    reports = _build_reports(spark, data_dir, output_dir, **options)
    return publish_counts(spark, [*reports.report_tabs, *reports.entity_tabs])


def reporting_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Run the full reporting pipeline and return the outcome of each step."""
    folder = resolve_output_folder(spark, output_dir)
    outcome = run_reporting(Tables(spark, data_dir), folder, ReportOptions(**options))
    return (
        read_step_log(spark, folder)
        .filter(col("attempt") == outcome.attempt)
        .drop("attempt")
    )


def reporting_run_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Simulate a run with a missing CRM extract, resume it, and return the step log."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    without_crm = replace(
        tables, paths={"crm_pages": f"{folder}/crm-extract-not-delivered"}
    )
    for sources in (without_crm, tables):
        run_reporting(sources, folder, ReportOptions(**options), resume=True)
    return read_step_log(spark, folder)


def bill_export_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each bill export line with its validation result and, if valid, its typed values."""
    export = Tables(spark, data_dir).bill_export
    lines = transfers.import_bills(export, resolve_output_folder(spark, output_dir))
    flattened = lines.withColumn("amount", col("price.amount")).drop(
        "exportedAt", "price", "doc"
    )
    return cast_decimals_to_double(flattened)


def society_documents_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store the company documents in the change log and return a summary of each."""
    changes = Tables(spark, data_dir).society_changes
    return transfers.import_companies(
        changes, resolve_output_folder(spark, output_dir)
    ).select(
        "change_id",
        "_id",
        "name",
        "status",
        "createdAt",
        "sub_price",
        col(FLIGHT_CODE).alias("flights"),
        "settings.config.ssoConnect",
        length_or_zero(SUBSCRIPTIONS).alias("n_subscriptions"),
        length_or_zero("billings").alias("n_entities"),
        null_to_empty(array_join("billings._id", ",")).alias("entity_ids"),
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the bill register to CSV and read it back."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    register = transfers.export_bill_register(tables.bills, tables.billings, folder)
    return cast_decimals_to_double(register.read())


def billing_register_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all billing records to CSV, with the nested address as JSON, and read them back."""
    billings = Tables(spark, data_dir).billings
    return write_csv(
        billings, resolve_output_folder(spark, output_dir), "billing_register"
    ).read()


def bills_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export into the stored bills and return the latest version of each bill."""
    tables = Tables(spark, data_dir)
    bills = StoredBills(tables.bills, resolve_output_folder(spark, output_dir))
    if bills.table.version == NO_VERSION:
        bills.table.snapshot()
    bills.merge(tables.bill_export)
    columns = [
        "_id",
        "type",
        "societyId",
        "billingId",
        "createdAt",
        "price.amount",
        "origin",
    ]
    return cast_decimals_to_double(bills.read().select(columns))


def societies_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes and return a summary of each company."""
    tables = Tables(spark, data_dir)
    companies = StoredCompanies(
        tables.societies, resolve_output_folder(spark, output_dir)
    )
    if companies.table.version == NO_VERSION:
        companies.table.snapshot()
    companies.merge(tables.society_changes)
    return companies.read().select(
        col("_id").alias("societyId"),
        "name",
        "status",
        "salesName",
        pack_name().alias("pack_name"),
        length_or_zero("billings").alias("n_entities"),
        "origin",
    )


def monthly_consumption_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the stored monthly totals before and after merging the bill export."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    bills = StoredBills(tables.bills, folder)
    totals = StoredMonthlyTotals(bills, tables.societies, folder)
    totals.refresh()
    previous_version = totals.table.version
    bills.merge(tables.bill_export)
    totals.refresh()
    return cast_decimals_to_double(totals.compare_with(previous_version))


def alert_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return inactivity alerts that are new, ongoing or cleared since the stored run.

    If no run is stored yet, a baseline is first computed as of one month earlier.
    """
    tables = Tables(spark, data_dir)
    alerts = StoredAlerts(spark, resolve_output_folder(spark, output_dir))
    if alerts.table.version == NO_VERSION:
        baseline_date = month_of(run_date, -1).replace(day=min(run_date.day, 28))
        alerts.update(tables.bills, tables.societies, baseline_date)
    return alerts.update(tables.bills, tables.societies, run_date)


def scheduled_reporting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return a summary of each billed company for three weekly runs ending on ``run_date``.

    The first run merges no changes, the second those logged before its date, the third the rest.
    """
    tables = Tables(spark, data_dir)
    store = ReportingStore(tables, resolve_output_folder(spark, output_dir))
    run_dates = [run_date - timedelta(weeks=weeks_ago) for weeks_ago in (2, 1, 0)]
    is_early_export, is_early_change = (
        col(name) < start_of_day(run_dates[1]) for name in ("exportedAt", "changedAt")
    )
    batches = [
        ChangeBatch(),
        ChangeBatch(
            tables.bill_export.filter(is_early_export),
            tables.society_changes.filter(is_early_change),
        ),
        ChangeBatch(
            tables.bill_export.filter(~is_early_export),
            tables.society_changes.filter(~is_early_change),
        ),
    ]
    summaries = []
    for batch_date, batch in zip(run_dates, batches, strict=True):
        outcome = run_scheduled(store, batch, batch_date)
        if outcome.status != SUCCESS:
            raise RuntimeError(f"The run of {batch_date} failed: {outcome.message}")
        # Materialize the summary now, because the next run overwrites the reports.
        summary = store.company_summary().select(lit(batch_date).alias("run_date"), "*")
        summaries.append(materialize(summary))
    return cast_decimals_to_double(reduce(DataFrame.union, summaries))


def manager_dossiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write and return the spend history of each account manager's companies with alerts."""
    tables = Tables(spark, data_dir)
    histories = dossiers.get_alerted_histories(
        load_monthly_totals(tables), tables.societies, tables.organisations, run_date
    )
    written = dossiers.write_dossiers(
        histories, resolve_output_folder(spark, output_dir)
    )
    return cast_decimals_to_double(written.read().drop("dossier"))


def crm_master_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one CRM master record per company and quarantine unmatched organisations."""
    tables = Tables(spark, data_dir)
    linked = master_records.linked_organisations(tables.organisations, tables.societies)
    outputs = {
        "crm_master_records": master_records.master_records(linked),
        "quarantine/unlinked_organisations": linked.filter("linked_to IS NULL").drop(
            "linked_to"
        ),
    }
    return write_tables(outputs, resolve_output_folder(spark, output_dir))[0].read()
