"""Merge change batches and refresh the published reports on each scheduled run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.money import null_to_zero
from tallyhouse.jobs.merges import StoredBills, StoredCompanies
from tallyhouse.jobs.reporting_run import RunOutcome, run_reporting
from tallyhouse.jobs.reports import ReportOptions
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.keyed_table import NO_VERSION
from tallyhouse.sources.bill_export import read_export_files
from tallyhouse.sources.tables import Tables


@dataclass(frozen=True)
class ChangeBatch:
    """A batch of bill and company changes.

    Attributes:
        bills: export log rows, or a directory of JSON Lines files.
        companies: change log rows.
    """

    bills: DataFrame | str | None = None
    companies: DataFrame | None = None


class ReportingStore:
    """The bill and company tables persisted between runs in ``folder/store``, and their reports.

    Both tables are initialized from ``extract``, which also supplies the other sources.
    """

    def __init__(self, extract: Tables, folder: str) -> None:
        self.extract = extract
        self.folder = folder
        self.bills = StoredBills(extract.bills, f"{folder}/store")
        self.companies = StoredCompanies(extract.societies, f"{folder}/store")

    def merge(self, batch: ChangeBatch) -> Tables:
        """Merge a change batch idempotently and return all source tables."""
        spark, export = self.extract.spark, batch.bills
        if isinstance(export, str):
            export = read_export_files(spark, export)
        merge_args = (self.bills, export), (self.companies, batch.companies)
        bills, societies = run_concurrently(
            spark, [partial(_merge_changes, *args) for args in merge_args]
        )
        return replace(self.extract, frames={"bills": bills, "societies": societies})

    def company_summary(self) -> DataFrame:
        """Summarize each billed company from the last run's saved and published reports."""

        def read_output(name: str) -> DataFrame:
            return self.extract.spark.read.parquet(f"{self.folder}/{name}")

        alerts = read_output("saved/inactivity_alerts").select(
            "societyId", "warning_month"
        )
        packs = read_output("saved/company_base").select("societyId", "pack_name")
        row_counts = (
            read_output("published/reports/conso_updated").groupBy("societyId").count()
        )
        return (
            read_output("saved/monthly_totals")
            .groupBy("societyId", "societyName")
            .agg(
                count("*").cast("int").alias("n_months"),
                F.sum("totalAmount").alias("spend"),
            )
            .join(alerts, "societyId", "left")
            .join(packs, "societyId", "left")
            .join(row_counts, "societyId", "left")
            .withColumn("n_overview_rows", null_to_zero("count"))
            .drop("count")
        )


def _merge_changes(
    stored: StoredBills | StoredCompanies, changes: DataFrame | None
) -> DataFrame:
    if stored.table.version == NO_VERSION:
        stored.table.snapshot()
    if changes is not None:
        stored.merge(changes)
    return stored.read().drop("origin")


def run_scheduled(
    store: ReportingStore,
    batch: ChangeBatch,
    run_date: date,
    options: ReportOptions | None = None,
) -> RunOutcome:
    """Merge a change batch, then rebuild and publish all reports from the full store.

    The final status is logged as for any other run, even if the merge fails. Each run rewrites
    the reports and archives the previous versions, so CSV files are gzipped unless ``options``
    overrides the compression.
    """
    options = options or ReportOptions()
    options = replace(
        options, run_date=run_date, csv_compression=options.csv_compression or "gzip"
    )
    merge_batch = partial(store.merge, batch)
    return run_reporting(store.extract, store.folder, options, refresh=merge_batch)
