"""Build, save and publish the recurring reports.

Output directory layout:

``saved/<report>``       typed Parquet, read losslessly by downstream reports
``csv/<report>``         the same rows as CSV with a header
``quarantine/<source>``  rejected input rows
``published/<destination>/<table>``  user-facing tables
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from tallyhouse.functions.ids import is_malformed_id
from tallyhouse.plans import ledger
from tallyhouse.plans.reports import companies, consumption, inactivity, overview
from tallyhouse.session import ScratchTable, run_concurrently
from tallyhouse.settings import (
    CRM_STATUS_LABELS,
    CUTOFF,
    DEFAULT_RUN_DATE,
    EXCLUDED_NAMES,
    REPORTED_PERIODS,
    Period,
)
from tallyhouse.sinks.delivery import StagedWrite
from tallyhouse.sinks.files import WrittenTable
from tallyhouse.sinks.publish import Publication, clean_for_spreadsheet, publish_tables
from tallyhouse.sources.crm import page_contents, split_contents
from tallyhouse.sources.tables import Tables

logger = logging.getLogger(__name__)

# Maps an output to the intermediate table saved while building it.
_INTERMEDIATE_TABLES = {
    "fiscal_consumption": "monthly_totals",
    "entity_tabs": "inactive_entities",
}


@dataclass(frozen=True)
class ReportOptions:
    """Configuration for a reporting run.

    Attributes:
        run_date: the reference date for measuring inactivity.
        since: only bills created after this timestamp are included.
        periods: the fiscal years to report, one column each.
        excluded_names: a pattern of company names to exclude from the negotiated rates.
        status_labels: a mapping from CRM status code to label.
        strict_ids: fail on a malformed company id instead of quarantining its row.
        publish_format: the file format of the published tables.
        csv_compression: the compression codec for CSV reports, or ``none``. Defaults to
            uncompressed, except for scheduled runs, which use ``gzip``.
    """

    run_date: date = DEFAULT_RUN_DATE
    since: datetime = CUTOFF
    periods: Sequence[Period] = REPORTED_PERIODS
    excluded_names: str = EXCLUDED_NAMES
    status_labels: Mapping[str, str] = field(default_factory=CRM_STATUS_LABELS.copy)
    strict_ids: bool = False
    publish_format: str = "parquet"
    csv_compression: str | None = None


class Reports:
    """The reports for one extract. Each is written on first access, after its dependencies.

    Reports named in ``keep``, and their intermediate tables, are reused from existing output.
    """

    def __init__(
        self,
        tables: Tables,
        output_dir: str,
        options: ReportOptions | None = None,
        keep: Collection[str] = (),
    ) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.output_dir = output_dir
        self.options = options or ReportOptions()
        self._kept = {
            *keep,
            *(
                _INTERMEDIATE_TABLES[name]
                for name in keep
                if name in _INTERMEDIATE_TABLES
            ),
        }

    @cached_property
    def monthly_totals(self) -> WrittenTable:
        """Spend per company and month. This is the only report that scans the bills."""
        sums = ledger.monthly_sums_with_malformed(self.tables.bills, self.options.since)
        with self._computed_once("monthly_totals", sums) as sums:
            totals = ledger.join_company_names(
                sums.drop("malformed"), self.tables.societies, self.options.strict_ids
            )
            malformed = sums.filter(col("malformed.societyId").isNotNull()).select(
                "malformed.*"
            )
            return self._save(
                "monthly_totals", totals, csv=False, quarantine={"bills": malformed}
            )

    @cached_property
    def fiscal_consumption(self) -> WrittenTable:
        spend = consumption.fiscal_consumption(
            self.monthly_totals.read(), self.options.periods
        )
        order = [
            asc_nulls_last(c) for c in ("societyName", "mois", "societyId", "yearMonth")
        ]
        return self._save("fiscal_consumption", spend, order=order)

    @cached_property
    def inactivity_alerts(self) -> WrittenTable:
        alerts = inactivity.inactivity_alerts(
            self.monthly_totals.read(), self.options.run_date
        )
        return self._save("inactivity_alerts", alerts)

    def yoy_variation(self, current: Period, previous: Period) -> WrittenTable:
        """Compare spend between two fiscal years. Built on demand rather than in every run."""
        variation = consumption.yoy_variation(
            self.monthly_totals.read(), current, previous
        )
        return self._save("yoy_variation", variation)

    @cached_property
    def company_base(self) -> WrittenTable:
        base = companies.company_base(self.tables.societies)
        return self._save(
            "company_base", base, order=[desc_nulls_last("createdAt"), "societyId"]
        )

    @cached_property
    def negotiated_rates(self) -> WrittenTable:
        rates = companies.negotiated_rates(
            self.tables.societies, self.options.excluded_names
        )
        return self._save("negotiated_rates", rates)

    @cached_property
    def billing_entities(self) -> WrittenTable:
        return self._save(
            "billing_entities", companies.billing_entities(self.tables.societies)
        )

    @cached_property
    def inactive_entities(self) -> WrittenTable:
        billings = self.tables.billings
        strict = self.options.strict_ids
        entities = companies.inactive_entities(billings, self.tables.societies, strict)
        malformed = companies.filter_deactivated(billings).filter(
            is_malformed_id(col("companyId"))
        )
        return self._save(
            "inactive_entities", entities, csv=False, quarantine={"billings": malformed}
        )

    @cached_property
    def crm_portfolio(self) -> WrittenTable:
        contents = page_contents(self.tables.crm_pages, self.tables.crm_fields)
        with self._computed_once("crm_portfolio", contents) as contents:
            organisations, failed_pages = split_contents(contents)
            portfolio = overview.crm_portfolio(
                organisations, self.options.status_labels
            )
            return self._save(
                "crm_portfolio", portfolio, quarantine={"crm_pages": failed_pages}
            )

    @cached_property
    def account_overview(self) -> WrittenTable:
        inputs = self._read("fiscal_consumption", "company_base", "crm_portfolio")
        return self._save("account_overview", overview.account_overview(*inputs))

    @cached_property
    def entity_tabs(self) -> list[Publication]:
        """The tables published to ``entities``: deactivated records, then all embedded entities."""
        inactive, embedded = self._read("inactive_entities", "billing_entities")
        tabs = {"Entities_Unactive": inactive, "Entities_Active": embedded.fillna("")}
        return self._publish("entities", tabs)

    @cached_property
    def report_tabs(self) -> list[Publication]:
        """The five tables published to ``reports``, cleaned for spreadsheet use."""
        sources = {
            "conso_updated": "account_overview",
            "tarif_nego": "negotiated_rates",
            "entities": "billing_entities",
            "entities_unactive": "inactive_entities",
        }
        tabs = dict(zip(sources, self._read(*sources.values()), strict=True))
        return self.publish_reports({**tabs, "warning": self.inactivity_alerts.read()})

    def publish_reports(self, tabs: Mapping[str, DataFrame]) -> list[Publication]:
        """Clean tables for spreadsheet use and publish them to the ``reports`` destination."""
        numeric_columns = {
            "sub_price",
            *(period.column for period in self.options.periods),
        }
        cleaned = {
            name: clean_for_spreadsheet(df, numeric_columns)
            for name, df in tabs.items()
        }
        return self._publish("reports", cleaned)

    def _read(self, *names: str) -> list[DataFrame]:
        """Read reports, building them concurrently if needed. They must share no upstream report."""
        saved = run_concurrently(
            self.spark, [partial(getattr, self, name) for name in names]
        )
        return [table.read() for table in saved]

    def _computed_once(
        self, report_name: str, df: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        """Materialize the input of a report and its quarantine, unless the report is reused."""
        return nullcontext(df) if report_name in self._kept else ScratchTable(df)

    def _save(
        self,
        name: str,
        report: DataFrame,
        *,
        csv: bool = True,
        order: Sequence[Column | str] = (),
        quarantine: Mapping[str, DataFrame] | None = None,
    ) -> WrittenTable:
        if name in self._kept:
            path = f"{self.output_dir}/saved/{name}"
            df = self.spark.read.schema(report.schema).parquet(path)
            return WrittenTable(self.spark, path, "parquet", report.schema, df.count())

        with StagedWrite(self.spark, self.output_dir) as writer:

            def write_report() -> WrittenTable:
                saved = writer.write(report, f"saved/{name}")
                if csv:
                    df = writer.preview(saved)
                    df = df.orderBy(*order) if order else df
                    codec = self.options.csv_compression
                    writer.write(df, f"csv/{name}", "csv", compression=codec)
                return saved

            quarantine_writes = [
                partial(writer.write, df, f"quarantine/{source}")
                for source, df in (quarantine or {}).items()
            ]
            saved, *quarantined = run_concurrently(
                self.spark, [write_report, *quarantine_writes]
            )
        for table in quarantined:
            if table.n_rows:
                logger.warning(
                    "%s: %d rows set aside in %s", name, table.n_rows, table.path
                )
        return saved

    def _publish(
        self, destination: str, tabs: Mapping[str, DataFrame]
    ) -> list[Publication]:
        fmt = self.options.publish_format
        publications = publish_tables(
            self.spark, tabs, self.output_dir, destination, fmt
        )
        for publication in publications:
            logger.info(
                "%s/%s: %d cells", destination, publication.name, publication.n_cells
            )
        return publications
