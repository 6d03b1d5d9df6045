"""Stored results that are updated incrementally on each run instead of being rebuilt."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DateType, IntegerType, LongType

from tallyhouse.functions.calendar import format_month, start_of_day
from tallyhouse.functions.money import MONEY_SUM, total
from tallyhouse.jobs.merges import StoredBills
from tallyhouse.plans.ledger import monthly_totals, join_known_companies, summary_bills
from tallyhouse.plans.reports.inactivity import inactivity_alerts
from tallyhouse.sinks.keyed_table import ID_RANGE_DIGITS, NO_VERSION, KeyedTable
from tallyhouse.sources.schemas import TEXT, record

_TOTALS_SCHEMA = record(
    societyId=TEXT, month=DateType(), n_bills=LongType(), totalAmount=MONEY_SUM
)
_ALERTS_SCHEMA = record(societyId=TEXT, warning_month=IntegerType())


class StoredMonthlyTotals:
    """Monthly spend per company, updated incrementally as exports are merged into ``StoredBills``.

    Version n + 1 of the totals corresponds to version n of the bills, so an interrupted or
    repeated refresh can determine exactly which changes still need to be applied.
    """

    def __init__(self, bills: StoredBills, societies: DataFrame, base_dir: str) -> None:
        self._bills = bills.table
        self._societies = societies
        self.table = KeyedTable(
            societies.sparkSession,
            f"{base_dir}/monthly_totals",
            _TOTALS_SCHEMA,
            ["societyId", "month"],
            range_digits=ID_RANGE_DIGITS,
        )

    def refresh(self) -> None:
        """Aggregate all bills on the first refresh, and apply only new changes on later ones.

        The old version of each changed bill is subtracted and the new version added, which also
        handles changes to a bill's company, month or type. The merge records both versions, so
        the stored bills do not need to be rescanned.
        """
        bills_version = self._bills.version
        applied_version = self.table.version - 1
        if self.table.version == NO_VERSION:
            summary = summary_bills(self._bills.read(bills_version))
            self.table.replace(
                monthly_totals(summary, self._societies), version=bills_version + 1
            )
        elif applied_version < bills_version:
            new_bills = self._bills.changes_since(applied_version)
            old_bills = new_bills.select("previous.*")
            self.table.add(
                self._net(new_bills, old_bills),
                delete=col("n_bills") == 0,
                version=bills_version + 1,
            )

    def _net(self, new_bills: DataFrame, old_bills: DataFrame) -> DataFrame:
        additions = summary_bills(new_bills).withColumn("sign", lit(1))
        retractions = summary_bills(old_bills).withColumn("sign", lit(-1))
        deltas = (
            additions.unionByName(retractions)
            .groupBy(*self.table.keys)
            .agg(
                F.sum("sign").alias("n_bills"),
                total(col("sign") * col("amount")).alias("totalAmount"),
            )
        )
        has_changed = (col("n_bills") != 0) | (col("totalAmount") != 0)
        return join_known_companies(deltas.filter(has_changed), self._societies)

    def compare_with(self, version: int) -> DataFrame:
        """Return every total present in the current table or at ``version``, with its change type."""
        old_total = col("old_total")
        new_total = col("new_total")
        change_type = (
            when(old_total.isNull(), "added")
            .when(new_total.isNull(), "removed")
            .when(old_total != new_total, "changed")
            .otherwise("same")
        )
        return _compare_with_version(
            self.table, version, "totalAmount", "old_total", "new_total"
        ).select(
            "societyId",
            format_month("month").alias("yearMonth"),
            old_total,
            new_total,
            change_type.alias("change"),
        )


class StoredAlerts:
    """The current inactivity alerts, stored under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = KeyedTable(
            spark, f"{base_dir}/inactivity_alerts", _ALERTS_SCHEMA, ["societyId"]
        )

    def update(
        self, bills: DataFrame, societies: DataFrame, run_date: date
    ) -> DataFrame:
        """Merge a run's alerts and return each alert labeled ``new``, ``ongoing`` or ``cleared``.

        Only bills stored before the start of ``run_date`` are used, so past runs are reproducible.
        """
        as_of_bills = summary_bills(bills).filter(
            coalesce("storedAt", "createdAt") < start_of_day(run_date)
        )
        previous_version = self.table.version
        self.table.sync(
            inactivity_alerts(monthly_totals(as_of_bills, societies), run_date)
        )
        change_type = (
            when(col("previous_streak").isNull(), "new")
            .when(col("current_streak").isNull(), "cleared")
            .otherwise("ongoing")
        )
        streaks = _compare_with_version(
            self.table,
            previous_version,
            "warning_month",
            "previous_streak",
            "current_streak",
        )
        return streaks.withColumn("change", change_type)


def _compare_with_version(
    table: KeyedTable, version: int, value_col: str, old_alias: str, new_alias: str
) -> DataFrame:
    previous = table.read(version).select(*table.keys, col(value_col).alias(old_alias))
    current = table.read().select(*table.keys, col(value_col).alias(new_alias))
    return previous.join(current, list(table.keys), "full")
