"""Build a dossier for each account manager with the full spend history of their alerted companies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    when,
)

from tallyhouse.functions.calendar import format_month, month_spine
from tallyhouse.functions.text import plain_words
from tallyhouse.operators.series import fill_months
from tallyhouse.plans.reports.inactivity import inactivity_alerts
from tallyhouse.session import materialize
from tallyhouse.sinks.delivery import write_table
from tallyhouse.sinks.files import WrittenTable
from tallyhouse.sources.crm import company_records


def get_alerted_histories(
    monthly_spend: DataFrame, societies: DataFrame, orgs: DataFrame, run_date: date
) -> DataFrame:
    """Return all monthly totals for each alerted company, with its last CRM record's ``account``.

    Months in the lookback window with no bills are zero-filled and flagged as ``filled``. The
    alert's ``warning_month`` is set only on the row for the run month.
    """
    monthly_spend = materialize(monthly_spend)
    first_month, *_, run_month = month_spine(run_date)
    alerts = inactivity_alerts(monthly_spend, run_date).drop("totalAmount", "yearMonth")
    return (
        fill_months(
            monthly_spend,
            "societyId",
            ["totalAmount"],
            first=first_month,
            last=run_month,
        )
        .join(alerts, "societyId")
        .join(company_records(orgs, societies, "account"), "societyId", "left")
        .select(
            "account",
            "societyId",
            "societyName",
            format_month("month").alias("yearMonth"),
            "totalAmount",
            "filled",
            when(col("month") == run_month, col("warning_month")).alias(
                "warning_month"
            ),
        )
    )


def write_dossiers(histories: DataFrame, output_dir: str) -> WrittenTable:
    """Write each account's rows to a self-contained ``dossiers/dossier=<name>`` partition.

    All existing dossiers are replaced at once. Large accounts are split across multiple tasks.
    """
    with_partition_key = histories.withColumn(
        "dossier", _safe_folder_name(col("account"))
    )
    rebalanced = with_partition_key.hint("rebalance", col("dossier"))
    ordered = rebalanced.sortWithinPartitions("dossier", "societyId", "yearMonth")
    return write_table(ordered, output_dir, "dossiers", partition_by=["dossier"])


def _safe_folder_name(account: Column) -> Column:
    """Build a readable, filesystem-safe slug with a hash suffix to avoid name collisions."""
    slug = regexp_replace(array_join(plain_words(account), "-"), "[^a-z0-9-]", "")
    name = concat(slug.substr(1, 40), lit("-"), sha2(account, 256).substr(1, 16))
    return coalesce(name, lit("unassigned"))
