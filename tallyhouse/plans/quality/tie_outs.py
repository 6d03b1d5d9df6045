"""Reconciliation of reports with their sources: exclusions, double counting and stale data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    lower,
    struct,
    when,
)

from tallyhouse.functions.calendar import format_month, label_period, utc_month
from tallyhouse.functions.company import pack_name
from tallyhouse.functions.ids import is_malformed_id
from tallyhouse.functions.money import total
from tallyhouse.functions.text import normalize_join_key
from tallyhouse.operators.relational import last_per_group
from tallyhouse.plans.ledger import companies, join_known_companies
from tallyhouse.settings import (
    COMPANY_SNAPSHOT_TIME,
    CUTOFF,
    REPORTED_PERIODS,
    SUMMARY_BILL,
    Period,
)
from tallyhouse.sources.society_changes import CHANGE_ORDER


def spend_waterfall(
    bills: DataFrame,
    societies: DataFrame,
    since: datetime = CUTOFF,
    periods: Sequence[Period] = REPORTED_PERIODS,
) -> DataFrame:
    """Aggregate all bills by month and ``fate``: ``reported`` or the first matching exclusion rule.

    The totals reconcile with the raw table and explain any difference from the fiscal report.
    """
    created_at = col("createdAt")
    bill_type = col("type")
    company_id = col("societyId")
    filter_reason = (
        when(~normalize_join_key(bill_type).eqNullSafe(SUMMARY_BILL), "other_type")
        .when(created_at.isNull(), "no_date")
        .when(created_at <= since, "before_cutoff")
        .when(bill_type != SUMMARY_BILL, "misspelled_type")
    )
    per_company = bills.groupBy(
        lower(company_id).alias("societyId"),
        utc_month(created_at).alias("month"),
        filter_reason.alias("filtered_out"),
    ).agg(count("*").alias("n_bills"), total("price.amount").alias("amount"))
    unmatched_reason = (
        when(company_id.isNull(), "no_company")
        .when(is_malformed_id(company_id), "malformed_company")
        .when(col("is_known").isNull(), "unknown_company")
        .when(label_period(col("month"), periods).isNull(), "outside_periods")
    )
    outcome = coalesce("filtered_out", unmatched_reason, lit("reported"))
    return (
        per_company.join(
            companies(societies, lit(True).alias("is_known")), "societyId", "left"
        )
        .groupBy(format_month("month").alias("yearMonth"), outcome.alias("fate"))
        .agg(F.sum("n_bills").alias("n_bills"), F.sum("amount").alias("amount"))
    )


def overview_overstatement(
    summary: DataFrame,
    societies: DataFrame,
    orgs: DataFrame,
    periods: Sequence[Period] = REPORTED_PERIODS,
) -> DataFrame:
    """Return the companies duplicated in the account overview and their overstated spend.

    The overview's join fans out to one row per CRM entry for each month, so every extra entry
    counts the company's full reported spend again.
    """
    dupes = (
        orgs.groupBy("societyId")
        .agg(count("*").alias("n_entries"))
        .filter("n_entries > 1")
    )
    reported = summary.filter(label_period(col("month"), periods).isNotNull())
    spend = reported.groupBy("societyId").agg(total("amount").alias("spend"))
    return join_known_companies(dupes.join(spend, "societyId"), societies).withColumn(
        "overstated_by", col("spend") * (col("n_entries") - 1)
    )


def company_copy_drift(
    societies: DataFrame,
    states: DataFrame,
    snapshot_time: datetime = COMPANY_SNAPSHOT_TIME,
) -> DataFrame:
    """Compare the company snapshot with the change log replayed up to ``snapshot_time``.

    Merging later changes into the snapshot is only safe where ``finding`` is ``same``.
    ``differing`` lists the mismatched fields.
    """
    fields = ["name", "status", "salesName", "pack_name"]
    prior_states = states.filter(col("changedAt") < snapshot_time).drop("list_price")
    replayed = last_per_group(prior_states, ["societyId"], CHANGE_ORDER).filter(
        ~col("deleted")
    )
    row = struct(fields)
    snapshot = companies(
        societies.withColumn("pack_name", pack_name()), row.alias("copied")
    )
    joined = snapshot.join(
        replayed.select("societyId", row.alias("logged")), "societyId", "full"
    )

    snapshot_row = col("copied")
    log_row = col("logged")
    finding = (
        when(log_row.isNull(), "only_in_copy")
        .when(snapshot_row.isNull(), "only_in_log")
        .when(snapshot_row == log_row, "same")
        .otherwise("differs")
    )
    mismatches = (
        when(~snapshot_row[name].eqNullSafe(log_row[name]), name) for name in fields
    )
    diff_fields = when(snapshot_row != log_row, concat_ws(",", *mismatches))
    return joined.select(
        "societyId", finding.alias("finding"), diff_fields.alias("differing")
    )
