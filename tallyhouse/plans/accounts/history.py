"""Company history analyses. ``states`` is the result of ``society_changes.company_states``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, struct, unix_micros, when

from tallyhouse.functions.calendar import (
    fiscal_start_year,
    fiscal_year_name,
    format_month,
    utc_day,
)
from tallyhouse.functions.company import is_active
from tallyhouse.functions.money import null_to_zero, total
from tallyhouse.operators.ordered import asof_join, previous, scan_in_order
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.plans.ledger import join_known_companies
from tallyhouse.session import materialize
from tallyhouse.sources.society_changes import CHANGE_ORDER

_TRACKED_COLUMNS = ("name", "status", "salesName", "pack_name")


def company_history(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's name, status, sales rep and pack.

    Changes to untracked columns do not create a new version. A version is closed by the next
    version or by a delete; ``valid_to`` is null for the current version.
    """
    tracked = states.select("societyId", *CHANGE_ORDER, "deleted", *_TRACKED_COLUMNS)
    changes = materialize(tracked.distinct())
    hot_keys = find_hot_keys(changes, ["societyId"])
    state = struct("deleted", *_TRACKED_COLUMNS)
    transitions = (
        scan_in_order(
            changes,
            ["societyId"],
            CHANGE_ORDER,
            {"before": previous(state)},
            hot=hot_keys,
        )
        .filter(~state.eqNullSafe(col("before")))
        .drop("before")
    )
    descending_order = [-unix_micros("changedAt"), bitwise_not("change_id")]
    measures = {"valid_to": previous(col("changedAt"))}
    return (
        scan_in_order(
            transitions, ["societyId"], descending_order, measures, hot=hot_keys
        )
        .filter(~col("deleted"))
        .withColumnRenamed("changedAt", "valid_from")
        .select("change_id", "societyId", *_TRACKED_COLUMNS, "valid_from", "valid_to")
    )


def subscription_movements(states: DataFrame) -> DataFrame:
    """Compute movements in active companies' subscription list value for each month with a change.

    Each change is compared with the company's previous state and classified as ``won`` (from zero),
    ``upgraded``, ``downgraded`` or ``lost`` (to zero). ``closing_value`` is the running net total.
    """
    value = col("value")
    previous_value = null_to_zero("before")
    active_value = when(is_active(), col("list_price")).otherwise(0).alias("value")
    changes = materialize(
        states.select("societyId", *CHANGE_ORDER, active_value).distinct()
    )
    transitions = scan_in_order(
        changes, ["societyId"], CHANGE_ORDER, {"before": previous(value)}
    )
    delta = value - previous_value
    is_retained = (previous_value != 0) & (value != 0)
    monthly = transitions.groupBy(
        format_month(utc_day("changedAt")).alias("yearMonth")
    ).agg(
        total(delta, where=previous_value == 0).alias("won"),
        total(delta, where=is_retained & (delta > 0)).alias("upgraded"),
        total(delta, where=is_retained & (delta < 0)).alias("downgraded"),
        total(delta, where=value == 0).alias("lost"),
        total(delta).alias("net"),
    )
    # The unpartitioned window is safe because there is only one row per month.
    return monthly.withColumn(
        "closing_value", F.sum("net").over(Window.orderBy("yearMonth"))
    )


def spend_by_rep_at_bill_time(
    summary: DataFrame, societies: DataFrame, states: DataFrame
) -> DataFrame:
    """Aggregate spend by fiscal year and the company's sales rep as of bill creation.

    ``reassigned_spend`` is the portion that the current assignment would credit to another rep.
    """
    bills = asof_join(
        summary.select(
            "societyId", "createdAt", "amount", F.hash("bill_id").alias("tie")
        ),
        materialize(states.select("societyId", *CHANGE_ORDER, "salesName").distinct()),
        ["societyId"],
        event_time="createdAt",
        event_id="tie",
        state_time="changedAt",
        state_id="change_id",
        into="held",
    )
    per_company = bills.groupBy(
        "societyId",
        fiscal_start_year(utc_day("createdAt")).alias("year"),
        col("held.salesName").alias("rep"),
    ).agg(count("*").alias("n_bills"), total("amount").alias("spend"))
    is_reassigned = ~col("salesName").eqNullSafe(col("rep"))
    return (
        join_known_companies(per_company, societies, "salesName")
        .groupBy(fiscal_year_name(col("year")).alias("fiscal_year"), "rep")
        .agg(
            F.sum("n_bills").alias("n_bills"),
            F.sum("spend").alias("spend"),
            total("spend", where=is_reassigned).alias("reassigned_spend"),
        )
    )
