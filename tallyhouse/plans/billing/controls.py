"""Audit controls that detect bills that distort reported spend.

``summary`` is the result of ``ledger.summary_bills``.
"""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, lower, struct, when

from tallyhouse.functions.calendar import (
    fiscal_start_year,
    fiscal_year,
    month_spine,
    utc_day,
    utc_month,
    is_within_interval,
)
from tallyhouse.functions.money import null_to_zero, total
from tallyhouse.functions.text import null_to_empty
from tallyhouse.operators.ordered import (
    forward_fill,
    previous,
    running_sum,
    scan_in_order,
)
from tallyhouse.operators.quantiles import with_quantiles
from tallyhouse.operators.skew import hot_keys_from_counts
from tallyhouse.plans.ledger import (
    companies,
    counted_bills,
    created_in,
    join_known_companies,
)
from tallyhouse.plans.reports.companies import filter_deactivated
from tallyhouse.session import materialize
from tallyhouse.settings import CANCELLED_ITEM


def bill_outliers(
    summary: DataFrame, societies: DataFrame, min_bills: int = 12, spreads: int = 3
) -> DataFrame:
    """Find bills more than ``spreads`` interquartile ranges above their company's upper quartile.

    Quartiles are exact and use only positive bills; a company needs at least ``min_bills`` of them.
    """
    charges = summary.filter(col("amount") > 0).select("bill_id", "societyId", "amount")
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    known_companies = companies(societies)
    q1 = col("q1")
    q3 = col("q3")
    return (
        with_quantiles(
            charges,
            ["societyId"],
            "amount",
            quartiles,
            row_id="bill_id",
            lookup=known_companies,
        )
        .withColumn("fence", q3 + (q3 - q1) * spreads)
        .filter((col("n") >= min_bills) & (col("amount") > col("fence")))
        .select(*charges.columns, "q1", "q3", "fence")
    )


def double_billing(
    summary: DataFrame, societies: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find bills that duplicate the company, entity and amount of one at most ``max_gap`` earlier.

    Consecutive duplicates form a chain; ``original_id`` is the first bill in the chain.
    """
    columns = ["bill_id", "societyId", "createdAt", "amount"]
    is_duplicate = is_within_interval("previous_at", "createdAt", max_gap).eqNullSafe(
        True
    )
    chained = scan_in_order(
        summary.filter(col("amount") != 0).select(*columns, "billingId"),
        ["societyId", "billingId", "amount"],
        ["createdAt", "bill_id"],
        {"previous_at": previous(col("createdAt"))},
        {"original_id": forward_fill(when(~is_duplicate, col("bill_id")))},
    )
    duplicates = materialize(
        chained.filter(is_duplicate).select(*columns, "original_id")
    )
    return counted_bills(duplicates, societies).select(duplicates.columns)


def refund_matching(
    summary: DataFrame, societies: DataFrame, max_age: timedelta = timedelta(days=90)
) -> DataFrame:
    """Match each refund to the company's latest bill of equal amount, at most ``max_age`` earlier.

    Bills and refunds with the same absolute amount share a timeline, so an amount that recurs
    thousands of times needs only a sort instead of a many-to-many join.
    """
    amount = col("amount")
    is_refund = amount < 0
    charge = when(~is_refund, struct("bill_id", "createdAt"))
    timeline = scan_in_order(
        summary.filter(amount != 0).select(
            "bill_id", "societyId", "createdAt", amount, F.abs(amount).alias("size")
        ),
        ["societyId", "size"],
        ["createdAt", is_refund, "bill_id"],
        {"charge": forward_fill(charge)},
    )
    original = when(
        is_within_interval("charge.createdAt", "createdAt", max_age), col("charge")
    )
    return counted_bills(materialize(timeline.filter(is_refund)), societies).select(
        col("bill_id").alias("refund_id"),
        "societyId",
        amount,
        original["bill_id"].alias("original_id"),
        original["createdAt"].alias("original_at"),
        (utc_month(original["createdAt"]) != utc_month("createdAt")).alias(
            "crosses_month"
        ),
    )


def audit_sample(
    summary: DataFrame, societies: DataFrame, interval: int = 50_000
) -> DataFrame:
    """Select a monetary-unit sample: the bills at which a fiscal year's running total of positive
    amounts crosses a multiple of ``interval``. ``n_hits`` counts the multiples crossed.

    Bills are only sorted within each day; daily subtotals provide each day's starting offset.
    """
    amount = col("amount")
    charges = summary.filter(amount > 0).select(
        "bill_id", "societyId", "createdAt", amount, utc_day("createdAt").alias("day")
    )
    eligible_bills = materialize(counted_bills(charges, societies))
    subtotals = eligible_bills.groupBy("day").agg(
        count("*").alias("n"), F.sum(amount).alias("subtotal")
    )
    year_window = Window.partitionBy(fiscal_start_year("day")).orderBy("day")
    offset = F.sum("subtotal").over(year_window) - col("subtotal")
    daily_offsets = materialize(subtotals.withColumn("before", offset))
    running_totals = scan_in_order(
        eligible_bills,
        ["day"],
        ["createdAt", "bill_id"],
        {"in_day": running_sum(amount)},
        lookup=daily_offsets.select("day", "before"),
        hot=hot_keys_from_counts(daily_offsets, ["day"], col("n")),
    )
    cumulative = col("before") + col("in_day")

    def count_intervals(value: Column) -> Column:
        return call_function("div", value, lit(interval))

    return running_totals.select(
        "bill_id",
        fiscal_year("day").alias("fiscal_year"),
        "societyId",
        amount,
        cumulative.alias("cumulative_amount"),
        (count_intervals(cumulative) - count_intervals(cumulative - amount)).alias(
            "n_hits"
        ),
    ).filter(col("n_hits") > 0)


def inactive_entity_spend(
    summary: DataFrame, societies: DataFrame, billings: DataFrame, run_date: date
) -> DataFrame:
    """Find deactivated billing entities that were billed during the run's lookback period."""
    months = month_spine(run_date)
    per_company = (
        summary.filter(created_in(months[0], months[-1]))
        .groupBy(col("billingId").alias("entity_id"), "societyId")
        .agg(
            count("*").alias("n_bills"),
            total("amount").alias("spend"),
            F.max("createdAt").alias("last_bill_at"),
        )
    )
    entities = filter_deactivated(billings).select(
        col("_id").alias("entity_id"), "raison"
    )
    return (
        join_known_companies(per_company.join(entities, "entity_id"), societies)
        .groupBy("entity_id", "raison")
        .agg(
            F.sum("n_bills").alias("n_bills"),
            F.sum("spend").alias("spend"),
            F.max("last_bill_at").alias("last_bill_at"),
        )
    )


def misaddressed_bills(
    summary: DataFrame, societies: DataFrame, billings: DataFrame
) -> DataFrame:
    """Find spend billed to an entity whose record is missing or belongs to another company."""
    per_entity = (
        summary.filter(col("billingId").isNotNull())
        .groupBy("societyId", col("billingId").alias("entity_id"))
        .agg(count("*").alias("n_bills"), total("amount").alias("spend"))
    )
    owners = billings.select(
        col("_id").alias("entity_id"), null_to_empty(lower("companyId")).alias("owner")
    )
    owner = col("owner")
    owner_mismatch = owner != col("societyId")
    finding = when(owner.isNull(), "no_record").when(owner_mismatch, "filed_elsewhere")
    classified = per_entity.join(owners, "entity_id", "left").withColumn(
        "finding", finding
    )
    return join_known_companies(
        classified.dropna(subset="finding").drop("owner"), societies
    )


def item_bill_reconciliation(trip_items: DataFrame, bills: DataFrame) -> DataFrame:
    """Find bills of any type whose amount differs from the sum of their non-cancelled items."""
    not_cancelled = ~col("status").eqNullSafe(CANCELLED_ITEM)
    booked = (
        trip_items.filter(col("billId").isNotNull())
        .groupBy("billId")
        .agg(
            count("*").alias("n_items"),
            total("price.amount", where=not_cancelled).alias("booked"),
        )
    )
    billed = bills.select(
        col("_id").alias("billId"), null_to_zero("price.amount").alias("billed")
    )
    difference = col("billed") - col("booked")
    finding = (
        when(difference.isNull(), "unknown_bill")
        .when(difference > 0, "overbilled")
        .when(difference < 0, "underbilled")
    )
    return (
        booked.join(billed, "billId", "left")
        .withColumns({"difference": difference, "finding": finding})
        .filter(col("finding").isNotNull())
    )
