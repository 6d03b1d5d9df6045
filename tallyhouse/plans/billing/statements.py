"""Company statements and spend breakdowns by payment method and arrival time.

``summary`` is the result of ``ledger.summary_bills``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, when

from tallyhouse.functions.calendar import format_month, month_diff, utc_day
from tallyhouse.functions.company import CARD_HOLDER, payment_method
from tallyhouse.functions.money import total
from tallyhouse.operators.ordered import (
    previous,
    row_number,
    running_sum,
    scan_in_order,
)
from tallyhouse.plans.accounts.entities import embedded_entities
from tallyhouse.plans.ledger import companies, join_known_companies


def company_statements(summary: DataFrame, societies: DataFrame) -> DataFrame:
    """Return each company's eligible bills as numbered statement lines with a running total."""
    lines = summary.select("bill_id", "societyId", "createdAt", "amount")
    measures = {
        "line_no": row_number(),
        "running_total": running_sum(col("amount")),
        "previous_bill_at": previous(col("createdAt")),
    }
    statements = scan_in_order(
        lines,
        ["societyId"],
        ["createdAt", "bill_id"],
        measures,
        lookup=companies(societies),
    )
    return statements.select(*lines.columns, *measures)


def spend_by_payment_method(summary: DataFrame, societies: DataFrame) -> DataFrame:
    """Aggregate monthly spend by payment method.

    Without a lodged card, the method depends on the billed entity and is ``unknown`` if that
    entity does not belong to the company.
    """
    per_entity = summary.groupBy(
        "societyId", col("billingId").alias("entity_id"), "month"
    ).agg(count("*").alias("n_bills"), total("amount").alias("spend"))
    entities = embedded_entities(societies, "mandatId").withColumn("is_own", lit(True))
    enriched = join_known_companies(
        per_entity.join(entities, ["societyId", "entity_id"], "left"),
        societies,
        col(CARD_HOLDER).alias("card"),
    )
    card = col("card")
    known_payment = when(
        card.isNotNull() | col("is_own"), payment_method(col("mandatId"), card)
    )
    totals = enriched.groupBy(
        "month", known_payment.otherwise("unknown").alias("payment")
    ).agg(
        F.sum("n_bills").alias("n_bills"),
        count_distinct("societyId").alias("n_companies"),
        F.sum("spend").alias("spend"),
    )
    return totals.select(format_month("month").alias("yearMonth"), *totals.columns[1:])


def late_bill_restatements(summary: DataFrame, societies: DataFrame) -> DataFrame:
    """Aggregate monthly spend by ingestion lag in months, with the cumulative spend at each lag."""
    lag = greatest(month_diff("month", utc_day("storedAt")), lit(0)).alias("lag_months")
    per_company = summary.groupBy("societyId", "month", lag).agg(
        count("*").alias("n_bills"), total("amount").alias("spend")
    )
    spend_by_lag = (
        join_known_companies(per_company, societies)
        .groupBy("month", "lag_months")
        .agg(F.sum("n_bills").alias("n_bills"), F.sum("spend").alias("spend"))
    )
    cumulative_spend = F.sum("spend").over(
        Window.partitionBy("month").orderBy("lag_months")
    )
    return spend_by_lag.select(
        format_month("month").alias("yearMonth"),
        "lag_months",
        "n_bills",
        "spend",
        cumulative_spend.alias("known_spend"),
    )
