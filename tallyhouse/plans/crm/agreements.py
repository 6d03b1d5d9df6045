"""Compare client contract terms with actual spend and onboarding dates.

CRM dates are free text. A value is parsed only if it starts with a valid ``yyyy-MM-dd``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, lit, median, when

from tallyhouse.functions.calendar import format_month, month_of, parse_day, utc_day
from tallyhouse.functions.money import MONEY, null_to_zero, safe_divide, total
from tallyhouse.operators.ordered import running_sum, scan_in_order
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.ledger import created_in, in_trailing_year
from tallyhouse.session import materialize
from tallyhouse.settings import CUTOFF, Period
from tallyhouse.sources.crm import company_records

_PLAIN_AMOUNT_PATTERN = r"\A\d{1,15}(\.\d{1,2})?\z"


def _parse_date_columns(*names: str) -> list[Column]:
    return [parse_day(col(name)).alias(name) for name in names]


def award_attainment(
    summary: DataFrame, societies: DataFrame, orgs: DataFrame, year: Period
) -> DataFrame:
    """Compare each company's spend in ``year`` with its awarded volume.

    Only companies whose award is a plain positive amount are included. ``reached_at`` is the
    first timestamp at which cumulative spend, including all bills with that timestamp, meets or
    exceeds the award.
    """
    award, amount = col("award"), col("amount")
    parsed_award = when(
        award.rlike(_PLAIN_AMOUNT_PATTERN), award.try_cast(MONEY)
    ).alias("award")
    awards = materialize(
        company_records(orgs, societies, parsed_award).filter(award > 0)
    )

    bills = summary.filter(created_in(year.first_day, year.last_day)).select(
        "societyId",
        "createdAt",
        null_to_zero(amount).alias("amount"),
        F.hash("bill_id").alias("tie"),
    )
    # Sort refunds first within a timestamp so the running total cannot temporarily overshoot.
    running_totals = scan_in_order(
        bills,
        ["societyId"],
        ["createdAt", "amount", "tie"],
        {"so_far": running_sum(amount)},
        lookup=awards,
    )
    company_totals = running_totals.groupBy("societyId").agg(
        F.sum(amount).alias("spend"),
        F.min(when(col("so_far") >= award, col("createdAt"))).alias("reached_at"),
    )
    spend = null_to_zero("spend")
    return awards.join(company_totals, "societyId", "left").select(
        "societyId",
        award,
        spend.alias("spend"),
        safe_divide(spend, award).alias("attainment"),
        "reached_at",
    )


def renewals_due(
    summary: DataFrame,
    societies: DataFrame,
    orgs: DataFrame,
    run_date: date,
    horizon_days: int = 180,
) -> DataFrame:
    """Return non-churned clients whose contract ends within ``horizon_days``, with their spend."""
    renewals = (
        company_records(
            orgs, societies, "account", *_parse_date_columns("contract_end", "churn")
        )
        .withColumn("days_left", date_diff("contract_end", lit(run_date)))
        .filter(col("churn").isNull() & col("days_left").between(0, horizon_days))
        .drop("churn")
    )
    year_filters = {
        "spend_12m": in_trailing_year(run_date),
        "prior_spend_12m": in_trailing_year(run_date, years_back=1),
    }
    spend = (
        summary.filter(created_in(month_of(run_date, -24), month_of(run_date, -1)))
        .groupBy("societyId")
        .agg(
            *(
                total("amount", where=condition).alias(name)
                for name, condition in year_filters.items()
            )
        )
    )
    return renewals.join(spend, "societyId", "left").withColumns(
        {name: null_to_zero(name) for name in year_filters}
    )


def spend_outside_contract(
    summary: DataFrame, societies: DataFrame, orgs: DataFrame
) -> DataFrame:
    """Aggregate spend billed after churn, after the contract ended, or before it was signed."""
    contracts = company_records(
        orgs, societies, *_parse_date_columns("signature", "contract_end", "churn")
    )
    bills = summary.select(
        "bill_id", "societyId", "amount", utc_day("createdAt").alias("day")
    )
    day = col("day")
    reason = (
        when(day > col("churn"), "after_churn")
        .when(day > col("contract_end"), "after_end")
        .when(day < col("signature"), "before_signature")
    )
    return (
        salted_join(bills, contracts, ["societyId"], row_id="bill_id")
        .filter(reason.isNotNull())
        .groupBy("societyId", reason.alias("reason"))
        .agg(
            count("*").alias("n_bills"),
            total("amount").alias("spend"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )


def onboarding_delays(
    summary: DataFrame,
    societies: DataFrame,
    orgs: DataFrame,
    signed_from: date | None = None,
) -> DataFrame:
    """Count signed, live and billed clients per signature month, with the median delays.

    ``signed_from`` defaults to the cutoff, since earlier first bills are out of scope. The medians
    are exact: they merge counts per integer delay in days, so the date range bounds their state.
    """
    signed_clients = company_records(
        orgs, societies, *_parse_date_columns("signature", "golive")
    ).filter(col("signature") >= (signed_from or CUTOFF.date()))
    first_bills = summary.groupBy("societyId").agg(
        utc_day(F.min("createdAt")).alias("first_bill")
    )
    return (
        signed_clients.join(first_bills, "societyId", "left")
        .groupBy(format_month("signature").alias("signature_month"))
        .agg(
            count("*").alias("n_signed"),
            count("golive").alias("n_live"),
            count("first_bill").alias("n_billed"),
            median(date_diff("golive", "signature")).alias("median_days_to_live"),
            median(date_diff("first_bill", "signature")).alias("median_days_to_bill"),
        )
    )
