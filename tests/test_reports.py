"""Check reports against hand-calculated values to catch errors shared by the Spark and SQL code."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallyhouse.plans.billing import controls
from tallyhouse.plans.crm.agreements import award_attainment
from tallyhouse.plans.ledger import monthly_totals, summary_bills, yearly_totals
from tallyhouse.plans.reports import companies, consumption, inactivity, overview
from tallyhouse.plans.spend import rankings, trends
from tallyhouse.settings import Period
from tallyhouse.sources.crm import organisations
from tests.helpers import rows, sorted_rows, table
from tests.made_up import utc_timestamp, bill, company, oid, page, price

MONTHLY_SPEND_BY_COMPANY = {
    1: {"2022-10": 150, "2023-10": 200, "2025-03": 80},
    2: {"2023-01": 100, "2023-06": -60, "2024-02": -40},
    3: {"2025-04": 0, "2025-05": 10},
    4: {"2025-03": 5, "2025-06": -5, "2025-11": 7},
    5: {
        **dict.fromkeys(["2022-10", "2022-11", "2022-12"], 1),
        **{f"2023-0{month}": 1 for month in range(1, 6)},
        "2023-06": 5,
        "2023-07": -5,
    },
}


@pytest.fixture(scope="module")
def societies(spark):
    return table(
        spark, "societies", [company(1, name=None), *map(company, range(2, 7))]
    )


@pytest.fixture(scope="module")
def summary(spark):
    """Return a factory for sequentially numbered summary bills from ``(company, time, amount)``."""
    return lambda *bills: summary_bills(
        table(
            spark,
            "bills",
            [bill(number, *values) for number, values in enumerate(bills)],
        )
    )


@pytest.fixture(scope="module")
def monthly(summary, societies):
    bills = [
        (company_id, f"{m}-02", v)
        for company_id, months in MONTHLY_SPEND_BY_COMPANY.items()
        for m, v in months.items()
    ]
    return monthly_totals(summary(*bills), societies)


def test_monthly_consumption_includes_only_eligible_bills(spark, societies):
    bills = [
        bill(1, 1, "2022-10-01T00:00:00", 1),
        bill(2, 1, "2022-10-01T00:00:00.000001", 2),
        bill(3, 1, "2022-10-05", 4, societyId=oid(1).upper()),
        bill(4, 1, "2022-10-05", 8, societyId=f"{oid(1)} "),
        bill(5, 1, "2022-10-05", 16, type="Resume"),
        bill(6, 99, "2022-10-05", 32),
        bill(7, 2, "2022-11-05", None),
    ]
    totals_df = monthly_totals(summary_bills(table(spark, "bills", bills)), societies)
    assert sorted_rows(consumption.monthly_consumption(totals_df)) == [
        (oid(1), None, "2022-10", 2022, 10, 6),
        (oid(2), "Firm 2", "2022-11", 2022, 11, 0),
    ]


def test_fiscal_consumption_row_counts_placeholders_and_warnings(monthly):
    fiscal_df = consumption.fiscal_consumption(monthly)
    placeholder_count = count_if(col("yearMonth").isNull())
    counts_df = fiscal_df.groupBy("societyId").agg(
        count("*"), placeholder_count, count("warning"), count_distinct("mois")
    )
    assert [row[1:] for row in sorted_rows(counts_df)] == [
        (13, 10, 10, 12),
        (12, 9, 12, 12),
        (12, 10, 10, 12),
        (12, 9, 9, 12),
        (12, 2, 3, 12),
    ]
    warnings_df = fiscal_df.filter(
        (col("societyId") == oid(5)) & col("warning").isNotNull()
    )
    assert sorted_rows(warnings_df, "mois") == [
        ("09-juin",),
        ("10-juillet",),
        ("11-août",),
    ]


def test_month_outside_fiscal_periods_has_null_amount(monthly):
    def get_november_rows(*periods):
        fiscal_df = consumption.fiscal_consumption(monthly, periods).filter(
            "yearMonth = '2025-11'"
        )
        return rows(fiscal_df, periods[0].column, "range")

    assert get_november_rows(Period.fiscal_year(2024)) == [(None, None)]
    assert get_november_rows(Period.fiscal_year(2025)) == [(7, "2025-2026")]


@pytest.mark.parametrize(("day", "longest"), [(15, 6), (1, 7)])
def test_inactivity_alerts(monthly, day, longest):
    alerts_df = inactivity.inactivity_alerts(monthly, date(2025, 6, day))
    expected = [(oid(1), 3), (oid(2), longest), (oid(5), longest)]
    assert sorted_rows(alerts_df, "societyId", "warning_month") == expected


def test_offsetting_decimal_amounts_sum_to_exactly_zero(summary, societies):
    bills = summary(*((1, "2025-06-02", amount) for amount in (0.1, 0.2, -0.3)))
    alerts_df = inactivity.inactivity_alerts(
        monthly_totals(bills, societies), date(2025, 6, 15)
    )
    assert rows(alerts_df, "warning_month") == [(6,)]


def test_yoy_variation_compares_any_two_fiscal_years(monthly):
    variation_df = consumption.yoy_variation(
        monthly, *map(Period.fiscal_year, (2023, 2022))
    )
    assert sorted_rows(variation_df)[0] == (None, oid(1), "01-octobre", 150, 200, 33.33)


def test_pack_name_and_price_may_come_from_different_subscriptions(spark):
    subscriptions = [{"price": price(10)}, {"name": "PLUS", "price": price(20)}]
    company_rows = [
        company(1, settings={"subscriptions": subscriptions}),
        company(2, status=None),
    ]
    base_df = companies.company_base(table(spark, "societies", company_rows))
    assert rows(base_df, "pack_name", "pack_price") == [("PLUS", 10)]


def test_overview_duplicates_company_rows_per_exact_crm_match(
    spark, monthly, societies
):
    entries = [
        {"cf_company": oid(1)},
        {"cf_company": oid(1)},
        {"cf_company": oid(2).upper()},
    ]
    crm_page = page(1, *({**entry, "name": "N"} for entry in entries))
    orgs_df = organisations(table(spark, "crm_pages", [crm_page]))
    overview_df = overview.account_overview(
        consumption.fiscal_consumption(monthly),
        companies.company_base(societies),
        overview.crm_portfolio(orgs_df),
    )
    counts_df = overview_df.groupBy("societyId").agg(count("*"), count("societyName"))
    assert sorted_rows(counts_df)[:2] == [(oid(1), 26, 26), (oid(2), 12, 0)]


def test_ties_share_rank_and_prior_year_rank_is_uncapped(summary, societies):
    last_year = [
        (company_id, "2023-01-02", 10 * company_id) for company_id in (1, 3, 4, 5)
    ]
    this_year = [(1, "2024-01-02", 9), (2, "2024-01-02", 9), (3, "2024-01-02", 8)]
    yearly_df = yearly_totals(summary(*last_year, *this_year), societies)
    top_df = rankings.top_spenders(yearly_df, societies, top=1).drop(
        "societyName", "spend"
    )
    assert sorted_rows(top_df) == [
        ("2022-2023", oid(5), 1, None),
        ("2023-2024", oid(1), 1, 4),
        ("2023-2024", oid(2), 1, None),
    ]


def test_spend_trend_fits_linear_and_constant_series(summary, societies):
    months = [f"2024-{month:02d}-02" for month in range(1, 13)]
    bills = [
        *((1, m, 10 * n) for n, m in enumerate(months)),
        *((2, m, 0.1) for m in months),
    ]
    trend_df = trends.spend_trend(
        monthly_totals(summary(*bills), societies), date(2024, 12, 1)
    )
    assert sorted_rows(trend_df) == [
        (oid(1), 12, 55, 10, pytest.approx(1)),
        (oid(2), 12, pytest.approx(0.1), 0, None),
    ]


def test_chained_duplicate_bills_can_span_more_than_max_gap(summary, societies):
    timestamps = [
        utc_timestamp("2024-01-02") + timedelta(seconds=s)
        for s in (0, 600, 1200, 1800.001)
    ]
    duplicates_df = controls.double_billing(
        summary(*((1, ts, 5) for ts in timestamps)), societies
    )
    expected = [(oid(1001), oid(1000)), (oid(1002), oid(1000))]
    assert sorted_rows(duplicates_df, "bill_id", "original_id") == expected


def test_refund_matches_latest_bill_within_90_days(summary, societies):
    charges = [(1, "2024-01-01", 5), (1, "2024-01-01", 5), (2, "2024-03-30", 5)]
    refunds = [
        (1, "2024-01-01", -5),
        (1, "2024-03-31", -5),
        (1, "2024-03-31T00:00:01", -5),
    ]
    matched_df = controls.refund_matching(
        summary(*refunds, *charges), societies
    ).orderBy("refund_id")
    expected = [(oid(1004), False), (oid(1004), True), (None, None)]
    assert rows(matched_df, "original_id", "crosses_month") == expected


def test_award_attainment_nets_bills_and_refunds_with_same_timestamp(
    spark, summary, societies
):
    bills = summary(
        (1, "2025-01-02", 100),
        (1, "2025-01-02", -1),
        (1, "2025-02-02", 1),
        (1, "2025-03-02", -50),
    )
    pages_df = table(
        spark, "crm_pages", [page(1, {"cf_company": oid(1), "cf_award": 100})]
    )
    result_df = award_attainment(
        bills, societies, organisations(pages_df), Period.fiscal_year(2024)
    )
    assert rows(result_df) == [(oid(1), 100, 50, 0.5, utc_timestamp("2025-02-02"))]
