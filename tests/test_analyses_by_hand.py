"""Test analyses on small synthetic inputs against hand-computed values instead of reference SQL."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.catalog import discover_queries
from tests.helpers import sorted_rows
from tests.made_up import (
    utc_timestamp,
    bill,
    change,
    company,
    oid,
    page,
    price,
    write_tables,
)


def make_subscription_fields(name: str, amount: int) -> dict:
    return {"subscriptions": [{"name": name, "price": {"amount": amount}}]}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows, with companies 1 to 4 by default."""

    def run_query(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        tables.setdefault("societies", [company(n) for n in range(1, 5)])
        return sorted_rows(
            discover_queries()[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


def test_alert_history_uses_prior_bills_and_seven_month_lookback_at_month_start(run):
    bills = [
        bill(1, 1, "2025-05-10", 5),
        bill(2, 2, "2025-09-10", 5),
        bill(3, 2, "2025-11-15", 5),
    ]
    history = run(
        "inactivity_alert_history",
        "societyId",
        "run_date",
        "warning_month",
        bills=bills,
    )
    assert history == [
        *(
            (oid(1), date(2025, month, day), month - 5)
            for month in range(7, 12)
            for day in (1, 15)
        ),
        (oid(1), date(2025, 12, 1), 7),
        (oid(1), date(2025, 12, 15), 6),
        (oid(2), date(2025, 11, 1), 2),
        (oid(2), date(2025, 11, 15), 2),
    ]


def test_cube_distinguishes_null_values_from_subtotals(run):
    societies = [
        company(1, salesName="Ann", settings=make_subscription_fields("Pro", 1)),
        company(2, salesName="Ann"),
    ]
    bills = [
        bill(1, 1, "2024-09-30", 1),
        bill(2, 1, "2024-10-01", 2),
        bill(3, 2, "2024-10-01", 4),
    ]
    cube = run("spend_cube", societies=societies, bills=bills)
    assert [sum(row[-1] for row in cube if row[0] == level) for level in range(8)] == [
        7
    ] * 8
    assert [row for row in cube if row[0] in (3, 6, 7)] == [
        (3, "2023-2024", None, None, 1, 1, 1),
        (3, "2024-2025", None, None, 2, 2, 6),
        (6, None, None, None, 1, 1, 4),
        (6, None, None, "Pro", 2, 1, 3),
        (7, None, None, None, 3, 2, 7),
    ]


def test_abc_thresholds_are_inclusive_at_80_and_95_percent(run):
    bills = [
        bill(n, n, "2024-01-02", amount) for n, amount in enumerate([5, 80, 15, -50], 1)
    ]
    columns = "position", "societyId", "cumulative_share", "abc_class"
    expected = [(1, oid(2), 0.8, "A"), (2, oid(3), 0.95, "B"), (3, oid(1), 1, "C")]
    assert run("spend_concentration", *columns, bills=bills) == expected


def test_audit_sample_running_total_resets_each_fiscal_year(run):
    charges = [("09-01", 30_000), ("09-02", 19_999), ("09-02", 1), ("09-02", -9)]
    charges += [("09-30", 120_000), ("10-01", 40_000), ("10-02", 10_000)]
    bills = [
        bill(n, 1, f"2024-{day}", amount) for n, (day, amount) in enumerate(charges)
    ]
    orphan_bill = bill(9, 9, "2024-08-01", 60_000)
    sample = run(
        "audit_sample",
        "bill_id",
        "cumulative_amount",
        "n_hits",
        bills=[*bills, orphan_bill],
    )
    assert sample == [
        (oid(1002), 50_000, 1),
        (oid(1004), 170_000, 2),
        (oid(1006), 50_000, 1),
    ]


def test_scd2_version_closes_on_tracked_change_or_delete(run):
    changes = [
        change(1, 1, "2024-01-01", name="A"),
        change(2, 1, "2024-02-01", name="A", fceCode="untracked"),
        *[change(3, 1, "2024-03-01", name="B")] * 2,
        change(4, 1, "2024-03-01", "delete"),
        change(5, 1, "2024-05-01", name="B"),
    ]
    columns = "change_id", "name", "valid_from", "valid_to"
    assert run("company_history", *columns, society_changes=changes) == [
        (1, "A", utc_timestamp("2024-01-01"), utc_timestamp("2024-03-01")),
        (3, "B", utc_timestamp("2024-03-01"), utc_timestamp("2024-03-01")),
        (5, "B", utc_timestamp("2024-05-01"), None),
    ]


def test_dormancy_forecast_applies_observed_transition_probabilities(run):
    # One of the two transitions from the spending state leads to a zero-spend month.
    # The zero-spend state has no observed outgoing transitions.
    bills = [
        bill(1, 1, "2025-10-02", 5),
        bill(2, 1, "2025-11-02", 5),
        bill(3, 2, "2025-10-02", 5),
    ]
    forecast = [
        row for row in run("dormancy_outlook", bills=bills) if row[0] <= 2 and row[2]
    ]
    assert forecast == [(1, 0, 0.5), (1, 1, 1.5), (2, 0, 0.25), (2, 1, 1.75)]


def test_billing_delay_percentiles_are_interpolated(run):
    booking_fields = {
        "type": "car",
        "status": "confirmed",
        "createdAt": utc_timestamp("2024-01-01"),
    }
    items = [
        {**booking_fields, "price": price(7), "billId": oid(1000 + n)}
        for n in (1, 2, 3)
    ]
    bills = [bill(1, 1, "2024-01-01T23:00", 1), bill(2, 1, "2024-01-11", 1)]
    delays = run("billing_delays", trip_items=items, bills=bills)
    assert delays == [("2024-01", "car", 3, 2, 5, 9, 7)]


def test_subscription_movements_sum_to_closing_value(run):
    updates = [("01-05", 0, 50), ("01-20", 0, 80), ("02-05", 0, 70), ("03-05", 1, 70)]
    changes = [
        change(
            n,
            1,
            f"2024-{day}",
            status=status,
            settings=make_subscription_fields("Pro", amount),
        )
        for n, (day, status, amount) in enumerate(updates)
    ]
    assert run("subscription_movements", society_changes=changes) == [
        ("2024-01", 50, 30, 0, 0, 80, 80),
        ("2024-02", 0, 0, -10, 0, -10, 70),
        ("2024-03", 0, 0, 0, -70, -70, 0),
    ]


def test_bill_is_misaddressed_when_entity_is_missing_or_belongs_to_another_company(run):
    entities = [
        {"_id": oid(51), "companyId": oid(1).upper()},
        {"_id": oid(52), "companyId": oid(2)},
    ]
    bills = [bill(n, 1, "2024-01-02", n, billingId=oid(n)) for n in (51, 52, 53)]
    columns = "entity_id", "spend", "finding"
    actual = run("misaddressed_bills", *columns, bills=bills, billings=entities)
    assert actual == [(oid(52), 52, "filed_elsewhere"), (oid(53), 53, "no_record")]


def test_waterfall_classifies_bills_by_first_matching_rule(run):
    bills_by_category = {
        "other_type": bill(1, 9, "2020-01-01", 1, type="detail"),
        "before_cutoff": bill(2, 9, "2022-10-01", 2),
        "misspelled_type": bill(3, 9, "2024-01-02", 3, type="Resume"),
        "malformed_company": bill(4, 1, "2024-01-02", 4, societyId="junk"),
        "unknown_company": bill(5, 9, "2025-10-01", 5),
        "outside_periods": bill(6, 1, "2025-10-01", 6),
        "reported": bill(7, 1, "2025-09-30", 7),
    }
    actual = run(
        "spend_waterfall", "amount", "fate", bills=list(bills_by_category.values())
    )
    assert actual == list(enumerate(bills_by_category, 1))


def test_duplicate_crm_entries_overstate_spend(run):
    entries = [{"cf_company": oid(n)} for n in (1, 1, 1, 2)]
    bills = [
        bill(1, 1, "2024-01-02", 10),
        bill(2, 1, "2025-11-02", 9),
        bill(3, 2, "2024-01-02", 5),
    ]
    actual = run("overview_overstatement", bills=bills, crm_pages=[page(1, *entries)])
    assert actual == [(oid(1), 3, 10, 20)]


def test_snapshot_is_reconciled_with_change_log_as_of_snapshot_time(run):
    changes = [
        change(1, 1, "2025-01-01", name="Firm 1", status=0),
        change(2, 1, "2025-12-01", name="After the copy"),
        change(3, 2, "2025-01-01", name="Renamed", status=1),
        change(4, 3, "2025-01-01", "delete"),
        change(5, 5, "2025-01-01"),
    ]
    assert run("company_copy_drift", society_changes=changes) == [
        (oid(1), "same", None),
        (oid(2), "differs", "name,status"),
        (oid(3), "only_in_copy", None),
        (oid(4), "only_in_copy", None),
        (oid(5), "only_in_log", None),
    ]
