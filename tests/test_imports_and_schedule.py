"""Test scheduled runs, imports, account manager reports and master records.

All inputs are synthetic and expected values are computed by hand.
"""

from __future__ import annotations

import json
from datetime import date

import pytest

from tallyhouse.jobs import queries
from tallyhouse.jobs.migration import load_dump
from tallyhouse.jobs.reporting_run import read_status_log
from tallyhouse.jobs.schedule import ChangeBatch, ReportingStore, run_scheduled
from tallyhouse.plans.ledger import monthly_totals
from tallyhouse.sources.tables import Tables
from tests.helpers import rows, sorted_rows, table
from tests.made_up import bill, change, company, export_line, oid, page, write_tables


def test_scheduled_run_reports_on_merged_data_and_logs_merge_failures(spark, tmp_path):
    extract_dir = write_tables(
        tmp_path / "in",
        societies=[company(1), company(2)],
        bills=[bill(n, n, "2025-09-02", 10 * n) for n in (1, 2, 3)],
    )
    (tmp_path / "week").mkdir()
    (tmp_path / "week/bills.json").write_text(
        export_line(0, 2, 2, "2025-12-02", 25)["doc"] + "\n{"
    )
    changes = [
        change(1, 1, "2025-12-02", "delete"),
        change(2, 3, "2025-12-03", name="New"),
    ]
    batch = ChangeBatch(
        str(tmp_path / "week"), table(spark, "society_changes", changes)
    )
    store = ReportingStore(Tables(spark, extract_dir), str(tmp_path / "out"))

    run_scheduled(store, batch, date(2025, 12, 8))
    run_scheduled(
        store, ChangeBatch(str(tmp_path / "never delivered")), date(2025, 12, 15)
    )
    assert sorted_rows(store.company_summary()) == [
        (oid(2), "Firm 2", 1, 25, None, None, 12),
        (oid(3), "New", 1, 30, 3, None, 12),
    ]
    assert rows(store.bills.quarantine.read(), "doc") == [("{",)]
    statuses = sorted_rows(read_status_log(spark, store.folder), "run_date", "status")
    assert statuses == [(date(2025, 12, 8), "success"), (date(2025, 12, 15), "failed")]


def test_load_dump_writes_extract_and_returns_control_totals(spark, tmp_path):
    def make_document(number: int, **fields: object) -> str:
        return json.dumps({"_id": {"$oid": oid(number)}, **fields})

    february_start = {"$date": {"$numberLong": "1706745600000"}}
    subscriptions = [
        {"price": {"amount": {"$numberLong": "49"}}},
        {"name": "Free"},
        None,
    ]
    fractional_price = {"amount": {"$numberDouble": "2.5"}}
    dump = {
        "bills": [
            make_document(
                1, type="resume", createdAt=february_start, price={"amount": 1.25}
            ),
            make_document(
                2, type="resume", createdAt={"$date": "2024-02-29T23:59:59Z"}
            ),
            '{"cut off',
        ],
        "societies": [
            make_document(
                3, status={"$numberInt": "0"}, settings={"subscriptions": subscriptions}
            )
        ],
        "billings": [make_document(4)],
        "trip_items": [
            make_document(5, society={"_id": {"$oid": oid(3)}}, price=fractional_price)
        ],
    }
    for name, lines in dump.items():
        (tmp_path / f"{name}.json").write_text("\n".join(lines))
    assert sorted_rows(load_dump(spark, str(tmp_path), f"{tmp_path}/out")) == [
        ("billings", None, None, 1, 0, 0),
        ("bills", "resume", "2024-02", 2, 1, 1.25),
        ("societies", "0", None, 1, 1, 49),
        ("trip_items", None, None, 1, 1, 2.5),
    ]
    assert rows(Tables(spark, f"{tmp_path}/out").trip_items, "society._id") == [
        (oid(3),)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/quarantine/bills")) == [
        ('{"cut off',)
    ]


def test_manager_reports_are_partitioned_by_account_and_removed_when_alerts_clear(
    spark, tmp_path
):
    accounts = {1: "Ann/Lee", 2: "ann/lee", 3: "", 4: None}
    entries = [
        {"cf_company": oid(n), "cf_account": {"name": a}} for n, a in accounts.items()
    ]
    extract_dir = write_tables(
        tmp_path / "in",
        societies=[company(n) for n in accounts],
        bills=[
            *(bill(n, n, "2024-01-02", n) for n in accounts),
            bill(9, 1, "2026-01-02", 9),
        ],
        crm_pages=[page(1, *entries)],
    )

    def generate_reports(run_date: date) -> dict[str | None, list[tuple]]:
        queries.manager_dossiers(spark, extract_dir, str(tmp_path), run_date)
        partitions = [
            rows(spark.read.parquet(str(f)))
            for f in tmp_path.glob("dossiers/dossier=*")
        ]
        assert all(len({row[:2] for row in partition}) == 1 for partition in partitions)
        return {
            partition[0][0]: [row[3:] for row in partition] for partition in partitions
        }

    december_reports = generate_reports(date(2025, 12, 15))
    assert december_reports.keys() == set(accounts.values())
    assert december_reports["Ann/Lee"] == [
        ("2024-01", 1, False, None),
        *((f"2025-{month:02d}", 0, True, None) for month in range(7, 12)),
        ("2025-12", 0, True, 6),
        ("2026-01", 9, False, None),
    ]
    assert generate_reports(date(2026, 1, 15)).keys() == {"ann/lee", "", None}


def test_master_records_use_latest_non_empty_value_per_column(spark, tmp_path):
    def make_entry(
        org_id: object, company_id: str, updated_at: str | None, **fields: object
    ) -> dict:
        return {
            "id": org_id,
            "cf_company": company_id,
            "update_time": updated_at,
            **fields,
        }

    entries = [
        make_entry(1, oid(1), "2025-09", name="Superseded"),
        make_entry(1, oid(1), "2025-01", name="Old", cf_status=763, cf_award=5),
        make_entry(
            2,
            f" {oid(1).upper()} ",
            "2025-02",
            name="New",
            cf_status="755",
            cf_award="",
        ),
        make_entry(3, oid(1), None, name="Undated", cf_churn="soon"),
        make_entry(4, "junk", None),
        make_entry("5", oid(1), "2025-12", name="Without an integer id"),
    ]
    pages = [page(1, *entries), page(2, *entries)]
    extract_dir = write_tables(
        tmp_path / "in", societies=[company(1), company(2)], crm_pages=pages
    )
    assert rows(queries.crm_master_records(spark, extract_dir, str(tmp_path))) == [
        (oid(1), 2, 3, "New", "ACTIF", None, None, None, "5", None, "soon", 1)
    ]
    unmatched_df = spark.read.parquet(f"{tmp_path}/quarantine/unlinked_organisations")
    assert rows(unmatched_df, "org_id", "societyId") == [(4, "junk")]
