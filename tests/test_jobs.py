"""Test batch job outputs on synthetic data, including failure recovery and idempotent reruns."""

from __future__ import annotations

import csv
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.jobs import transfers
from tallyhouse.jobs.incremental import StoredAlerts, StoredMonthlyTotals
from tallyhouse.jobs.merges import StoredBills, StoredCompanies
from tallyhouse.jobs.reporting_run import run_reporting, read_status_log
from tallyhouse.jobs.reports import ReportOptions, Reports
from tallyhouse.plans.extracts.companies import newest_companies_first
from tallyhouse.plans.quality.queries import company_id_audit
from tallyhouse.sources.bill_export import read_export_files
from tallyhouse.sources.schemas import SOCIETIES_SCHEMA
from tallyhouse.sources.tables import Tables
from tests.helpers import rows, sorted_rows, table, unreadable
from tests.made_up import (
    utc_timestamp,
    bill,
    change,
    company,
    export_line,
    oid,
    page,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("input"),
        societies=[
            company(
                1,
                name=None,
                createdAt=utc_timestamp("2020-01-01"),
                billings=[{"raison": "R"}],
            ),
            company(2, name="Zed"),
            company(3, name="Abe", createdAt=utc_timestamp("2021-01-01")),
        ],
        bills=[
            *(bill(n, n, "2025-10-02", 10) for n in (1, 2, 3)),
            bill(4, 1, "2025-10-02", 10, societyId="junk"),
            bill(5, 9, "2025-10-02", 10),
        ],
        billings=[
            {"_id": oid(500), "companyId": oid(1), "status": "unactive"},
            {"_id": oid(501), "companyId": "", "status": "unactive"},
        ],
        crm_pages=[
            page(1, {"cf_company": oid(2), "cf_status": 1}),
            {"page_id": 2, "body": "<html>"},
        ],
    )
    return Tables(spark, input_dir)


def read_parquet_rows(spark, path: Path, *columns: str) -> list[tuple]:
    return sorted_rows(spark.read.parquet(str(path)), *columns)


def read_csv_column(path: Path, column: str) -> list[str]:
    files = sorted(path.glob("*.csv"))
    return [
        row[column]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def list_written_tables(output_dir: Path) -> set[str]:
    names = (
        str(marker.parent.relative_to(output_dir))
        for marker in output_dir.rglob("_SUCCESS")
    )
    return {name for name in names if not name.startswith(("_", "log"))}


@pytest.fixture(scope="module")
def undisturbed(tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    assert run_reporting(tables, str(output_dir)).message == "OK"
    return output_dir


def test_csv_reports_are_sorted_with_nulls_last(spark, tables, undisturbed):
    fiscal_dir = undisturbed / "csv/fiscal_consumption"
    assert (
        read_csv_column(fiscal_dir, "societyName")
        == ["Abe"] * 12 + ["Zed"] * 12 + [""] * 12
    )
    assert read_csv_column(fiscal_dir, "mois")[:2] == ["01-octobre", "02-novembre"]
    expected_ids = [oid(3), oid(1), oid(2)]
    assert (
        read_csv_column(undisturbed / "csv/company_base", "societyId") == expected_ids
    )
    assert [
        row[0] for row in rows(newest_companies_first(spark, tables.folder))
    ] == expected_ids


def test_reporting_run_quarantines_invalid_records(spark, undisturbed):
    assert read_parquet_rows(spark, undisturbed / "quarantine/bills", "_id") == [
        (oid(1004),)
    ]
    assert read_parquet_rows(spark, undisturbed / "quarantine/billings", "_id") == [
        (oid(501),)
    ]
    assert read_parquet_rows(spark, undisturbed / "quarantine/crm_pages", "body") == [
        ("<html>",)
    ]


@pytest.mark.parametrize("resume", [False, True])
def test_restart_after_corrupt_source_matches_clean_run(
    spark, tables, undisturbed, tmp_path, resume
):
    corrupt_path = tmp_path / "crm.parquet"
    output_dir = tmp_path / "out"
    corrupt_path.write_text("not a Parquet file")
    failed_run = run_reporting(
        replace(tables, paths={"crm_pages": str(corrupt_path)}), str(output_dir)
    )
    statuses = [step.status for step in failed_run.steps]
    assert statuses == ["success"] * 6 + ["failed", "skipped", "skipped"]
    assert not [
        name
        for name in list_written_tables(output_dir)
        if "crm" in name or "overview" in name
    ]
    assert not (output_dir / "published/reports").exists()
    assert not list((output_dir / "_staging").iterdir())

    run_reporting(tables, str(output_dir), resume=resume)
    assert (output_dir / "_replaced").exists() != resume
    first_attempt, second_attempt = sorted_rows(
        read_status_log(spark, str(output_dir)), "attempt", "status", "message"
    )
    assert first_attempt[:2] == (1, "failed") and "crm.parquet" in first_attempt[2]
    assert second_attempt == (2, "success", "OK")
    assert list_written_tables(output_dir) == list_written_tables(undisturbed)
    published_tables = [
        name for name in list_written_tables(output_dir) if name.startswith("published")
    ]
    assert len(published_tables) == 7
    for name in published_tables:
        assert read_parquet_rows(spark, output_dir / name) == read_parquet_rows(
            spark, undisturbed / name
        )


def test_resume_reruns_steps_when_options_change(tables, tmp_path):
    without_billings = replace(tables, paths={"billings": str(tmp_path / "absent")})
    assert run_reporting(without_billings, str(tmp_path)).steps[0].status == "success"
    strict_run = run_reporting(
        tables, str(tmp_path), ReportOptions(strict_ids=True), resume=True
    )
    assert strict_run.steps[0].status == "failed"


@pytest.mark.parametrize("report", ["monthly_totals", "inactive_entities"])
def test_strict_mode_failure_preserves_existing_report(tables, tmp_path, report):
    existing_report = getattr(Reports(tables, str(tmp_path)), report)
    with pytest.raises(Exception, match="Malformed document id"):
        getattr(Reports(tables, str(tmp_path), ReportOptions(strict_ids=True)), report)
    assert existing_report.read().count() == existing_report.n_rows > 0


def test_report_options(tables, tmp_path):
    options = ReportOptions(
        since=utc_timestamp("2025-10-02"),
        excluded_names="^z",
        status_labels={"1": "NEW"},
    )
    reports = Reports(tables, str(tmp_path), options)
    assert reports.monthly_totals.n_rows == 0
    assert sorted_rows(reports.negotiated_rates.read(), "societyName") == [
        (None,),
        ("Abe",),
    ]
    assert rows(reports.crm_portfolio.read(), "company_status") == [("NEW",)]


def test_cli_runs_from_raw_json_exports(spark, tmp_path, capsys):
    exports = {
        "bills": export_line(1, 1, 1, "2021-03-02", 12.5)["doc"],
        "societies": change(1, 1, "2020-01-01", name="Abe", status=0, sub_price=49)[
            "doc"
        ],
        "billings": json.dumps({"_id": {"$oid": oid(500)}, "companyId": oid(1)}),
        "crm_pages": page(1, {"name": "Abe SA", "a1b2": oid(1)})["body"],
    }
    for name, text in exports.items():
        (tmp_path / f"{name}.json").write_text(text)
    args = f"run --input {tmp_path} --output {tmp_path}/out --input-format json --format csv"
    args += " --run-date 2021-06-15 --since 2020-10-01 --fiscal-years 2020"
    args += ' --crm-fields {"company":"a1b2"}'
    assert cli.main(args.split()) == 0
    assert "Attempt 1: success" in capsys.readouterr().out
    published_dir = tmp_path / "out/published/reports"
    assert set(read_csv_column(published_dir / "conso_updated", "fy_2020_2021")) == {
        "",
        "12.50",
    }
    assert set(read_csv_column(published_dir / "conso_updated", "societyName")) == {
        "Abe SA"
    }
    assert read_csv_column(published_dir / "warning", "warning_month") == ["3"]


def test_cli_reports_failure_and_runs_single_queries(spark, tables, tmp_path, capsys):
    assert (
        cli.main(["run", "--input", f"{tmp_path}/absent", "--output", str(tmp_path)])
        == 1
    )
    args = f"--input {tables.folder} --output {tmp_path} --run-date 2026-02-10".split()
    assert cli.main(["query", "dormancy_spells", *args]) == 0
    assert (
        read_parquet_rows(spark, tmp_path / "results/dormancy_spells", "n_months")
        == [(4,)] * 3
    )
    assert cli.main(["list"]) == 0
    assert "churn_risk" in capsys.readouterr().out


def test_id_audit_quarantines_with_source_and_verdict(spark, tables, tmp_path):
    company_id_audit(spark, tables.folder, str(tmp_path))
    assert read_parquet_rows(
        spark, tmp_path / "quarantine/company_ids", "source", "row_id", "verdict"
    ) == [
        ("billings", oid(501), "malformed"),
        ("bills", oid(1004), "malformed"),
        ("bills", oid(1005), "unknown"),
    ]


def truncate_document(row: dict) -> dict:
    return {**row, "doc": row["doc"][:12]}


def test_imports_quarantine_malformed_json_but_not_deletes(spark, tmp_path):
    malformed = truncate_document(export_line(2, 2, 1, "2024-01-02", 5))
    export_df = table(
        spark,
        "bill_export",
        [export_line(1, 1, 1, "2024-01-02", 5), malformed, malformed],
    )
    transfers.import_bills(export_df, str(tmp_path))
    assert read_parquet_rows(spark, tmp_path / "bills", "_id", "price.amount") == [
        (oid(1001), 5)
    ]
    quarantined = read_parquet_rows(
        spark, tmp_path / "quarantine/bill_export", "verdict", "doc"
    )
    assert quarantined == [("bad_json", malformed["doc"])]

    day = "2024-01-02"
    changes = [
        change(1, 1, day),
        truncate_document(change(2, 1, day)),
        change(3, 1, day, "delete"),
    ]
    companies_df = transfers.import_companies(
        table(spark, "society_changes", changes), str(tmp_path)
    )
    assert companies_df.drop("change_id").schema == SOCIETIES_SCHEMA
    assert read_parquet_rows(
        spark, tmp_path / "quarantine/society_changes", "change_id"
    ) == [(2,)]


def test_bill_merge_is_idempotent_and_ignores_stale_records(spark, tmp_path):
    initial_df = table(spark, "bills", [bill(n, 1, "2024-01-02", 1) for n in (1, 2)])
    newer_batch = [
        export_line(8, 2, 1, "2024-01-02", None),
        export_line(9, 3, 1, "2024-01-02", 9),
    ]
    newer_batch.append(truncate_document(export_line(10, 1, 1, "2024-01-02", 0)))
    older_batch = [
        export_line(1, 2, 1, "2024-01-02", 5),
        export_line(2, 3, 1, "2024-01-02", 5),
    ]
    for batch in (newer_batch, older_batch, newer_batch):
        bills = StoredBills(initial_df, str(tmp_path))
        bills.merge(table(spark, "bill_export", batch))
        assert sorted_rows(bills.read(), "_id", "price.amount", "origin") == [
            (oid(1001), 1, "kept"),
            (oid(1002), None, "updated"),
            (oid(1003), 9, "inserted"),
        ]
    assert rows(bills.quarantine.read(), "line_id") == [(10,)]


def test_export_file_merge_keeps_latest_batch_and_is_idempotent(either, tmp_path):
    def make_bill_json(bill_number: int, amount: int) -> str:
        return export_line(0, bill_number, 1, "2024-01-02", amount)["doc"]

    lines_by_day = {
        "monday": [make_bill_json(2, 1), "{monday", make_bill_json(1, 10)],
        "friday": [make_bill_json(1, 99), "{friday"],
    }
    for day, lines in lines_by_day.items():
        (tmp_path / day).mkdir()
        (tmp_path / day / "export.json").write_text("\n".join(lines))
    bills = StoredBills(table(either, "bills", []), str(tmp_path / "store"))

    def read_amounts() -> list[int]:
        return [
            amount for _, amount in sorted_rows(bills.read(), "_id", "price.amount")
        ]

    bills.merge(table(either, "bill_export", [export_line(500, 1, 1, "2024-01-02", 5)]))
    for day, amount in (("monday", 10), ("friday", 99), ("monday", 99), ("friday", 99)):
        bills.merge(read_export_files(either, str(tmp_path / day)))
        assert read_amounts() == [amount, 1]
    assert sorted_rows(bills.quarantine.read(), "doc") == [("{friday",), ("{monday",)]
    assert bills.table.changes_since(2).isEmpty()
    bills.merge(table(either, "bill_export", [export_line(501, 1, 1, "2024-01-02", 7)]))
    assert read_amounts() == [7, 1]


def test_merge_and_refresh_skip_unaffected_partitions(spark, tmp_path):
    old_id, recent_id = "111" + oid(1)[3:], oid(2)
    societies = table(spark, "societies", [{"_id": old_id}, company(2)])
    initial_bills = [
        bill(1, 1, "2023-01-02", 10, _id=old_id, societyId=old_id),
        bill(2, 2, "2024-01-02", 20),
    ]
    bills = StoredBills(table(spark, "bills", initial_bills), str(tmp_path))
    totals = StoredMonthlyTotals(bills, societies, str(tmp_path))
    bills.table.snapshot()
    totals.refresh()

    with unreadable(tmp_path, "id_range=111/*.parquet"):
        bills.merge(
            table(spark, "bill_export", [export_line(1, 2, 2, "2024-01-02", 25)])
        )
        totals.refresh()
    assert sorted_rows(totals.table.read(), "societyId", "totalAmount") == [
        (old_id, 10),
        (recent_id, 25),
    ]


def test_out_of_order_change_does_not_restore_deleted_company(spark, tmp_path):
    companies = StoredCompanies(
        table(spark, "societies", [company(1), company(2)]), str(tmp_path)
    )
    newer_batch = [
        change(5, 1, "2025-12-09", "delete"),
        truncate_document(change(6, 2, "2025-12-09")),
    ]
    older_batch = [
        change(7, 1, "2025-12-08", name="Back"),
        change(1, 2, "2025-11-30", name="Stale"),
    ]
    for batch in (newer_batch, older_batch, newer_batch):
        companies.merge(table(spark, "society_changes", batch))
        assert rows(companies.read(), "name", "origin") == [("Firm 2", "kept")]
    assert rows(companies.quarantine.read(), "change_id") == [(6,)]
    companies.merge(
        table(spark, "society_changes", [change(8, 1, "2025-12-10", name="Back")])
    )
    restored_rows = sorted_rows(companies.read(), "name", "origin")
    assert restored_rows == [("Back", "updated"), ("Firm 2", "kept")]


def test_refresh_applies_pending_merges_to_affected_totals_only(spark, tmp_path):
    initial_bills = [
        bill(1, 1, "2024-01-02", 10),
        bill(2, 1, "2024-02-02", 20),
        bill(3, 2, "2024-01-02", 30),
    ]
    bills = StoredBills(table(spark, "bills", initial_bills), str(tmp_path))
    societies = table(spark, "societies", [company(1), company(2)])
    totals = StoredMonthlyTotals(bills, societies, str(tmp_path))
    totals.refresh()

    reassigned_bill_df = table(
        spark, "bill_export", [export_line(1, 2, 2, "2024-01-02", 5)]
    )
    bills.merge(reassigned_bill_df)
    bills.merge(table(spark, "bill_export", [export_line(2, 4, 2, "2024-03-02", None)]))
    totals.refresh()
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    expected_upserts = [(oid(2), january, 2, 35), (oid(2), march, 1, 0)]
    assert sorted_rows(totals.table.upserted_since(0)) == expected_upserts

    bills.merge(reassigned_bill_df)
    totals.refresh()
    totals.refresh()
    assert sorted_rows(totals.table.read()) == [
        (oid(1), january, 1, 10),
        *expected_upserts,
    ]


def test_stored_alerts_track_status_across_runs(spark, tmp_path):
    societies = table(spark, "societies", [company(n) for n in (1, 2, 3)])
    late_bill = bill(4, 1, "2025-11-02", 5, storedAt=utc_timestamp("2025-11-15"))
    bill_dates = {1: "2025-08-02", 2: "2025-08-02", 3: "2025-10-02"}
    on_time_bills = [bill(n, n, day, 5) for n, day in bill_dates.items()]
    bills = table(spark, "bills", [*on_time_bills, late_bill])
    alerts = StoredAlerts(spark, str(tmp_path))
    alerts.update(bills, societies, date(2025, 11, 15))
    assert sorted_rows(alerts.update(bills, societies, date(2025, 12, 15))) == [
        (oid(1), 3, None, "cleared"),
        (oid(2), 3, 4, "ongoing"),
        (oid(3), None, 2, "new"),
    ]
    assert sorted_rows(alerts.table.read()) == [(oid(2), 4), (oid(3), 2)]
