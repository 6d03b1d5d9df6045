"""Tests for streaming jobs: late data, restarts and post-write crashes. All input is synthetic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse import cli
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.streaming.company_status import CompanyStatus
from tallyhouse.streaming.export_ingest import ExportIngest
from tallyhouse.streaming.job import StreamJob, read_file_stream
from tallyhouse.streaming.silence import SilenceAlerts
from tallyhouse.streaming.spend import MonthlyConsumption, WeeklyRefunds
from tallyhouse.streaming.unbilled_items import UnbilledItems
from tests.helpers import arrow_table, rows, sorted_rows, table, unreadable
from tests.made_up import utc_timestamp, bill, change, company, export_line, oid


class StreamingJobHarness:
    """Feeds batches to a streaming job, recreating it on the same directory for each batch."""

    def __init__(
        self, root: Path, make_job: Callable[[str], StreamJob], *tables: str
    ) -> None:
        self.root = root
        self.make_job = make_job
        self.tables = tables
        self.n_deliveries = 0

    @property
    def job(self) -> StreamJob:
        return self.make_job(str(self.root / "job"))

    def streams_with(self, *batches: list[dict]) -> list[DataFrame]:
        """Write one new Parquet file per source table and return the job's input streams."""
        self.n_deliveries += 1
        for name, batch in zip(self.tables, batches, strict=True):
            (self.root / name).mkdir(exist_ok=True)
            file = self.root / name / f"{self.n_deliveries}.parquet"
            pq.write_table(arrow_table(name, batch), file)
        return [
            read_file_stream(self.job.spark, name, str(self.root / name))
            for name in self.tables
        ]

    def deliver(self, *batches: list[dict], crash: bool = False) -> list[tuple]:
        """Process one batch per source table and return the sorted result rows.

        With ``crash``, the job first fails between writing the batch and committing the
        checkpoint, so the batch is replayed on restart.
        """
        job = self.job
        streams = self.streams_with(*batches)
        if crash:
            original_store = job.store

            def store_then_crash(batch, batch_id):
                original_store(batch, batch_id)
                raise RuntimeError("power cut")

            job.store = store_then_crash
            with pytest.raises(StreamingQueryException, match="power cut"):
                job.catch_up(*streams)
        return sorted_rows(self.job.catch_up(*streams))


@pytest.fixture(scope="module")
def societies(spark):
    return table(spark, "societies", [company(1), company(2)])


def test_late_bill_updates_only_its_own_month(societies, tmp_path):
    harness = StreamingJobHarness(
        tmp_path, lambda folder: MonthlyConsumption(societies, folder), "bills"
    )
    harness.deliver([bill(1, 1, "2023-01-02", 10), bill(2, 1, "2025-06-02", 20)])
    result = harness.deliver(
        [bill(3, 1, "2023-01-31", 5), bill(4, 9, "2023-01-02", 1)], crash=True
    )
    assert result == [
        (oid(1), "Firm 1", "2023-01", 2, 15),
        (oid(1), "Firm 1", "2025-06", 1, 20),
    ]
    assert rows(harness.job.totals.upserted_since(0), "yearMonth") == [("2023-01",)]


def test_weekly_windows_count_a_replayed_batch_once(societies, tmp_path):
    harness = StreamingJobHarness(
        tmp_path, lambda folder: WeeklyRefunds(societies, folder), "bills"
    )
    harness.deliver([bill(1, 1, "2024-01-08", 100)])
    result = harness.deliver([bill(2, 2, "2024-01-07T23:59:59", -25)], crash=True)
    assert result == [
        (utc_timestamp("2024-01-01"), 1, 0, 25, None),
        *((utc_timestamp(f"2024-01-0{day}"), 2, 100, 25, 0.25) for day in range(2, 8)),
        (utc_timestamp("2024-01-08"), 1, 100, 0, 0),
    ]


def test_late_bills_split_and_retract_inactivity_alerts(societies, tmp_path):
    as_of_date = date(2024, 7, 10)
    harness = StreamingJobHarness(
        tmp_path, lambda folder: SilenceAlerts(societies, folder, as_of_date), "bills"
    )
    january = utc_timestamp("2024-01-01")
    april = utc_timestamp("2024-04-01")
    july = utc_timestamp("2024-07-01")
    open_alert = (oid(2), january, None)
    initial_bills = [
        bill(1, 1, january, 1),
        bill(2, 1, july, 1),
        bill(3, 2, january, 1),
    ]
    future_bill = bill(4, 2, "2024-07-20", 1)
    assert harness.deliver([*initial_bills, future_bill]) == [
        (oid(1), january, july),
        open_alert,
    ]
    split_alerts = [(oid(1), january, april), (oid(1), april, july), open_alert]
    assert harness.deliver([bill(5, 1, april, 1)], crash=True) == split_alerts
    assert harness.deliver([bill(6, 1, "2024-03-01", 1)]) == split_alerts[1:]

    harness.make_job = lambda folder: SilenceAlerts(societies, folder, date(2024, 9, 1))
    closed_alert = (oid(2), january, utc_timestamp("2024-07-20"))
    assert harness.deliver([]) == [
        (oid(1), april, july),
        (oid(1), july, None),
        closed_alert,
    ]


def test_each_export_line_is_stored_once(spark, tmp_path):
    harness = StreamingJobHarness(
        tmp_path, lambda folder: ExportIngest(spark, folder), "bill_export"
    )
    first, second = (export_line(n, 1, 1, "2024-01-02", 10 * n) for n in (1, 2))
    malformed = {**export_line(0, 1, 1, "2024-01-02", 0), "doc": "{"}
    harness.deliver([second, second, malformed])
    assert harness.deliver([malformed, first, second], crash=True) == [
        (utc_timestamp("2025-12-01"), 2, 1, 30)
    ]
    assert sorted_rows(harness.job.bills.read(), "line_id", "price.amount") == [
        (1, 10),
        (2, 20),
    ]
    assert rows(harness.job.quarantine.read(), "line_id", "doc") == [(0, "{")]


def test_items_and_bills_may_arrive_in_either_order(spark, tmp_path):
    def make_item(number: int, booked_at: str = "2024-01-01") -> dict:
        bill_id = oid(1000 + number)
        confirmed_item = {
            "_id": oid(number),
            "status": "confirmed",
            "createdAt": utc_timestamp(booked_at),
        }
        return {**confirmed_item, "billId": bill_id}

    def make_job(folder: str) -> UnbilledItems:
        return UnbilledItems(spark, folder, date(2024, 6, 1))

    harness = StreamingJobHarness(tmp_path, make_job, "trip_items", "bills")
    overdue = harness.deliver(
        [make_item(1), make_item(2), make_item(4, "2024-05-02")],
        [bill(3, 1, "2024-01-01", 1)],
    )
    assert [row[0] for row in overdue] == [oid(1), oid(2)]
    bills = [bill(1, 1, "2024-01-31", 1), bill(2, 1, "2024-01-31T00:00:01", 1)]
    assert [row[0] for row in harness.deliver([make_item(3)], bills, crash=True)] == [
        oid(2)
    ]


def test_stale_change_does_not_overwrite_newer_state_or_undo_delete(spark, tmp_path):
    harness = StreamingJobHarness(
        tmp_path, lambda folder: CompanyStatus(spark, folder), "society_changes"
    )
    pro_settings = {"subscriptions": [{"name": "Pro", "price": {"amount": 49}}]}
    initial_changes = [
        change(1, 1, "2024-02-01", status=0, settings=pro_settings),
        change(2, 2, "2024-02-01", "delete"),
        change(3, 3, "2024-02-01"),
    ]
    assert harness.deliver(initial_changes) == [(None, None, 1, 0), (0, "Pro", 1, 49)]
    stale_changes = [change(n + 3, n, "2024-01-01", status=2) for n in (1, 2)]
    delete_change = change(6, 3, "2024-02-01", "delete")
    assert harness.deliver([*stale_changes, delete_change], crash=True) == [
        (0, "Pro", 1, 49)
    ]


# An ID in a different range partition from the IDs generated by `oid`.
DISTANT_ID = "111" + oid(1)[3:]


def make_bill_batches_with_distant_ids() -> list[list[dict]]:
    return [
        [bill(1, 1, "2024-01-02", 1, _id=DISTANT_ID, societyId=DISTANT_ID)],
        [bill(2, 1, "2024-01-02", 1)],
    ]


def make_item_batches_with_distant_ids() -> list[list[dict]]:
    item = {"status": "confirmed", "createdAt": utc_timestamp("2023-01-01")}
    return [[{**item, "_id": key, "billId": key}] for key in (DISTANT_ID, oid(1002))]


@pytest.mark.parametrize("job_type", [SilenceAlerts, UnbilledItems, CompanyStatus])
def test_batch_prunes_unrelated_id_ranges(spark, tmp_path, job_type):
    societies = table(spark, "societies", [{"_id": DISTANT_ID}, company(1)])
    as_of_date = date(2025, 1, 1)
    other_range_change = change(1, 1, "2024-01-01", status=1) | {
        "societyId": DISTANT_ID
    }
    change_batches = [[other_range_change], [change(2, 1, "2024-01-01")]]
    make_job, inputs = {
        SilenceAlerts: (
            lambda f: SilenceAlerts(societies, f, as_of_date),
            [make_bill_batches_with_distant_ids()],
        ),
        UnbilledItems: (
            lambda f: UnbilledItems(spark, f, as_of_date),
            [
                make_item_batches_with_distant_ids(),
                make_bill_batches_with_distant_ids(),
            ],
        ),
        CompanyStatus: (lambda f: CompanyStatus(spark, f), [change_batches]),
    }[job_type]

    def make_job_with_immediate_compaction(folder: str) -> StreamJob:
        job = make_job(folder)
        for name, value in vars(job).items():
            if isinstance(value, KeyedTable):
                setattr(job, name, replace(value, settle_after=1))
        return job

    harness = StreamingJobHarness(
        tmp_path, make_job_with_immediate_compaction, *job_type.reads
    )
    other_range_batches, target_range_batches = zip(*inputs, strict=True)
    harness.deliver(*other_range_batches)
    with unreadable(tmp_path, "id_range=111/*.parquet"):
        harness.job.start(
            *harness.streams_with(*target_range_batches), availableNow=True
        ).awaitTermination()
    assert harness.job.result().count() == 2


def test_cli_streams_single_file_table(spark, tmp_path):
    lines = arrow_table("bill_export", [export_line(1, 1, 1, "2024-01-02", 10)])
    pq.write_table(lines, tmp_path / "bill_export.parquet")
    assert (
        cli.main(f"stream export_ingest --input {tmp_path} --output {tmp_path}".split())
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/results/export_ingest"), "amount") == [
        (10,)
    ]


def test_cli_ingests_only_new_files(spark, tmp_path):
    source_dir = tmp_path / "bill_export.parquet"
    source_dir.mkdir()
    for number in (1, 2):
        lines = arrow_table(
            "bill_export", [export_line(number, 1, 1, "2024-01-02", 10)]
        )
        pq.write_table(lines, source_dir / f"{number}.parquet")
        assert (
            cli.main(
                f"stream export_ingest --input {tmp_path} --output {tmp_path}".split()
            )
            == 0
        )
    result_df = spark.read.parquet(str(tmp_path / "results/export_ingest"))
    assert rows(result_df, "n_accepted", "amount") == [(2, 20)]
