"""Tests for shuffle and write volume of scheduled runs and keyed tables. All input is synthetic."""

from __future__ import annotations

import gzip
from datetime import date

import pytest
from pyspark.sql.functions import expr, format_string, lit

from tallyhouse.jobs.reports import Reports
from tallyhouse.jobs.schedule import ChangeBatch, ReportingStore, run_scheduled
from tallyhouse.sinks.keyed_table import ID_RANGE_DIGITS, KeyedTable
from tallyhouse.sources.csv_files import scan_csv
from tallyhouse.sources.tables import Tables
from tests.helpers import count_shuffled_rows, new_session, sorted_rows
from tests.made_up import bill, company, write_tables


@pytest.mark.parametrize("whole", [True, False])
def test_read_after_small_upsert_does_not_shuffle_snapshot(spark, tmp_path, whole):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_df = session.range(5_000).select(
        format_string("%024x", "id").alias("_id"), "id"
    )
    keyed_table = KeyedTable(
        session, str(tmp_path), source_df.schema, ["_id"], source_df, ID_RANGE_DIGITS
    )
    keyed_table.snapshot()
    keyed_table.upsert(source_df.filter("id < 20").withColumn("id", lit(-1)))
    result_df = (
        keyed_table.read()
        if whole
        else keyed_table.lookup(source_df.filter("id < 40").select("_id"))
    )
    assert count_shuffled_rows(result_df) < 500
    expected = [
        (f"{n:024x}", -1 if n < 20 else n) for n in range(5_000 if whole else 40)
    ]
    assert sorted_rows(result_df) == expected


@pytest.mark.parametrize(("id_range", "n_files"), [("id div 200", 16), ("id % 8", 8)])
def test_snapshot_repartitions_by_id_range_only_if_unclustered(
    spark, tmp_path, id_range, n_files
):
    key = format_string("%03x%021x", expr(id_range), "id")
    source_df = spark.range(1_600, numPartitions=16).select(key.alias("_id"))
    keyed_table = KeyedTable(
        spark, str(tmp_path), source_df.schema, ["_id"], source_df, ID_RANGE_DIGITS
    )
    keyed_table.snapshot()
    assert len(list(tmp_path.glob("*/id_range=*/*.parquet"))) == n_files
    assert sorted_rows(keyed_table.read()) == sorted_rows(source_df)


def test_csv_is_gzipped_for_scheduled_runs_but_not_ad_hoc_reports(spark, tmp_path):
    extract = write_tables(
        tmp_path / "in", societies=[company(1)], bills=[bill(1, 1, "2025-09-02", 10)]
    )
    tables = Tables(spark, extract)
    store = ReportingStore(tables, str(tmp_path / "weekly"))
    assert run_scheduled(store, ChangeBatch(), date(2025, 12, 15)).message == "OK"
    assert Reports(tables, str(tmp_path / "once")).fiscal_consumption.n_rows == 12

    assert not list(tmp_path.glob("weekly/csv/*/*.csv"))
    assert len({file.parent for file in tmp_path.glob("weekly/csv/*/*.csv.gz")}) == 7
    gzip_files = sorted(tmp_path.glob("weekly/csv/fiscal_consumption/*.csv.gz"))
    plain_files = sorted(tmp_path.glob("once/csv/fiscal_consumption/*.csv"))
    assert [gzip.decompress(f.read_bytes()) for f in gzip_files] == [
        f.read_bytes() for f in plain_files
    ]
    assert scan_csv(spark, str(gzip_files[0].parent)).count() == 12
