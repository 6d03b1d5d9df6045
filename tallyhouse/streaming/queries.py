"""Queries that backfill each streaming job from a directory of input tables in several batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import cast_decimals_to_double
from tallyhouse.session import new_scratch_path
from tallyhouse.settings import DEFAULT_RUN_DATE
from tallyhouse.sources.tables import Tables
from tallyhouse.streaming.company_status import CompanyStatus
from tallyhouse.streaming.export_ingest import ExportIngest
from tallyhouse.streaming.job import read_backfill_stream
from tallyhouse.streaming.silence import SilenceAlerts
from tallyhouse.streaming.spend import MonthlyConsumption, WeeklyRefunds
from tallyhouse.streaming.unbilled_items import UnbilledItems


def stream_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly spend incrementally as bills arrive."""
    tables = Tables(spark, data_dir)
    job = MonthlyConsumption(tables.societies, new_scratch_path(spark, "stream"))
    return cast_decimals_to_double(job.catch_up(read_backfill_stream(tables, "bills")))


def stream_weekly_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed and refunded amounts over a sliding seven-day window as bills arrive."""
    tables = Tables(spark, data_dir)
    job = WeeklyRefunds(tables.societies, new_scratch_path(spark, "stream"))
    return cast_decimals_to_double(job.catch_up(read_backfill_stream(tables, "bills")))


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return open and closed alerts for companies with no summary bill for over 60 days."""
    tables = Tables(spark, data_dir)
    job = SilenceAlerts(tables.societies, new_scratch_path(spark, "stream"), run_date)
    return job.catch_up(read_backfill_stream(tables, "bills"))


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bill export as a stream and count accepted and rejected lines per hour."""
    job = ExportIngest(spark, new_scratch_path(spark, "stream"))
    return cast_decimals_to_double(
        job.catch_up(read_backfill_stream(Tables(spark, data_dir), "bill_export"))
    )


def stream_unbilled_items(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Join the item and bill streams to find confirmed items not billed within 30 days."""
    tables = Tables(spark, data_dir)
    job = UnbilledItems(spark, new_scratch_path(spark, "stream"), run_date)
    streams = [read_backfill_stream(tables, name) for name in job.reads]
    return cast_decimals_to_double(job.catch_up(*streams))


def stream_company_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into company counts and subscription value per status and pack."""
    job = CompanyStatus(spark, new_scratch_path(spark, "stream"))
    return cast_decimals_to_double(
        job.catch_up(read_backfill_stream(Tables(spark, data_dir), "society_changes"))
    )
