"""Streaming ingestion of the bill export log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import LongType

from tallyhouse.functions.calendar import utc_hour
from tallyhouse.functions.money import MONEY_SUM, total
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.batch_log import BatchLog
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.sources import bill_export
from tallyhouse.sources.schemas import TIMESTAMP, record
from tallyhouse.streaming.job import StreamJob, cached

_HOURLY_COUNTS_SCHEMA = record(
    hour_start=TIMESTAMP, n_accepted=LongType(), n_rejected=LongType(), amount=MONEY_SUM
)


class ExportIngest(StreamJob):
    """Writes each line exactly once, as a typed bill or to quarantine, and counts lines per hour.

    Lines are deduplicated against the two output tables, so duplicates are detected however
    late they arrive, and no streaming state grows with the log.
    """

    reads = ("bill_export",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bills = BatchLog(
            spark, f"{folder}/bills", bill_export.ACCEPTED_BILLS_SCHEMA, "line_id"
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", bill_export.REJECTED_LINES_SCHEMA, "line_id"
        )
        self.hours = KeyedTable(
            spark, f"{folder}/hours", _HOURLY_COUNTS_SCHEMA, ["hour_start"]
        )

    def transform(self, export: DataFrame) -> DataFrame:
        return export

    def store(self, batch: DataFrame, batch_id: int) -> None:
        min_line_id, max_line_id = batch.agg(F.min("line_id"), F.max("line_id")).first()
        accepted_ids, rejected_ids = (
            log.read(before=batch_id).select("line_id")
            for log in (self.bills, self.quarantine)
        )
        in_range = col("line_id").between(min_line_id, max_line_id)
        seen_ids = accepted_ids.union(rejected_ids).filter(in_range)
        with cached(
            bill_export.parse_export(batch).join(seen_ids, "line_id", "left_anti")
        ) as new_lines:
            is_accepted = col("verdict") == bill_export.ACCEPTED
            hourly_counts = new_lines.groupBy(
                utc_hour("exportedAt").alias("hour_start")
            ).agg(
                count_if(is_accepted).alias("n_accepted"),
                count_if(~is_accepted).alias("n_rejected"),
                total("price.amount").alias("amount"),
            )
            run_concurrently(
                self.spark,
                [
                    partial(
                        self.bills.append,
                        bill_export.accepted_bills(new_lines),
                        batch_id,
                    ),
                    partial(
                        self.quarantine.append,
                        bill_export.rejected_lines(new_lines),
                        batch_id,
                    ),
                    partial(self.hours.add, hourly_counts, version=batch_id),
                ],
            )

    def result(self) -> DataFrame:
        return self.hours.read()
