"""Streaming spend aggregations over bills. The company table is static."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.types import LongType

from tallyhouse.functions.calendar import format_month, utc_day, utc_midnight
from tallyhouse.functions.company import report_name
from tallyhouse.functions.ids import is_document_id
from tallyhouse.functions.money import MONEY_SUM, safe_divide, total
from tallyhouse.plans.ledger import monthly_sums, join_known_companies, summary_bills
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.sources.schemas import TIMESTAMP, TEXT, record
from tallyhouse.streaming.job import StreamJob, cached

_MONTHLY_TOTALS_SCHEMA = record(
    societyId=TEXT,
    societyName=TEXT,
    yearMonth=TEXT,
    n_bills=LongType(),
    totalAmount=MONEY_SUM,
)
_WEEKLY_TOTALS_SCHEMA = record(
    window_start=TIMESTAMP, n_bills=LongType(), billed=MONEY_SUM, refunded=MONEY_SUM
)


class MonthlyConsumption(StreamJob):
    """Maintains each company's monthly spend. Late-arriving bills update their original month.

    The state is one running total per company and month; each batch upserts the changed totals.
    """

    reads = ("bills",)

    def __init__(self, societies: DataFrame, folder: str) -> None:
        super().__init__(societies.sparkSession, folder)
        self.societies = societies
        self.totals = self.table_by_id(
            "totals", _MONTHLY_TOTALS_SCHEMA, "societyId", "yearMonth"
        )

    def transform(self, bills: DataFrame) -> DataFrame:
        # Drop malformed ids: they match no company and would stay in the state store indefinitely.
        valid_bills = summary_bills(bills).filter(is_document_id(col("societyId")))
        return monthly_sums(valid_bills).withColumn("yearMonth", format_month("month"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            enriched_totals = join_known_companies(
                batch, self.societies, report_name().alias("societyName")
            )
            self.totals.upsert(enriched_totals, version=batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class WeeklyRefunds(StreamJob):
    """Sums billed and refunded amounts over seven-day windows starting at each UTC midnight.

    Each batch is pre-aggregated by day, so only daily totals are expanded into seven windows.
    """

    reads = ("bills",)

    def __init__(self, societies: DataFrame, folder: str) -> None:
        super().__init__(societies.sparkSession, folder)
        self.societies = societies
        self.weeks = KeyedTable(
            self.spark, f"{folder}/weeks", _WEEKLY_TOTALS_SCHEMA, ["window_start"]
        )

    def transform(self, bills: DataFrame) -> DataFrame:
        return summary_bills(bills).select(
            "societyId", utc_day("createdAt").alias("day"), "amount"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        amount = col("amount")
        company_daily_totals = batch.groupBy("societyId", "day").agg(
            count("*").alias("n_bills"),
            total(amount, where=amount > 0).alias("billed"),
            total(-amount, where=amount < 0).alias("refunded"),
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_bills", "billed", "refunded")
        ]
        daily_totals = (
            join_known_companies(company_daily_totals, self.societies)
            .groupBy("day")
            .agg(*sum_exprs)
        )
        weekly_totals = daily_totals.groupBy(
            window(utc_midnight("day"), "7 days", "1 day")
        ).agg(*sum_exprs)
        self.weeks.add(
            weekly_totals.withColumn("window_start", col("window.start")),
            version=batch_id,
        )

    def result(self) -> DataFrame:
        refund_ratio = safe_divide(col("refunded"), col("billed"))
        return self.weeks.read().withColumn("refund_ratio", refund_ratio)
