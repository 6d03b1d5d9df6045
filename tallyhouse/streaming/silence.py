"""Inactivity alerts for companies with no summary bill for an extended period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from tallyhouse.functions.calendar import start_of_day, utc_day, is_within_interval
from tallyhouse.functions.ids import is_document_id
from tallyhouse.plans.ledger import join_known_companies, summary_bills
from tallyhouse.session import literal_table
from tallyhouse.sinks.keyed_table import NO_VERSION, KeyedTable
from tallyhouse.sources.schemas import TIMESTAMP, TEXT, record
from tallyhouse.streaming.job import StreamJob, cached

_SPANS_SCHEMA = record(
    societyId=TEXT, span=DateType(), first_at=TIMESTAMP, last_at=TIMESTAMP
)
_ALERTS_SCHEMA = record(societyId=TEXT, silent_since=TIMESTAMP, resumed_at=TIMESTAMP)
_ALERT_PARAMS_SCHEMA = record(horizon=DateType(), silence=TEXT)

_MAX_SPAN = timedelta(days=31)


class SilenceAlerts(StreamJob):
    """Detects gaps longer than ``silence`` between a company's bills, or after its last bill.

    Such a gap cannot fit within one month, so the state holds only the first and last bill time
    per company and month. Each batch recomputes alerts for the affected companies, so a
    late-arriving bill inside a gap splits or retracts the alert.

    Gaps are evaluated up to the start of the ``horizon`` date. Bills from then on are aggregated
    by day and deferred, so a job restarted with a later horizon still gets exact results.
    """

    reads = ("bills",)

    def __init__(
        self,
        societies: DataFrame,
        folder: str,
        horizon: date,
        silence: timedelta = timedelta(days=60),
    ) -> None:
        if silence < _MAX_SPAN:
            raise ValueError("A silence must be at least as long as the longest month")
        super().__init__(societies.sparkSession, folder)
        self.societies = societies
        self.horizon = lit(start_of_day(horizon))
        self.silence = silence
        self.spans = self.table_by_id("spans", _SPANS_SCHEMA, "societyId", "span")
        self.alerts = self.table_by_id(
            "alerts", _ALERTS_SCHEMA, "societyId", "silent_since"
        )
        self._terms = horizon, str(silence)
        self._last_terms = KeyedTable(
            self.spark, f"{folder}/terms", _ALERT_PARAMS_SCHEMA, keys=[]
        )

    def transform(self, bills: DataFrame) -> DataFrame:
        created_at = col("createdAt")
        span = when(created_at < self.horizon, col("month")).otherwise(
            utc_day(created_at)
        )
        return (
            summary_bills(bills)
            .filter(is_document_id(col("societyId")))
            .groupBy("societyId", span.alias("span"))
            .agg(
                F.min(created_at).alias("first_at"), F.max(created_at).alias("last_at")
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.spans.upsert(
                join_known_companies(batch, self.societies), version=batch_id
            )
        affected_ids = self.spans.upserted_since(batch_id - 1).select("societyId")
        self.alerts.sync(
            self._gaps(self.spans.lookup(affected_ids)), scope=affected_ids
        )

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job, first recomputing all alerts if ``horizon`` or ``silence`` changed.

        Inactive companies have no new bills to trigger that recomputation.
        """
        if self._last_terms.read().first() != self._terms:
            if self.spans.version != NO_VERSION:
                self.alerts.sync(self._gaps(self.spans.read()))
            self._last_terms.replace(
                literal_table(self.spark, [self._terms], _ALERT_PARAMS_SCHEMA)
            )
        return super().start(*streams, **trigger)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _gaps(self, spans: DataFrame) -> DataFrame:
        # Use a running max: a deferred daily span can fall inside a monthly span added later.
        company_window = Window.partitionBy("societyId").orderBy("first_at", "span")
        gaps = spans.filter(col("first_at") < self.horizon).select(
            "societyId",
            F.max("last_at").over(company_window).alias("silent_since"),
            lead("first_at").over(company_window).alias("resumed_at"),
        )
        start = col("silent_since")
        end = coalesce("resumed_at", self.horizon)
        return gaps.filter(
            (end > start) & ~is_within_interval(start, end, self.silence)
        )
