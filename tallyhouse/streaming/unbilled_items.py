"""Join the stream of booked items with the stream of bills to find unbilled items."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.functions.calendar import start_of_day, is_within_interval
from tallyhouse.functions.money import MONEY
from tallyhouse.functions.text import null_to_empty
from tallyhouse.operators.skew import salted_join
from tallyhouse.settings import CONFIRMED_ITEM
from tallyhouse.sources.schemas import TIMESTAMP, TEXT, record
from tallyhouse.streaming.job import StreamJob, cached

_ITEMS_SCHEMA = record(
    item_id=TEXT, company_ref=TEXT, booked_at=TIMESTAMP, amount=MONEY, billId=TEXT
)
_OPEN_ITEMS_SCHEMA = StructType([*record(bill=TEXT), *_ITEMS_SCHEMA])
_BILL_DATES_SCHEMA = record(bill=TEXT, billed_at=TIMESTAMP)


class UnbilledItems(StreamJob):
    """Tracks confirmed items whose bill was not created within ``deadline`` of the booking.

    Either side may arrive first, with unbounded delay, which rules out a watermarked outer join.
    Instead, each new item is joined to the stored bills and stays *open* unless billed on time,
    and each new bill closes the open items it settles. An open item is overdue once its
    deadline falls before the ``horizon`` date.

    Both tables are keyed by bill id, so a batch reads only the id ranges it references.
    """

    reads = ("trip_items", "bills")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        horizon: date,
        deadline: timedelta = timedelta(days=30),
    ) -> None:
        super().__init__(spark, folder)
        self.horizon = horizon
        self.deadline = deadline
        self.bill_dates = self.table_by_id("bill_dates", _BILL_DATES_SCHEMA, "bill")
        self.open_items = self.table_by_id(
            "open_items", _OPEN_ITEMS_SCHEMA, "bill", "item_id"
        )

    def transform(self, items: DataFrame, bills: DataFrame) -> DataFrame:
        has_created_at = col("createdAt").isNotNull()
        confirmed_items = items.filter(
            has_created_at & (col("status") == CONFIRMED_ITEM)
        )
        item_events = confirmed_items.select(
            null_to_empty(col("billId")),
            "_id",
            "society._id",
            "createdAt",
            "price.amount",
            "billId",
        )
        bill_events = bills.filter(has_created_at).select("_id", "createdAt")
        return item_events.toDF(*_OPEN_ITEMS_SCHEMA.names).unionByName(
            bill_events.toDF(*_BILL_DATES_SCHEMA.names), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            items = batch.filter(col("item_id").isNotNull()).select(
                _OPEN_ITEMS_SCHEMA.names
            )
            bills = batch.filter(col("item_id").isNull()).select(
                _BILL_DATES_SCHEMA.names
            )
            self.bill_dates.upsert(bills, version=batch_id)
            with (
                cached(
                    self.bill_dates.lookup(items.select("bill"))
                ) as referenced_bills,
                cached(
                    self.open_items.lookup(bills.select("bill"), batch_id - 1)
                ) as pending_items,
            ):
                new_open_items = self._match(items, referenced_bills).filter(
                    ~col("settled")
                )
                changes = new_open_items.unionByName(
                    self._match(pending_items, bills).filter("settled")
                )
                self.open_items.upsert(changes, delete=col("settled"), version=batch_id)

    def result(self) -> DataFrame:
        is_overdue = col("booked_at") < start_of_day(self.horizon) - self.deadline
        return self.open_items.read().filter(is_overdue).drop("bill")

    def _match(self, items: DataFrame, bills: DataFrame) -> DataFrame:
        is_billed_on_time = is_within_interval(
            "booked_at", "billed_at", self.deadline
        ).eqNullSafe(True)
        joined = salted_join(items, bills, ["bill"], "left", row_id="item_id")
        return joined.withColumn("settled", is_billed_on_time)
