"""Streaming company counts from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, LongType

from tallyhouse.functions.money import MONEY_SUM
from tallyhouse.operators.relational import last_per_group
from tallyhouse.session import ScratchTable
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.sources.schemas import TEXT, record
from tallyhouse.sources.society_changes import CHANGE_ORDER, company_states
from tallyhouse.streaming.job import StreamJob

_GROUP_KEYS = ["status", "pack_name"]
_COMPANIES_SCHEMA = record(
    societyId=TEXT, status=IntegerType(), pack_name=TEXT, list_price=MONEY_SUM
)
_COUNTS_SCHEMA = record(
    status=IntegerType(), pack_name=TEXT, n_companies=LongType(), list_total=MONEY_SUM
)


class CompanyStatus(StreamJob):
    """Maintains the company count and total subscription list price per status and pack.

    The state holds each company's latest change, including deletes, so an out-of-order change
    cannot overwrite a newer one or restore a deleted company. Each batch subtracts the changed
    companies' previous values from the aggregates and adds their new values.
    """

    reads = ("society_changes",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.companies = self.table_by_id("companies", _COMPANIES_SCHEMA, "societyId")
        # Grouping keys may be null, so this small table has no key and is always fully overwritten.
        self.counts = KeyedTable(spark, f"{folder}/counts", _COUNTS_SCHEMA, keys=[])

    def transform(self, changes: DataFrame) -> DataFrame:
        states = company_states(changes).select(
            *_COMPANIES_SCHEMA.names, *CHANGE_ORDER, "deleted"
        )
        return last_per_group(states, ["societyId"], CHANGE_ORDER)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def compute_deltas(companies: DataFrame, sign: int) -> DataFrame:
            return companies.select(*_GROUP_KEYS, lit(sign), sign * col("list_price"))

        with ScratchTable(batch) as new_states:
            previous_states = self.companies.lookup(
                new_states.select("societyId"), batch_id - 1
            )
            counts = (
                self.counts.read(batch_id - 1)
                .union(compute_deltas(previous_states, -1))
                .union(compute_deltas(new_states.filter(~col("deleted")), 1))
                .groupBy(_GROUP_KEYS)
                .agg(
                    *(F.sum(name).alias(name) for name in ("n_companies", "list_total"))
                )
            )
            self.counts.replace(counts.filter(col("n_companies") > 0), version=batch_id)
            self.companies.upsert(new_states, delete=col("deleted"), version=batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
