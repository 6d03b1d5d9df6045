"""Load a type-preserving dump of the document store into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, lit, when

from tallyhouse.functions.calendar import format_month, utc_month
from tallyhouse.functions.company import SUBSCRIPTIONS, length_or_zero, list_price
from tallyhouse.functions.money import total
from tallyhouse.session import ScratchTable, run_concurrently, configure_session
from tallyhouse.sinks.delivery import StagedWrite
from tallyhouse.sinks.files import WrittenTable
from tallyhouse.sources.documents import read_json_lines, typed_fields
from tallyhouse.sources.schemas import TABLE_SCHEMAS

COLLECTIONS = ("bills", "societies", "billings", "trip_items")


def load_dump(spark: SparkSession, dump_dir: str, output_dir: str) -> DataFrame:
    """Convert each ``<collection>.json`` JSON Lines file to ``<collection>.parquet``.

    Ids, numbers and dates may be plain or type-wrapped in any document. Lines that are not JSON
    objects go to ``quarantine/<collection>``. All tables are committed together in the standard
    extract layout. Returns the result of ``compute_control_totals`` on the written tables.
    """
    with StagedWrite(configure_session(spark), output_dir) as writer:

        def load_collection(name: str) -> WrittenTable:
            document = col("document")
            parsed = read_json_lines(spark, f"{dump_dir}/{name}.json").select(
                when(document.isNull(), col("line")).alias("line"),
                *typed_fields(document, TABLE_SCHEMAS[name], wrapped=True),
            )
            with ScratchTable(parsed) as df:
                writer.write(df.select("line").dropna(), f"quarantine/{name}")
                valid_rows = df.filter(col("line").isNull()).drop("line")
                return writer.write(valid_rows, f"{name}.parquet")

        written = run_concurrently(
            spark, [partial(load_collection, name) for name in COLLECTIONS]
        )
    return compute_control_totals(
        {name: t.read() for name, t in zip(COLLECTIONS, written, strict=True)}
    )


def compute_control_totals(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Count documents and amounts, and sum amounts, by ``collection``, ``kind`` and creation month.

    ``kind`` is the type for bills and the status for other documents. A company's amounts are its
    subscription prices.
    """

    def aggregate_collection(name: str, documents: DataFrame) -> DataFrame:
        kind = col("type" if name == "bills" else "status").cast("string")
        created_at = col("createdAt") if "createdAt" in documents.columns else lit(None)
        n_amounts, amount = _amount_count_and_sum(name)
        return documents.groupBy(
            lit(name).alias("collection"),
            kind.alias("kind"),
            format_month(utc_month(created_at.cast("timestamp"))).alias("yearMonth"),
        ).agg(
            count("*").alias("n_documents"),
            F.sum(n_amounts).alias("n_amounts"),
            total(amount).alias("amount"),
        )

    return reduce(
        DataFrame.union, (aggregate_collection(*item) for item in collections.items())
    )


def _amount_count_and_sum(collection: str) -> tuple[Column, Column]:
    """Return column expressions for the count and sum of a document's amounts."""
    if collection == "billings":
        return lit(0), lit(0)
    if collection == "societies":
        return (
            length_or_zero(array_compact(f"{SUBSCRIPTIONS}.price.amount")),
            list_price(),
        )
    return col("price.amount").isNotNull().cast("int"), col("price.amount")
