"""Read and parse the JSON Lines export log of new and corrected bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StructType

from tallyhouse.functions.ids import is_document_id
from tallyhouse.sources.documents import typed_field, with_document
from tallyhouse.sources.schemas import (
    BILL_EXPORT_SCHEMA,
    BILLS_SCHEMA,
    TIMESTAMP,
    TEXT,
    record,
)
from tallyhouse.sources.text_files import read_numbered_texts

ACCEPTED = "ok"
BAD_JSON = "bad_json"
BAD_ID = "bad_id"

ACCEPTED_BILLS_SCHEMA = StructType([*BILLS_SCHEMA, *record(line_id=LongType())])
REJECTED_LINES_SCHEMA = record(
    line_id=LongType(), exportedAt=TIMESTAMP, verdict=TEXT, doc=TEXT
)

_EXPORTED_FIELDS = ["_id", "type", "societyId", "billingId", "createdAt", "price"]


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as the ``bill_export`` table, numbering lines in file name order.

    Line IDs restart at 1 on every read. The extra ``file`` column lets a merge order lines across
    multiple reads.
    """
    return read_numbered_texts(spark, path).toDF(*BILL_EXPORT_SCHEMA.names, "file")


def parse_export(export_df: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate export lines.

    Each row has a ``verdict`` and either typed bill fields or, if rejected, the raw ``doc``. The
    verdict is ``bad_json`` if the line is not a single JSON object, or ``bad_id`` if the object
    has no well-formed ID. Other fields are not validated; values of the wrong type become null.
    """
    document = col("document")
    verdict = (
        when(document.isNull(), BAD_JSON)
        .when(is_document_id(typed_field(document, BILLS_SCHEMA, "_id")), ACCEPTED)
        .otherwise(BAD_ID)
    )
    is_accepted = col("verdict") == ACCEPTED
    bill_cols = [
        when(is_accepted, typed_field(document, BILLS_SCHEMA, f)).alias(f)
        for f in _EXPORTED_FIELDS
    ]
    raw_doc = when(~is_accepted, col("doc")).alias("doc")
    return (
        with_document(export_df, "doc")
        .withColumn("verdict", verdict)
        .select(*export_df.drop("doc").columns, "verdict", *bill_cols, raw_doc)
        .distinct()
    )


def accepted_bills(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return accepted lines as ``bills`` rows plus ``line_id``; ``storedAt`` is the export time."""
    accepted_df = lines_df.filter(col("verdict") == ACCEPTED).withColumnRenamed(
        "exportedAt", "storedAt"
    )
    return accepted_df.select(*ACCEPTED_BILLS_SCHEMA.names, *extra_cols)


def rejected_lines(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return rejected lines with their ``verdict`` and raw text."""
    return lines_df.filter(col("verdict") != ACCEPTED).select(
        *REJECTED_LINES_SCHEMA.names, *extra_cols
    )
