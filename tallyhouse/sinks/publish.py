"""Format and publish named tables for end users."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType, NumericType, StructField

from tallyhouse.functions.money import to_number
from tallyhouse.functions.text import display_text
from tallyhouse.operators.relational import drop_columns_matching
from tallyhouse.session import run_concurrently, literal_table
from tallyhouse.sinks.delivery import StagedWrite
from tallyhouse.sinks.files import WrittenTable
from tallyhouse.sources.schemas import TEXT, record

# Suffixes added to disambiguate duplicate column names in a join.
JOIN_SUFFIX_PATTERN = r"_[xy]$"

_COUNTS_SCHEMA = record(
    destination=TEXT,
    name=TEXT,
    n_rows=LongType(),
    n_columns=IntegerType(),
    n_cells=LongType(),
)


@dataclass(frozen=True)
class Publication:
    """A published table with its name and destination."""

    destination: str
    name: str
    table: WrittenTable

    @property
    def n_cells(self) -> int:
        """The total number of cells, including the header row."""
        return (self.table.n_rows + 1) * len(self.table.schema)


def clean_for_spreadsheet(
    df: DataFrame, numeric_cols: Collection[str] = ()
) -> DataFrame:
    """Format a DataFrame for spreadsheet export.

    Columns in ``numeric_cols`` are converted to numbers or null, and all others to non-null
    strings. Columns with a join suffix are dropped.
    """

    def format_column(field: StructField) -> Column:
        value = col(field.name)
        if field.name not in numeric_cols:
            return display_text(value, field.dataType)
        return value if isinstance(field.dataType, NumericType) else to_number(value)

    pruned_df = drop_columns_matching(df, JOIN_SUFFIX_PATTERN)
    return pruned_df.select(
        *(format_column(field).alias(field.name) for field in pruned_df.schema)
    )


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    destination: str,
    fmt: str = "parquet",
) -> list[Publication]:
    """Write each table unmodified to ``root/published/destination/name``.

    Existing tables are fully overwritten, but only if all writes succeed.
    """
    if len({name.casefold() for name in tables}) < len(tables):
        raise ValueError("Names that differ only by case need separate destinations")
    with StagedWrite(spark, root) as writer:
        subdir = f"published/{destination}"
        actions = [
            partial(writer.write, df, f"{subdir}/{n}", fmt) for n, df in tables.items()
        ]
        written_tables = run_concurrently(spark, actions)
    return [
        Publication(destination, *pair)
        for pair in zip(tables, written_tables, strict=True)
    ]


def publish_counts(
    spark: SparkSession, publications: Sequence[Publication]
) -> DataFrame:
    """Return the row, column and cell counts for each published table."""
    rows = [
        (p.destination, p.name, p.table.n_rows, len(p.table.schema), p.n_cells)
        for p in publications
    ]
    return literal_table(spark, rows, _COUNTS_SCHEMA)
