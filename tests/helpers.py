"""Test helpers for building input DataFrames and inspecting results."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import HOT_GROUP_ROWS
from tallyhouse.session import configure_session
from tallyhouse.sources.schemas import TABLE_SCHEMAS

ALL_KEYS_HOT_SETTINGS = {HOT_GROUP_ROWS: "2"}


def new_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session that shares the SparkContext but has its own configuration."""
    session = configure_session(spark.newSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def make_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def arrow_table(table_name: str, records: Sequence[dict]) -> pa.Table:
    """Create an Arrow table with the named input table's schema. Omitted fields are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def table(spark: SparkSession, table_name: str, records: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps as timezone-aware datetimes."""
    result = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns), strict=True))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(rows(df, *columns), key=lambda row: [(v is not None, v) for v in row])


def get_scanned_ranges(df: DataFrame) -> set[str]:
    """Return the ``id_range`` partition values of the DataFrame's input files."""
    return set(re.findall(r"id_range=(\w+)", " ".join(df.inputFiles())))


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute the query and sum its shuffle row counts, reported to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    assert counts
    return sum(map(float, counts))


@contextmanager
def unreadable(folder: Path, pattern: str) -> Iterator[None]:
    """Temporarily corrupt the matching files so that reading them inside the block fails."""
    original_contents = {file: file.read_bytes() for file in folder.rglob(pattern)}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"deliberately corrupted")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
