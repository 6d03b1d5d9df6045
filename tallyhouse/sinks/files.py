"""Write new tables and collect their row counts during the write."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import AtomicType, StructType

from tallyhouse.functions.text import stringify
from tallyhouse.sources.csv_files import CSV_DIALECT, scan_csv

# Multiline CSV files are not splittable on read, so limit their size.
_CSV_ROWS_PER_FILE = 1_000_000

# Hexadecimal IDs make up much of every table and compress poorly with Spark's default codec.
PARQUET_CODEC = "zstd"


@dataclass(frozen=True)
class WrittenTable:
    """Metadata for a completed table write."""

    spark: SparkSession
    path: str
    fmt: str
    schema: StructType
    n_rows: int

    def read(self) -> DataFrame:
        """Read the table's current contents from storage."""
        if self.fmt == "csv":
            return scan_csv(
                self.spark, self.path, self.schema, lineSep=CSV_DIALECT["lineSep"]
            )
        return self.spark.read.schema(self.schema).format(self.fmt).load(self.path)


def create_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> WrittenTable:
    """Write ``df`` to ``path``, which must not already exist.

    CSV output has a header, empty cells for nulls and empty strings, and JSON for nested values.
    For a sorted table, reading the files in name order preserves the sort order. Unless
    ``compression`` is set, Parquet uses ``PARQUET_CODEC`` and text formats are uncompressed.
    """
    options = {"compression": PARQUET_CODEC} if fmt == "parquet" else {}
    if fmt == "csv":
        options = {**CSV_DIALECT, "maxRecordsPerFile": _CSV_ROWS_PER_FILE}
        nested_fields = [
            field for field in df.schema if not isinstance(field.dataType, AtomicType)
        ]
        df = df.withColumns(
            {f.name: stringify(col(f.name), f.dataType) for f in nested_fields}
        )
    if compression:
        options["compression"] = compression
    observation = Observation()
    observed_df = df.observe(observation, count(lit(1)).alias("rows"))
    observed_df.write.format(fmt).options(**options).save(
        path, partitionBy=list(partition_by) or None
    )
    return WrittenTable(df.sparkSession, path, fmt, df.schema, observation.get["rows"])
