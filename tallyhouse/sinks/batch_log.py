"""An append-only Parquet table with exactly-once writes of streaming micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse import filesystem
from tallyhouse.session import literal_table

_BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch ID. Replaying a batch overwrites its partition.

    Attributes:
        sorted_by: column to sort each file by, so range filters on it can skip data using
            Parquet statistics.
    """

    spark: SparkSession
    path: str
    schema: StructType
    sorted_by: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``."""
        sorted_df = df.select(self.schema.names).sortWithinPartitions(self.sorted_by)
        sorted_df.write.parquet(
            filesystem.prepare_output_path(
                self.spark, self.path, f"{_BATCH_COLUMN}={batch_id}"
            )
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than ``before``."""
        if not filesystem.exists(self.spark, self.path):
            return literal_table(self.spark, [], self.schema).limit(0)
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        df = self.spark.read.schema(schema).parquet(self.path)
        return (df if before is None else df.filter(col(_BATCH_COLUMN) < before)).drop(
            _BATCH_COLUMN
        )
