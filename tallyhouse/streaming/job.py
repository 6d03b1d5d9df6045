"""Base class and file sources for streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse import filesystem
from tallyhouse.session import configure_session, new_scratch_path
from tallyhouse.sinks.keyed_table import ID_RANGE_DIGITS, KeyedTable
from tallyhouse.sources.schemas import TABLE_SCHEMAS
from tallyhouse.sources.tables import Tables

# Applied unless set on the session. Spark's default store is on-heap, which one row per company
# and month would outgrow. With changelog checkpointing, each batch uploads only its changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in ``folder``.

    A new job on the same folder resumes from the checkpoint. Spark may then replay the last
    batch, so ``store`` must be idempotent per batch id.
    """

    # Input table names, in the order their streams are passed to the job.
    reads: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = folder

    def table_by_id(self, name: str, schema: StructType, *keys: str) -> KeyedTable:
        """Return a job table range-partitioned on its first key, which is a document id."""
        path = f"{self.folder}/{name}"
        return KeyedTable(self.spark, path, schema, keys, range_digits=ID_RANGE_DIGITS)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's new and updated rows to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last stored batch."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job; ``trigger`` takes the options of ``DataStreamWriter.trigger``."""
        for key, default in _STATE_STORE_DEFAULTS.items():
            self.spark.conf.set(key, self.spark.conf.get(key, default))
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()


def read_file_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet directory or single file at ``path`` using the schema of ``table``."""
    if filesystem.is_file(spark, path):
        # Spark streams only directories and globs, so build a glob that matches just this file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_backfill_stream(tables: Tables, table: str, n_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches.

    Parquet tables with enough files are streamed in place; others are first split into temp files.
    """
    df, path = tables.read(table), tables.path(table)
    n_files = len(df.inputFiles())
    if tables.fmt != "parquet" or n_files < n_batches:
        path = new_scratch_path(tables.spark, table)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )
        n_files = len(tables.spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_file_stream(tables.spark, table, path, math.ceil(n_files / n_batches))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for the duration of a ``with`` block; lost partitions are recomputed.

    Spark then knows its size, and can broadcast a small batch instead of shuffling a large table.
    """
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()
