"""SparkSession setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tallyhouse import filesystem

T = TypeVar("T")

_REQUIRED_SETTINGS = {
    # JSON objects with duplicate keys are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The legacy INT96 encoding has no statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_APPLICATION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Before Java 18, the locale sets the default charset, which must be UTF-8 to read JSON.
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Monthly totals are small but expand into grids, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession for a standalone application; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**_APPLICATION_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required SQL settings to an existing session."""
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors until the application ends.

    The path is under ``spark.checkpoint.dir``, which may only be unset in local mode.
    """
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _scratch_root(spark: SparkSession) -> str:
    shared = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared = f"file://{tempfile.gettempdir()}"
    return _application_folder(spark, shared)


@functools.lru_cache(maxsize=16)
def _application_folder(spark: SparkSession, shared: str) -> str:
    return filesystem.TemporaryFolder(spark, shared).path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The result survives executor loss, has a truncated lineage, and gives the optimizer accurate
    size statistics.
    """
    return ScratchTable(df).rows


class ScratchTable:
    """A materialized DataFrame whose storage can be released before the application ends.

    As a context manager, it returns ``rows`` on entry and deletes the files on exit.
    """

    def __init__(self, df: DataFrame) -> None:
        spark = df.sparkSession
        self._folder = filesystem.TemporaryFolder(spark, _scratch_root(spark))
        path = f"{self._folder.path}/rows"
        df.write.parquet(path)
        self.rows = spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Delete the underlying files. Subsequent actions must not depend on ``rows``."""
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.drop()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action within the context completes.

    By default, Spark keeps them until garbage collection, so a multi-pass job needs disk space
    for all of its shuffles at once.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Build a small single-partition DataFrame from literals, without using Python workers."""
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(array(*structs).cast(ArrayType(schema)))
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
