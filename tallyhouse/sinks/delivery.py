"""Staged writes that safely overwrite one or more output tables."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import filesystem
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.files import WrittenTable, create_table

# Staging directory markers: the commit is pending, or has been completed or rolled back.
_DUE, _SETTLED = "_due", "_settled"

# Prevents concurrent writers from mistaking an in-progress commit for an interrupted one.
_COMMIT_LOCK = threading.Lock()


class StagedWrite:
    """A context manager that commits tables under ``root`` only if the whole block succeeds.

    Overwriting in place would delete the old table before the new write is known to succeed.
    Instead, tables are written to a staging directory and renamed into place on exit. Replaced
    tables are archived under ``root/_replaced`` by replacement time.

    If a write or move fails, the old tables are kept or restored and the staging directory is
    deleted. If the process crashes mid-commit, the next staged write to ``root`` completes that
    commit first.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        with _COMMIT_LOCK:
            for marker in filesystem.glob_paths(spark, f"{root}/_staging/*/{_DUE}"):
                self._move_in(marker.removesuffix(f"/{_DUE}"))
        self._staging = filesystem.TemporaryFolder(spark, f"{root}/_staging")

    def write(
        self,
        df: DataFrame,
        name: str,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> WrittenTable:
        """Stage ``df`` as the table ``root/name``, which is readable after the context exits."""
        staged_table = create_table(
            df, self._staged(name), fmt, partition_by, compression
        )
        return replace(staged_table, path=f"{self._root}/{name}")

    def preview(self, table: WrittenTable) -> DataFrame:
        """Read a staged table before it is committed."""
        return replace(
            table, path=self._staged(table.path.removeprefix(f"{self._root}/"))
        ).read()

    def __enter__(self) -> StagedWrite:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        pending_marker = f"{self._staging.path}/{_DUE}"
        try:
            if exc_type is None:
                with _COMMIT_LOCK:
                    self._staging.outlive_application()
                    filesystem.make_directory(self._spark, pending_marker)
                    self._move_in(self._staging.path)
        finally:
            if not filesystem.exists(self._spark, pending_marker):
                self._staging.remove()

    def _staged(self, name: str) -> str:
        """Return the staging path, encoding ``name`` so another process can resume the commit."""
        return f"{self._staging.path}/{name.encode().hex()}"

    def _move_in(self, staging_dir: str) -> None:
        move = partial(filesystem.move, self._spark)
        rollback = ExitStack()
        try:
            for subdir in filesystem.list_committed_subdirs(self._spark, staging_dir):
                name = bytes.fromhex(subdir).decode()
                source, target = f"{staging_dir}/{subdir}", f"{self._root}/{name}"
                if archive_path := filesystem.archive_existing(
                    self._spark, self._root, name
                ):
                    rollback.callback(move, archive_path, target)
                move(source, target)
                rollback.callback(move, target, source)
        except Exception:
            rollback.close()
            move(f"{staging_dir}/{_DUE}", f"{staging_dir}/{_SETTLED}")
            raise
        move(f"{staging_dir}/{_DUE}", f"{staging_dir}/{_SETTLED}")


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> WrittenTable:
    """Write ``df`` to ``root/name``, fully overwriting any existing table."""
    with StagedWrite(df.sparkSession, root) as writer:
        return writer.write(df, name, fmt, partition_by)


def write_tables(tables: Mapping[str, DataFrame], root: str) -> list[WrittenTable]:
    """Overwrite multiple Parquet tables, keyed by name, in one all-or-nothing commit."""
    spark = next(iter(tables.values())).sparkSession
    with StagedWrite(spark, root) as writer:
        return run_concurrently(
            spark, [partial(writer.write, df, n) for n, df in tables.items()]
        )


def write_csv(df: DataFrame, root: str, name: str) -> WrittenTable:
    """Write ``df`` as CSV to ``root/name``, fully overwriting any existing table."""
    return write_table(df, root, name, "csv")
