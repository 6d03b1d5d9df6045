"""Merge-on-read upserts and deletes on plain Parquet.

Each change set is a single Spark write of the changed rows to a new versioned directory, so
existing rows are not rewritten. It becomes visible only once Spark commits the write, so a job
that fails midway leaves the table unchanged. Reads merge recent change sets with the base rows,
which are partitioned by ID range. Periodic compaction rewrites only the ranges affected by those
change sets.

Files are never deleted, and each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    struct,
    substring,
    when,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from tallyhouse import filesystem
from tallyhouse.functions.money import null_to_zero
from tallyhouse.operators.membership import with_keys, without_keys
from tallyhouse.session import literal_table, materialize
from tallyhouse.sinks.files import PARQUET_CODEC

NO_VERSION = -1

# ``range_digits`` for tables that scale with the number of bills or companies: up to 4,096 ranges.
ID_RANGE_DIGITS = 3

# A version directory holds a full snapshot, compacted ranges, or a change set.
_SNAPSHOT = "snapshot"
_RANGES = "ranges"
_CHANGES = "changes"
_DELETED, _RANGE = "_deleted", "id_range"
# Range for keys without a valid ID prefix.
_FALLBACK_RANGE = "other"


def _format_version_name(kind: str, version: int) -> str:
    return f"{version:08d}-{kind}"


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~col(_DELETED)).drop(_DELETED)


@dataclass(frozen=True)
class KeyedTable:
    """A persistent table with ``keys`` as its unique, non-null primary key.

    Attributes:
        origin: initial rows of the table before its first write. They are read in place until
            their range is written, so a large input can be updated without copying it.
        range_digits: number of leading hex digits of the first key (a document ID) that identify
            a range. IDs start with their creation time, so 3 digits span twelve days. Use 0 for
            a single range.
        settle_after: number of change sets that triggers compaction of the affected ranges.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    origin: DataFrame | None = None
    range_digits: int = 0
    settle_after: int = 10

    @property
    def version(self) -> int:
        """The latest committed version, starting at 0, or ``NO_VERSION`` if there is none."""
        return max((v for _, v in self._writes()), default=NO_VERSION)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest), isolated from later writes."""
        return _drop_tombstones(self._overlay(version))

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return rows matching the leading key columns in ``keys_df``, scanning only their ranges.

        ``keys_df`` is evaluated three times, so it should be cheap to compute.
        """
        rows = _drop_tombstones(self._overlay(version, self._ranges_of(keys_df)))
        if self.range_digits:
            return with_keys(rows, keys_df)
        return rows.join(keys_df, keys_df.columns, "left_semi")

    def changes_since(self, version: int) -> DataFrame:
        """Return all rows upserted after ``version``, including those since superseded."""
        change_dfs = [
            self._load(_format_version_name(_CHANGES, v))
            for v in self._changes_after(version)
        ]
        return _drop_tombstones(reduce(DataFrame.unionByName, change_dfs, self._load()))

    def upserted_since(self, version: int) -> DataFrame:
        """Return the current rows upserted after ``version``, without a full table scan."""
        return _drop_tombstones(self._latest(self._changes_after(version)))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(self._marked(rows), _SNAPSHOT, self._number(version))

    def snapshot(self) -> None:
        """Write a full snapshot of the current rows, making earlier versions obsolete."""
        rows = self._marked(self.read())
        self._write(
            rows, _SNAPSHOT, self._number(None), gather=self._is_scattered(rows)
        )

    def upsert(
        self, rows: DataFrame, delete: Column | None = None, version: int | None = None
    ) -> None:
        """Upsert ``rows`` by key, deleting those that match the ``delete`` condition instead.

        Streaming jobs pass the batch ID as ``version`` so that a replayed batch overwrites its
        previous attempt.
        """
        version = self._number(version)
        filesystem.archive_existing(
            self.spark, self.path, _format_version_name(_RANGES, version)
        )
        self._write(self._marked(rows, delete), _CHANGES, version)
        change_versions = self._parts(version)[1]
        if len(change_versions) >= self.settle_after:
            # Keep tombstones so that a range with no remaining rows still gets a directory.
            compacted_df = self._overlay(
                version, self._ranges_of(self._latest(change_versions))
            )
            self._write(compacted_df, _RANGES, version)

    def add(
        self,
        increments_df: DataFrame,
        delete: Column | None = None,
        version: int | None = None,
    ) -> None:
        """Add ``increments_df`` (one row per key) to a table whose non-key columns are all sums."""
        version = self._number(version)
        sum_cols = [name for name in self.schema.names if name not in self.keys]
        if self.range_digits:
            increments_df = materialize(increments_df)
            stored_df = self.lookup(increments_df.select(*self.keys), version - 1)
        else:
            stored_df = self.read(version - 1)
        previous_df = stored_df.select(*self.keys, struct(sum_cols).alias("_stored"))
        updated_df = increments_df.join(
            previous_df, list(self.keys), "left"
        ).withColumns(
            {name: col(name) + null_to_zero(col("_stored")[name]) for name in sum_cols}
        )
        self.upsert(updated_df, delete, version)

    def sync(self, rows: DataFrame, scope: DataFrame | None = None) -> None:
        """Update the table to match ``rows`` exactly, writing only the differences.

        If ``scope`` (a DataFrame of leading key columns) is given, stored rows outside it are
        left unchanged.
        """
        stored_df = self.read() if scope is None else self.lookup(scope)
        row_struct = struct(self._columns())
        joined_df = rows.withColumn("_wanted", row_struct).join(
            stored_df.select(*self.keys, row_struct.alias("_stored")),
            list(self.keys),
            "full",
        )
        source_row = col("_wanted")
        self.upsert(
            joined_df.filter(~source_row.eqNullSafe(col("_stored"))),
            delete=source_row.isNull(),
        )

    def _number(self, requested: int | None) -> int:
        current = self.version
        if requested is not None and requested < current:
            raise ValueError(
                f"{self.path} is at version {current}, already past {requested}"
            )
        return current + 1 if requested is None else requested

    def _columns(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.schema]

    def _marked(self, rows: DataFrame, delete: Column | None = None) -> DataFrame:
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        return rows.select(*self._columns(), is_deleted.alias(_DELETED))

    def _range(self) -> Column:
        prefix = substring(self.keys[0], 1, self.range_digits)
        return when(prefix.rlike(f"[0-9a-f]{{{self.range_digits}}}"), prefix).otherwise(
            _FALLBACK_RANGE
        )

    def _ranges_of(self, rows: DataFrame) -> set[str] | None:
        """Return the ranges containing the keys in ``rows``; None means all ranges."""
        if not self.range_digits:
            return None
        return {row[0] for row in rows.select(self._range()).distinct().collect()}

    def _within(self, rows: DataFrame, ranges: set[str] | None) -> DataFrame:
        if ranges is None:
            return rows
        if ranges and _FALLBACK_RANGE not in ranges:
            # Unlike the exact filter below, this one allows data skipping via Parquet statistics.
            rows = rows.filter(
                col(self.keys[0]).between(min(ranges), f"{max(ranges)}\U0010ffff")
            )
        return rows.filter(self._range().isin(list(ranges)))

    def _load(self, *subdirs: str) -> DataFrame:
        schema = StructType([*self.schema, StructField(_DELETED, BooleanType())])
        if not subdirs:
            return literal_table(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{d}" for d in subdirs)
        )

    def _is_scattered(self, rows: DataFrame) -> bool:
        """Return whether writing ``rows`` without repartitioning would create many small files."""
        if not self.range_digits:
            return False
        files_df = rows.select(
            spark_partition_id().alias("task"), self._range().alias(_RANGE)
        )
        # Rows sorted by key produce at most one file per task plus one per range.
        max_sorted_files = count_distinct("task") + count_distinct(_RANGE)
        return files_df.distinct().agg(count("*") > 2 * max_sorted_files).first()[0]

    def _write(
        self, rows: DataFrame, kind: str, version: int, gather: bool = True
    ) -> None:
        writer = rows.write
        if self.range_digits and kind != _CHANGES:
            output_df = rows.withColumn(_RANGE, self._range())
            if gather:
                output_df = output_df.hint("rebalance", col(_RANGE))
            writer = output_df.sortWithinPartitions(
                _RANGE, *self.keys
            ).write.partitionBy(_RANGE)
        output_path = filesystem.prepare_output_path(
            self.spark, self.path, _format_version_name(kind, version)
        )
        writer.parquet(output_path, compression=PARQUET_CODEC)

    def _writes(self) -> list[tuple[str, int]]:
        subdirs = filesystem.list_committed_subdirs(self.spark, self.path)
        matches = (
            re.fullmatch(rf"(\d+)-({_SNAPSHOT}|{_RANGES}|{_CHANGES})", d)
            for d in subdirs
        )
        return [(match[2], int(match[1])) for match in matches if match]

    def _changes_after(self, version: int) -> list[int]:
        return [v for kind, v in self._writes() if kind == _CHANGES and v > version]

    def _parts(self, version: int | None) -> tuple[list[tuple[str, int]], list[int]]:
        """Return the base commits (oldest first) and later change versions as of ``version``."""
        commits = [
            (kind, v) for kind, v in self._writes() if version is None or v <= version
        ]
        snapshot_version = max(
            (v for kind, v in commits if kind == _SNAPSHOT), default=NO_VERSION
        )
        base_commits = [
            (kind, v)
            for kind, v in commits
            if kind != _CHANGES and v >= snapshot_version
        ]
        base_version = base_commits[-1][1] if base_commits else NO_VERSION
        return base_commits, [
            v for kind, v in commits if kind == _CHANGES and v > base_version
        ]

    def _overlay(
        self, version: int | None, ranges: set[str] | None = None
    ) -> DataFrame:
        """Merge base rows and changes in ``ranges`` at ``version``, keeping recent tombstones."""
        base_commits, change_versions = self._parts(version)
        base_df = self._settled(base_commits, ranges).filter(~col(_DELETED))
        if not change_versions:
            return base_df
        latest_df = self._within(self._latest(change_versions), ranges)
        changed_keys_df = self._load(
            *(_format_version_name(_CHANGES, v) for v in change_versions)
        ).select(*self.keys)
        if self.range_digits:
            unchanged_df = without_keys(base_df, self._within(changed_keys_df, ranges))
        else:
            unchanged_df = base_df.join(changed_keys_df, list(self.keys), "left_anti")
        return latest_df.unionByName(unchanged_df)

    def _settled(
        self, commits: Sequence[tuple[str, int]], ranges: set[str] | None
    ) -> DataFrame:
        """Read each range from the latest base commit containing it, falling back to ``origin``."""
        subdirs = [_format_version_name(*commit) for commit in commits]
        if subdirs and not self.range_digits:
            return self._load(subdirs[-1])
        dir_by_range = {
            path.rpartition("=")[2]: subdir
            for subdir in subdirs
            for path in filesystem.glob_paths(
                self.spark, f"{self.path}/{subdir}/{_RANGE}=*"
            )
        }
        selected_ranges = (
            dir_by_range.keys() if ranges is None else dir_by_range.keys() & ranges
        )
        base_df = self._load(
            *(f"{dir_by_range[r]}/{_RANGE}={r}" for r in sorted(selected_ranges))
        )
        if self.origin is None or any(kind == _SNAPSHOT for kind, _ in commits):
            return base_df
        origin_df = self._within(self._marked(self.origin), ranges)
        return base_df.unionByName(
            origin_df.filter(~self._range().isin(list(dir_by_range)))
            if dir_by_range
            else origin_df
        )

    def _latest(self, change_versions: Sequence[int]) -> DataFrame:
        """Return the latest change for each key. Keys are unique within each change set."""
        if len(change_versions) <= 1:
            return self._load(
                *(
                    _format_version_name(_CHANGES, version)
                    for version in change_versions
                )
            )
        change_dfs = [
            self._load(_format_version_name(_CHANGES, version))
            for version in change_versions
        ]
        dfs_with_age = (
            df.withColumn("_age", lit(age))
            for age, df in enumerate(reversed(change_dfs))
        )
        row_number = F.row_number().over(Window.partitionBy(*self.keys).orderBy("_age"))
        ranked_df = reduce(DataFrame.unionByName, dfs_with_age).withColumn(
            "_place", row_number
        )
        return ranked_df.filter(col("_place") == 1).drop("_age", "_place")
