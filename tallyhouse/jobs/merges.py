"""Merge change logs into the stored bill and company tables.

Each stored row records the log position of the change that produced it. A merge applies only
newer changes, so replaying a log or merging its batches out of order yields the same table.
Rows also record their ``origin``: ``kept`` from the initial snapshot, ``updated``, or ``inserted``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import BooleanType, LongType, StructType

from tallyhouse.operators.relational import last_per_group
from tallyhouse.operators.skew import salted_join
from tallyhouse.session import ScratchTable, run_concurrently, materialize
from tallyhouse.settings import COMPANY_SNAPSHOT_TIME
from tallyhouse.sinks.keyed_table import ID_RANGE_DIGITS, KeyedTable
from tallyhouse.sources.bill_export import (
    REJECTED_LINES_SCHEMA,
    accepted_bills,
    parse_export,
    rejected_lines,
)
from tallyhouse.sources.schemas import (
    BILLS_SCHEMA,
    TIMESTAMP,
    SOCIETIES_SCHEMA,
    SOCIETY_CHANGES_SCHEMA,
    TEXT,
    record,
)
from tallyhouse.sources.society_changes import (
    CHANGE_ORDER,
    is_delete,
    parse_changes,
    unreadable_changes,
)

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# Exported lines are applied in this order; see `LinePositionTracker`.
LINE_ORDER = ("line_id", "file_line")

_FILES_SCHEMA = record(
    file=TEXT, after_line=LongType(), first=LongType(), last=LongType()
)
_LOG_END_SCHEMA = record(line_id=LongType())


class LinePositionTracker:
    """Assigns each exported line a position that is stable across batches.

    Export log lines keep their ``line_id`` and get ``file_line`` 0. A file is ordered after all
    previously ingested data: its lines get the log's highest ``line_id``, and ``file_line``
    continues from the previous files. A redelivered file gets the same positions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = KeyedTable(spark, f"{folder}/files", _FILES_SCHEMA, ["file"])
        self._log_ends = KeyedTable(
            spark, f"{folder}/log_ends", _LOG_END_SCHEMA, ["line_id"]
        )

    def place(self, lines: DataFrame) -> DataFrame:
        """Record a batch's offsets and return its lines with the ``LINE_ORDER`` columns."""
        if "file" not in lines.columns:
            self._log_ends.upsert(lines.agg(F.max("line_id").alias("line_id")).dropna())
            return lines.withColumn("file_line", lit(0).cast("long"))
        min_line = F.min("line_id").alias("low")
        max_line = F.max("line_id").alias("high")
        file_ranges = materialize(lines.groupBy("file").agg(min_line, max_line))
        log_offset = self._log_ends.read().agg(F.max("line_id")).first()[0] or 0
        file_offset = self._files.read().agg(F.max("last")).first()[0] or 0
        new_files = file_ranges.join(self._files.read(), "file", "left_anti").select(
            "file", lit(log_offset), col("low") + file_offset, col("high") + file_offset
        )
        self._files.upsert(new_files.toDF(*_FILES_SCHEMA.names))
        file_positions = file_ranges.join(self._files.read(), "file")
        file_line = col("first") + col("line_id") - col("low")
        joined = salted_join(lines, file_positions, ["file"], row_id="line_id")
        return joined.withColumns(
            {"line_id": col("after_line"), "file_line": file_line}
        )


class StoredBills:
    """The ``bills`` table with exports merged in, persisted in ``folder``.

    An updated bill retains its ``previous`` version so that totals can be adjusted.
    """

    def __init__(self, bills: DataFrame, folder: str) -> None:
        spark = bills.sparkSession
        file_line_schema = record(file_line=LongType())
        metadata_schema = record(
            line_id=LongType(), file_line=LongType(), previous=BILLS_SCHEMA
        )
        self.table = _init_keyed_table(
            bills, BILLS_SCHEMA, metadata_schema, f"{folder}/bills"
        )
        reject_schema = StructType([*REJECTED_LINES_SCHEMA, *file_line_schema])
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine/bill_export", reject_schema, LINE_ORDER
        )
        self._positions = LinePositionTracker(spark, f"{folder}/deliveries")

    def merge(self, export: DataFrame) -> None:
        """Upsert the latest version of each exported bill and quarantine rejected lines.

        ``export`` is a batch of the export log or the output of ``read_export_files``.
        """
        with ScratchTable(parse_export(export)) as parsed:
            lines = self._positions.place(parsed)
            latest = last_per_group(
                accepted_bills(lines, "file_line"), ["_id"], LINE_ORDER
            )
            ids = parsed.select("_id").dropna()
            run_concurrently(
                export.sparkSession,
                [
                    partial(
                        _upsert_newer_rows,
                        self.table,
                        BILLS_SCHEMA,
                        ids,
                        latest,
                        LINE_ORDER,
                    ),
                    partial(self.quarantine.upsert, rejected_lines(lines, "file_line")),
                ],
            )

    def read(self) -> DataFrame:
        """Return the current bills with their ``origin``."""
        return self.table.read().select(*BILLS_SCHEMA.names, "origin")


class StoredCompanies:
    """The ``societies`` table with the change log merged in, persisted in ``folder``.

    Deleting a company leaves a tombstone with its id, so that an older, late-arriving change
    cannot reinsert it.
    """

    def __init__(
        self,
        societies: DataFrame,
        folder: str,
        snapshot_time: datetime = COMPANY_SNAPSHOT_TIME,
    ) -> None:
        metadata_schema = record(
            changedAt=TIMESTAMP, change_id=LongType(), deleted=BooleanType()
        )
        self.copied_at = snapshot_time
        self.table = _init_keyed_table(
            societies, SOCIETIES_SCHEMA, metadata_schema, f"{folder}/societies"
        )
        self.quarantine = KeyedTable(
            societies.sparkSession,
            f"{folder}/quarantine/society_changes",
            SOCIETY_CHANGES_SCHEMA,
            CHANGE_ORDER,
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply each company's latest valid change since the snapshot; quarantine invalid ones."""
        recent_changes = changes.filter(col("changedAt") >= self.copied_at)
        with ScratchTable(parse_changes(recent_changes)) as parsed:
            valid_changes = parsed.filter(
                is_delete() | col("company").isNotNull()
            ).select(
                "societyId",
                *CHANGE_ORDER,
                is_delete().alias("deleted"),
                when(~is_delete(), col("company")).alias("company"),
            )
            latest = (
                last_per_group(valid_changes, ["societyId"], CHANGE_ORDER)
                .select("*", "company.*")
                .withColumn("_id", col("societyId"))
            )
            ids = valid_changes.select(col("societyId").alias("_id"))
            run_concurrently(
                changes.sparkSession,
                [
                    partial(
                        _upsert_newer_rows,
                        self.table,
                        SOCIETIES_SCHEMA,
                        ids,
                        latest,
                        CHANGE_ORDER,
                    ),
                    partial(self.quarantine.upsert, unreadable_changes(parsed)),
                ],
            )

    def read(self) -> DataFrame:
        """Return the current companies with their ``origin``, excluding tombstones."""
        live_rows = self.table.read().filter(~col("deleted").eqNullSafe(True))
        return live_rows.select(*SOCIETIES_SCHEMA.names, "origin")


def _init_keyed_table(
    snapshot: DataFrame, fields: StructType, metadata_schema: StructType, path: str
) -> KeyedTable:
    defaults = {
        **{name: lit(None) for name in metadata_schema.names},
        "origin": lit(KEPT),
    }
    schema = StructType([*fields, *metadata_schema, *record(origin=TEXT)])
    initial_rows = snapshot.withColumns(defaults)
    return KeyedTable(
        snapshot.sparkSession, path, schema, ["_id"], initial_rows, ID_RANGE_DIGITS
    )


def _upsert_newer_rows(
    table: KeyedTable,
    fields: StructType,
    ids: DataFrame,
    incoming: DataFrame,
    sequence: Sequence[str],
) -> None:
    """Upsert ``incoming`` rows that are new or later by ``sequence``. ``ids`` holds their keys."""
    stored = table.lookup(ids).select(
        "_id",
        struct(*sequence).alias("stored_at"),
        col("origin").alias("stored_origin"),
        struct(fields.names).alias("previous"),
    )
    is_newer = col("stored_at").isNull() | (struct(*sequence) > col("stored_at"))
    origin = when(col("stored_origin").isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
    table.upsert(
        incoming.join(stored, "_id", "left")
        .filter(is_newer)
        .withColumn("origin", origin)
    )
