"""Run the pipeline for all recurring reports, from raw sources to published tables."""

from __future__ import annotations

import logging
import traceback
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, IntegerType, LongType, StructType

from tallyhouse import filesystem
from tallyhouse.jobs.reports import ReportOptions, Reports
from tallyhouse.session import literal_table
from tallyhouse.sinks.delivery import write_table
from tallyhouse.sinks.publish import Publication
from tallyhouse.sources.schemas import TIMESTAMP, TEXT, record
from tallyhouse.sources.tables import Tables

logger = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

_ATTEMPT_SCHEMA = record(attempt=IntegerType())
_STEP_LOG_SCHEMA = record(
    step_no=IntegerType(), step=TEXT, status=TEXT, n_rows=LongType()
)
_STATUS_LOG_SCHEMA = record(
    run_date=DateType(), options=TEXT, ended_at=TIMESTAMP, status=TEXT, message=TEXT
)


def _count_published_rows(publications: Sequence[Publication]) -> int:
    return sum(publication.table.n_rows for publication in publications)


# Pipeline steps in execution order. Each writes its output and returns the row count.
STEPS: dict[str, Callable[[Reports], int]] = {
    "fiscal_consumption": lambda reports: reports.fiscal_consumption.n_rows,
    "inactivity_alerts": lambda reports: reports.inactivity_alerts.n_rows,
    "company_base": lambda reports: reports.company_base.n_rows,
    "negotiated_rates": lambda reports: reports.negotiated_rates.n_rows,
    "billing_entities": lambda reports: reports.billing_entities.n_rows,
    "entity_tabs": lambda reports: _count_published_rows(reports.entity_tabs),
    "crm_portfolio": lambda reports: reports.crm_portfolio.n_rows,
    "account_overview": lambda reports: reports.account_overview.n_rows,
    "report_pack": lambda reports: _count_published_rows(reports.report_tabs),
}


@dataclass(frozen=True)
class StepOutcome:
    """The result of a pipeline step. ``n_rows`` is set only if the step succeeded."""

    step_no: int
    step: str
    status: str
    n_rows: int | None = None


@dataclass(frozen=True)
class RunOutcome:
    """The result of a run attempt. ``message`` is ``OK`` or the error traceback."""

    attempt: int
    status: str
    message: str
    steps: Sequence[StepOutcome]


def run_reporting(
    tables: Tables,
    output_dir: str,
    options: ReportOptions | None = None,
    resume: bool = False,
    refresh: Callable[[], Tables] | None = None,
) -> RunOutcome:
    """Run the steps in order, stop at the first failure, and log the attempt.

    A failed step leaves any existing output intact, so rerunning into the same directory needs
    no cleanup. By default every step is rerun. With ``resume``, if the last attempt failed with
    the same options, the outputs of its completed steps are reused. This avoids rescanning the
    bills and is safe as long as the sources of those steps have not changed.

    ``refresh`` updates the sources and returns them. It runs as part of the first step.
    """
    spark = tables.spark
    options = options or ReportOptions()
    attempt = (
        len(filesystem.list_committed_subdirs(spark, f"{output_dir}/log/status")) + 1
    )
    steps = (
        _get_resumable_steps(spark, output_dir, attempt - 1, options) if resume else []
    )
    reports = Reports(
        tables, output_dir, options, keep=[outcome.step for outcome in steps]
    )

    status, message = SUCCESS, "OK"
    for step_no, (name, run_step) in list(enumerate(STEPS.items(), start=1))[
        len(steps) :
    ]:
        if status == FAILED:
            steps.append(StepOutcome(step_no, name, SKIPPED))
            continue
        try:
            if refresh:
                reports.tables, refresh = refresh(), None
            steps.append(StepOutcome(step_no, name, SUCCESS, run_step(reports)))
            logger.info("Step %d, %s: %d rows", step_no, name, steps[-1].n_rows)
        except Exception as error:
            logger.error("Step %d, %s, failed: %s", step_no, name, error)
            status, message = FAILED, traceback.format_exc()
            steps.append(StepOutcome(step_no, name, FAILED))

    status_row = (
        options.run_date,
        repr(options),
        datetime.now(timezone.utc),
        status,
        message,
    )
    for log_name, df in (
        (
            "steps",
            literal_table(spark, [astuple(step) for step in steps], _STEP_LOG_SCHEMA),
        ),
        ("status", literal_table(spark, [status_row], _STATUS_LOG_SCHEMA)),
    ):
        write_table(df, output_dir, f"log/{log_name}/attempt={attempt}")
    return RunOutcome(attempt, status, message, steps)


def _get_resumable_steps(
    spark: SparkSession, output_dir: str, attempt: int, options: ReportOptions
) -> list[StepOutcome]:
    if attempt == 0:
        return []
    attempt_filter = col("attempt") == attempt
    status_row = read_status_log(spark, output_dir).filter(attempt_filter).first()
    if status_row.status != FAILED or status_row.options != repr(options):
        return []
    completed = read_step_log(spark, output_dir).filter(
        attempt_filter & (col("status") == SUCCESS)
    )
    return [
        StepOutcome(*row) for row in sorted(completed.drop("attempt").take(len(STEPS)))
    ]


def read_step_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the step outcomes of every attempt logged in ``output_dir``."""
    return _read_log(spark, f"{output_dir}/log/steps", _STEP_LOG_SCHEMA)


def read_status_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the final status of every attempt logged in ``output_dir``."""
    return _read_log(spark, f"{output_dir}/log/status", _STATUS_LOG_SCHEMA)


def _read_log(spark: SparkSession, path: str, log_schema: StructType) -> DataFrame:
    schema = StructType([*_ATTEMPT_SCHEMA, *log_schema])
    return spark.read.schema(schema).parquet(path).select(schema.names)
