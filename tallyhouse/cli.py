"""Command-line interface: ``python -m tallyhouse {run,query,stream,list}``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from tallyhouse.catalog import discover_queries
from tallyhouse.functions.calendar import start_of_day
from tallyhouse.jobs.reporting_run import SUCCESS, run_reporting
from tallyhouse.jobs.reports import ReportOptions
from tallyhouse.session import build_session
from tallyhouse.settings import (
    CUTOFF,
    EXCLUDED_NAMES,
    REPORTED_PERIODS,
    CrmFields,
    Period,
)
from tallyhouse.sinks.delivery import write_table
from tallyhouse.sources.tables import Tables
from tallyhouse.streaming.company_status import CompanyStatus
from tallyhouse.streaming.export_ingest import ExportIngest
from tallyhouse.streaming.job import read_file_stream
from tallyhouse.streaming.silence import SilenceAlerts
from tallyhouse.streaming.spend import MonthlyConsumption, WeeklyRefunds
from tallyhouse.streaming.unbilled_items import UnbilledItems

# Streaming job factories. Each takes the input tables, the job directory and the run date.
_STREAM_JOBS = {
    "monthly_consumption": lambda tables, job_dir, _: MonthlyConsumption(
        tables.societies, job_dir
    ),
    "weekly_refunds": lambda tables, job_dir, _: WeeklyRefunds(
        tables.societies, job_dir
    ),
    "silence_alerts": lambda tables, job_dir, run_date: SilenceAlerts(
        tables.societies, job_dir, run_date
    ),
    "export_ingest": lambda tables, job_dir, _: ExportIngest(tables.spark, job_dir),
    "unbilled_items": lambda tables, job_dir, run_date: UnbilledItems(
        tables.spark, job_dir, run_date
    ),
    "company_status": lambda tables, job_dir, _: CompanyStatus(tables.spark, job_dir),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return args.command(args)


def _handle_run(args: argparse.Namespace) -> int:
    tables = Tables(
        build_session(), args.input, args.input_format, crm_fields=args.crm_fields
    )
    options = ReportOptions(
        run_date=args.run_date,
        since=start_of_day(args.since),
        periods=[Period.fiscal_year(year) for year in args.fiscal_years],
        excluded_names=args.exclude,
        strict_ids=args.strict_ids,
        publish_format=args.format,
    )
    result = run_reporting(tables, args.output, options, args.resume)
    for step in result.steps:
        rows_label = "" if step.n_rows is None else f"{step.n_rows:>12,} rows"
        print(f"{step.step_no} {step.step:<20} {step.status:<8}{rows_label}".rstrip())
    print(f"Attempt {result.attempt}: {result.status}")
    return 0 if result.status == SUCCESS else 1


def _handle_query(args: argparse.Namespace) -> int:
    spark = build_session()
    query = discover_queries()[args.name]
    query_params = inspect.signature(query).parameters
    kwargs = {"output_dir": args.output} if "output_dir" in query_params else {}
    if "run_date" in query_params or "options" in query_params:
        kwargs["run_date"] = args.run_date
    return _output_result(query(spark, args.input, **kwargs), args)


def _handle_stream(args: argparse.Namespace) -> int:
    tables = Tables(build_session(), args.input)
    job = _STREAM_JOBS[args.name](
        tables, f"{args.output}/streams/{args.name}", args.run_date
    )
    streams = [
        read_file_stream(tables.spark, t, tables.path(t), args.files_per_batch)
        for t in job.reads
    ]
    return _output_result(job.catch_up(*streams), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    written = write_table(result, args.output, f"results/{args.name}", args.format)
    print(f"{written.n_rows:,} rows in {written.path}")
    return 0


def _handle_list(_: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _parse_crm_fields(text: str) -> CrmFields:
    return CrmFields(**json.loads(text))


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="the folder of input tables"
    )
    common_parser.add_argument("--output", required=True, help="the folder to write to")
    common_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    common_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="the day to report as of (default: today, UTC)",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="produce and publish all reports"
    )
    run_parser.set_defaults(command=_handle_run)
    run_parser.add_argument(
        "--input-format", default="parquet", choices=["parquet", "orc", "json"]
    )
    run_parser.add_argument(
        "--since", type=date.fromisoformat, default=CUTOFF.date(), help="the cut-off"
    )
    run_parser.add_argument(
        "--fiscal-years",
        type=int,
        nargs="+",
        default=[period.first_day.year for period in REPORTED_PERIODS],
        metavar="YEAR",
        help="the opening years of the fiscal years that get a column",
    )
    run_parser.add_argument(
        "--exclude", default=EXCLUDED_NAMES, help="names to keep off the rates report"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="keep what a failed attempt finished"
    )
    run_parser.add_argument(
        "--strict-ids", action="store_true", help="fail on a malformed company id"
    )
    run_parser.add_argument(
        "--crm-fields",
        type=_parse_crm_fields,
        default="{}",
        metavar="JSON",
        help='the keys of the CRM\'s custom fields, like {"company": "a1b2"}',
    )

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="write the result of one query"
    )
    query_parser.set_defaults(command=_handle_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser], help="take in newly arrived files"
    )
    stream_parser.set_defaults(command=_handle_stream)
    stream_parser.add_argument("name", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take in at once"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_handle_list
    )
    return parser
