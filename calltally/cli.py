"""Run the call-centre sales jobs with ``python -m calltally`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import functools
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from calltally.catalog import discover_queries
from calltally.incremental import EmployeeTable, ProductTotals, SalesTable
from calltally.ingest.feeds import FEEDS
from calltally.ingest.lines import read_lines
from calltally.ingest.loading import load_feed
from calltally.ingest.reporting import write_report_from_lines
from calltally.plans import ReportRunError, run_reports
from calltally.reports.standard import REPORTS_BY_FOLDER
from calltally.session import MULTILINE_CSV, TEXT_IDS, build_session
from calltally.sources import CsvFormat, read_input
from calltally.sources.csv_files import require_path
from calltally.sources.schemas import EMPLOYEE_CALLS
from calltally.streaming import (
    DailyCountryTotals,
    DepartmentSuccessRate,
    LiveTopProducts,
    SalesLanding,
    SellingSessions,
)

log = logging.getLogger(__name__)

_FEEDS = {feed.name: feed for feed in FEEDS}
_STORED_TABLES = {
    "sales": SalesTable,
    "employees": EmployeeTable,
    "product-totals": ProductTotals,
}
_SALES_STREAMS = {
    "landing": SalesLanding,
    "daily-totals": DailyCountryTotals,
    "sessions": SellingSessions,
}
_DEPARTMENT_STREAMS = {
    "top-products": LiveTopProducts,
    "success-rate": DepartmentSuccessRate,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if an input is invalid or a report fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("calltally").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (ValueError, ReportRunError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_reports_command(spark: SparkSession, options: argparse.Namespace) -> None:
    run_reports(
        spark,
        options.employee_calls,
        options.employee_sales,
        options.call_sales,
        options.output_dir,
        resume=options.resume,
        text_ids=options.text_ids,
        csv_format=CsvFormat(multiline=options.multiline),
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    report = REPORTS_BY_FOLDER[options.folder]
    if missing_inputs := [name for name in report.needs if not getattr(options, name)]:
        raise ValueError(f"Report {report.folder} needs the input(s) {missing_inputs}.")
    feeds = [read_lines(spark, getattr(options, name), name) for name in report.needs]
    write_report_from_lines(
        functools.reduce(DataFrame.union, feeds), report, options.output_dir
    )


def _run_tidy_command(spark: SparkSession, options: argparse.Namespace) -> None:
    require_path(spark, options.table_dir)
    for folder in _STORED_TABLES[options.kind](spark, options.table_dir).tidy(
        options.keep_versions
    ):
        print(folder)


def _run_load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = read_lines(spark, options.files, options.feed)
    result = load_feed(
        lines, _FEEDS[options.feed], f"{options.output_dir}/{options.feed}"
    )
    log.info(
        "Loaded %d rows and set %d lines aside",
        result.accepted.count(),
        result.quarantine.count(),
    )


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    output_path = f"{options.output_dir}/{options.name}"
    for key, enabled in {
        TEXT_IDS: options.text_ids,
        MULTILINE_CSV: options.multiline,
    }.items():
        if enabled:
            spark.conf.set(key, "true")
    if "output_dir" in inspect.signature(query).parameters:
        query(spark, options.data_dir, output_dir=output_path)
    else:
        query(spark, options.data_dir).write.parquet(output_path, mode="overwrite")
    log.info("The result of %s is in %s", options.name, output_path)


def _run_stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.job in _SALES_STREAMS:
        job = _SALES_STREAMS[options.job](spark, options.output_dir)
    elif options.employee_calls:
        employee_calls = read_input(spark, options.employee_calls, EMPLOYEE_CALLS)
        job = _DEPARTMENT_STREAMS[options.job](
            spark, options.output_dir, employee_calls
        )
    else:
        raise ValueError(f"The stream {options.job} needs --employee-calls.")
    job.start(
        options.source_dir, options.interval, options.files_per_batch
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="calltally", description="Sales analytics for a call centre, on Spark."
    )
    commands = parser.add_subparsers(title="commands", required=True)

    reports = commands.add_parser(
        "reports", help="write the eight standard reports as CSV"
    )
    reports.set_defaults(command=_run_reports_command)
    reports.add_argument(
        "employee_calls",
        help="CSV or Parquet with each employee's department and call counts",
    )
    reports.add_argument(
        "employee_sales",
        help="CSV or Parquet with each employee's name, address and sales amount",
    )
    reports.add_argument("call_sales", help="CSV or Parquet with one row per sale")
    reports.add_argument("output_dir", help="gets one folder per report")
    reports.add_argument(
        "--resume",
        action="store_true",
        help="keep the reports that an earlier run completed",
    )

    report = commands.add_parser(
        "report", help="write one report from delivered CSV files, with ids as text"
    )
    report.set_defaults(command=_report)
    report.add_argument("folder", choices=REPORTS_BY_FOLDER)
    report.add_argument("output_dir", help="gets that report's folder")
    for feed in _FEEDS:
        report.add_argument(
            f"--{feed.replace('_', '-')}",
            help="a file, folder or glob, if the report needs it",
        )

    load = commands.add_parser(
        "load",
        help="load delivered CSV files of mixed layouts into a table and a quarantine",
    )
    load.set_defaults(command=_run_load_command)
    load.add_argument("feed", choices=_FEEDS)
    load.add_argument("files", help="a file, folder or glob")
    load.add_argument(
        "output_dir",
        help="gets the table and its quarantine in a folder named after the feed",
    )

    queries = discover_queries()
    query = commands.add_parser(
        "query",
        help="run a ready-made query; 'query --help' lists them",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(function)}"
            for name, function in queries.items()
        ),
    )
    query.set_defaults(command=_run_query_command)
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "data_dir", help="holds each input table as <table>.parquet or <table>.csv"
    )
    query.add_argument(
        "output_dir",
        help="gets a folder named after the query, with its own files or else Parquet",
    )

    for subparser in (reports, query):
        subparser.add_argument(
            "--text-ids",
            action="store_true",
            help="compare ids as text, so that 04 differs from 4",
        )
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted CSV fields",
        )

    tidy = commands.add_parser(
        "tidy",
        help="compact a stored table and print the folders that it no longer needs",
    )
    tidy.set_defaults(command=_run_tidy_command)
    tidy.add_argument("kind", choices=_STORED_TABLES)
    tidy.add_argument(
        "table_dir", help="the table's folder; nothing else may be writing to it"
    )
    tidy.add_argument(
        "--keep-versions",
        type=int,
        default=2,
        help="how many of the latest versions stay readable",
    )

    stream = commands.add_parser(
        "stream", help="keep a result live from a folder in which Parquet files arrive"
    )
    stream.set_defaults(command=_run_stream_command)
    stream.add_argument("job", choices=_SALES_STREAMS | _DEPARTMENT_STREAMS)
    stream.add_argument(
        "source_dir", help="arriving sales, or employee updates for success-rate"
    )
    stream.add_argument(
        "output_dir",
        help="keeps the job's tables and progress; name it again to go on after a stop",
    )
    stream.add_argument(
        "--employee-calls", help="the employee table, for top-products and success-rate"
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends when it has caught up",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch reads"
    )
    return parser
