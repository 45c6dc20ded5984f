"""The main job, which reads the three inputs and writes eight report folders."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from calltally.plans.journal import RunJournal, Outcome, fingerprints
from calltally.reports.standard import STANDARD_REPORTS, Report
from calltally.sources import CsvFormat, read_input
from calltally.sources.csv_files import SPLITTABLE
from calltally.sources.inputs import is_parquet
from calltally.sources.schemas import SCHEMAS, select_fields
from calltally.workspace import materialize

log = logging.getLogger(__name__)


class ReportRunError(RuntimeError):
    """Raised when one or more reports fail. The others are complete, and a resumed run skips them."""

    def __init__(self, failures: Mapping[str, BaseException]):
        super().__init__(f"Failed reports: {', '.join(failures)}")
        self.failures = dict(failures)


def run_reports(
    spark: SparkSession,
    employee_calls: str,
    employee_sales: str,
    call_sales: str,
    output_dir: str,
    *,
    resume: bool = False,
    csv_format: CsvFormat = SPLITTABLE,
    text_ids: bool = False,
    reports: Sequence[Report] = STANDARD_REPORTS,
) -> list[Outcome]:
    """Read the three CSV or Parquet inputs and write each report to its folder in ``output_dir``.

    The inputs are validated before anything is written. CSV is parsed once and the reports then run
    concurrently. Each outcome is logged and recorded, and a failure doesn't block the other reports.

    :param resume: skip the reports that a previous run completed from the same input files.
    :param text_ids: compare ids as strings, so that ``04`` and ``4`` are different employees.
    :raises ValueError: if an input or a required column is missing.
    :raises ReportRunError: if a report fails.
    """
    paths = {
        "employee_calls": employee_calls,
        "employee_sales": employee_sales,
        "call_sales": call_sales,
    }
    tables = {
        name: read_input(
            spark,
            paths[name],
            select_fields(SCHEMAS[name], columns),
            csv_format,
            text_ids,
        )
        for name, columns in _get_required_columns(reports).items()
    }

    input_fingerprints = fingerprints(spark, {name: paths[name] for name in tables})
    read_options = f"{csv_format}, text_ids={text_ids}"
    dependencies = {
        report.folder: {
            "reading": read_options,
            **{name: input_fingerprints[name] for name in report.needs},
        }
        for report in reports
    }
    journal = RunJournal(spark, output_dir, paths)

    outcomes = {}
    if resume:
        outcomes = {
            folder: outcome
            for folder, deps in dependencies.items()
            if (outcome := journal.still_complete(folder, deps))
        }
        log.info("Run %d keeps the complete reports %s", journal.run, list(outcomes))
    pending = [report for report in reports if report.folder not in outcomes]
    tables |= _stage_shared_inputs(spark, tables, paths, pending)

    def write_report(report: Report) -> Outcome:
        try:
            row_count = report.write_counted(tables, output_dir)
        except Exception as error:
            log.error("Report %s failed: %s", report.folder, error)
            journal.record_failure(report.folder, error)
            raise
        log.info("Report %s is complete with %d rows", report.folder, row_count)
        return journal.record_complete(
            report.folder, dependencies[report.folder], row_count
        )

    futures = {
        report.folder: future
        for report, future in zip(
            pending, _run_concurrently(spark, write_report, pending)
        )
    }
    if failures := {
        folder: error
        for folder, future in futures.items()
        if (error := future.exception())
    }:
        raise ReportRunError(failures) from next(iter(failures.values()))
    return [
        outcomes.get(report.folder) or futures[report.folder].result()
        for report in reports
    ]


def _get_required_columns(reports: Iterable[Report]) -> dict[str, set[str]]:
    required_columns = {}
    for report in reports:
        for name, columns in report.needs.items():
            required_columns.setdefault(name, set()).update(columns)
    return required_columns


def _stage_shared_inputs(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    paths: Mapping[str, str],
    reports: Sequence[Report],
) -> dict[str, DataFrame]:
    """Materialize the CSV inputs used by more than one report as Parquet."""
    shared_inputs = [
        name
        for name in tables
        if sum(name in report.needs for report in reports) > 1
        and not is_parquet(spark, paths[name])
    ]
    futures = _run_concurrently(
        spark, materialize, [tables[name] for name in shared_inputs]
    )
    return {name: future.result() for name, future in zip(shared_inputs, futures)}


def _run_concurrently(
    spark: SparkSession, action: Callable, items: Sequence
) -> list[Future]:
    """Run one Spark action per item concurrently, and wait for all of them to finish."""
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
