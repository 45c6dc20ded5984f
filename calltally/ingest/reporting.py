"""Write a single report directly from raw CSV files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, isnotnull, isnull, when

from calltally.ingest.feeds import Feed
from calltally.ingest.loading import validate_lines
from calltally.reports.standard import Report
from calltally.workspace import materialize, release

log = logging.getLogger(__name__)


class ReportRunResult(NamedTuple):
    rows: DataFrame
    #: Number of lines skipped because of a stray or unclosed quote.
    broken_lines: int
    #: Number of files skipped because their header is missing, malformed or lacks a required column.
    refused_files: int


def write_report_from_lines(
    csv_lines: DataFrame, report: Report, output_dir: str
) -> ReportRunResult:
    """Overwrite only this report's folder, and return its rows with the counts of skipped lines and files.

    All values remain strings, so ids must match exactly: ``E-4`` is a valid id, and ``04`` does not match ``4``.
    """
    validated = {
        name: materialize(
            validate_lines(csv_lines, Feed(name, columns)).drop("line_no", "line_text")
        )
        for name, columns in report.needs.items()
    }
    is_malformed = col("reason") == "broken_line"
    error_aggs = [
        count_if(is_malformed),
        count_distinct(when(~is_malformed, col("file_id"))),
    ]
    error_counts = [
        lines.filter(isnotnull("reason")).agg(*error_aggs).first()
        for lines in validated.values()
    ]
    malformed_lines, rejected_files = map(sum, zip(*error_counts))
    level = logging.WARNING if malformed_lines or rejected_files else logging.INFO
    log.log(
        level,
        "%s skips %d broken lines and %d refused files",
        report.folder,
        malformed_lines,
        rejected_files,
    )

    tables = {
        name: lines.filter(isnull("reason")).select(*report.needs[name])
        for name, lines in validated.items()
    }
    report_df = report.write(tables, output_dir)
    release(*validated.values())
    return ReportRunResult(report_df, malformed_lines, rejected_files)
