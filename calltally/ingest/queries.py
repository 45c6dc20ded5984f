"""CSV ingestion jobs that run on the ``csv_lines`` table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.ingest import feeds
from calltally.ingest.checking import validate_files
from calltally.ingest.loading import load_feed, parse_feed
from calltally.ingest.reporting import write_report_from_lines
from calltally.reports.standard import (
    MARKETING_ADDRESSES,
    TOP_PRODUCTS_NETHERLANDS,
    Report,
)
from calltally.sources import Tables
from calltally.workspace import resolve_output_folder


def _load(
    feed: feeds.Feed, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return load_feed(
        Tables(spark, data_dir).csv_lines,
        feed,
        resolve_output_folder(spark, output_dir),
    ).accepted


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input file's header and count its malformed lines."""
    return validate_files(Tables(spark, data_dir).csv_lines)


def load_employee_calls_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load departments and call counts into a typed table, quarantining rejected lines."""
    return _load(feeds.EMPLOYEE_CALLS, spark, data_dir, output_dir).drop(
        "unreadable_fields"
    )


def load_employee_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load names, addresses and amounts into a table of strings, quarantining rejected lines."""
    return _load(feeds.EMPLOYEE_SALES, spark, data_dir, output_dir).drop(
        "unreadable_fields"
    )


def load_call_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load sales into a typed table, quarantining rejected lines and counting unparseable numbers per line."""
    return _load(feeds.CALL_SALES, spark, data_dir, output_dir)


def top_products_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Netherlands product report directly from raw CSV lines, joining on ids as strings."""
    lines = Tables(spark, data_dir).csv_lines
    report = TOP_PRODUCTS_NETHERLANDS
    tables = {
        name: parse_feed(lines, feeds.Feed(name, columns))
        for name, columns in report.needs.items()
    }
    return report.write(tables, resolve_output_folder(spark, output_dir))


def single_report_with_text_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report: Report = MARKETING_ADDRESSES,
) -> DataFrame:
    """Write one report (by default the Marketing addresses) from raw CSV lines, logging how much was skipped."""
    return write_report_from_lines(
        Tables(spark, data_dir).csv_lines,
        report,
        resolve_output_folder(spark, output_dir),
    ).rows
