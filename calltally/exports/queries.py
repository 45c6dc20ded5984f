"""Export queries that run on a directory of input tables. Each reads back and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.exports.clean_sales import clean_sales
from calltally.exports.sales_table import enrich_sales_with_employees
from calltally.sinks import publish_partitioned, write_csv
from calltally.sources import CsvFormat, Tables, read_csv
from calltally.sources.schemas import EMPLOYEE_SALES
from calltally.workspace import resolve_output_folder


def export_employee_sales_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export names, addresses and amounts as CSV. All values round-trip, except that empty strings become null."""
    output_path = resolve_output_folder(spark, output_dir)
    write_csv(Tables(spark, data_dir).employee_sales, output_path, single_file)
    return read_csv(spark, output_path, EMPLOYEE_SALES, CsvFormat(multiline=True))


def publish_sales_with_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales enriched with the caller's department and name, partitioned by country."""
    tables = Tables(spark, data_dir)
    sales = enrich_sales_with_employees(
        tables.employee_calls, tables.employee_sales, tables.call_sales
    )
    return publish_partitioned(
        sales, resolve_output_folder(spark, output_dir), "country"
    )


def publish_clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated, typed sales with normalized labels, partitioned by month."""
    sales = clean_sales(Tables(spark, data_dir).call_sales)
    return publish_partitioned(
        sales, resolve_output_folder(spark, output_dir), "sale_month"
    )
