"""Jobs that backfill the stored tables from a folder of input tables. Each resumes where it left off when rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.incremental import EmployeeTable, ProductTotals, SalesLedger, SalesTable
from calltally.incremental.backfill import split_into_time_batches
from calltally.sources import Tables
from calltally.workspace import resolve_output_folder


def merge_employee_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all new call counts, transfers, hires and departures into the employee call table and return it."""
    tables = Tables(spark, data_dir)
    employees = EmployeeTable(spark, resolve_output_folder(spark, output_dir))
    employees.start(tables.employee_calls)
    for batch_df, batch_id in split_into_time_batches(
        tables.employee_updates, "updated_at"
    ):
        employees.merge(batch_df, batch_id)
    return employees.read()


def upsert_latest_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all sales and return the latest version of each."""
    sales = SalesTable(spark, resolve_output_folder(spark, output_dir))
    for batch_df, batch_id in split_into_time_batches(
        Tables(spark, data_dir).call_sales, "received_at"
    ):
        sales.merge(batch_df, batch_id)
    return sales.read()


def refresh_product_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return each country's product ranking, counting only the latest version of each sale."""
    totals = ProductTotals(spark, resolve_output_folder(spark, output_dir))
    for batch_df, batch_id in split_into_time_batches(
        Tables(spark, data_dir).call_sales, "received_at"
    ):
        totals.merge(batch_df, batch_id)
    return totals.read()


def close_sales_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close all open months and return the ledger. Late and corrected sales are booked in the month received."""
    ledger = SalesLedger(spark, resolve_output_folder(spark, output_dir))
    ledger.close(Tables(spark, data_dir).call_sales)
    return ledger.read()
