"""Entry points that run the data quality checks on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.quality import deliveries, ids, labels, numbers, outliers, validation
from calltally.sources import Tables
from calltally.workspace import resolve_output_folder


def profile_number_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, parseable and unparseable counts for each numeric column, with its range and sum."""
    tables = Tables(spark, data_dir)
    return numbers.profile_inputs(
        tables.employee_calls, tables.employee_sales, tables.call_sales
    )


def validate_employee_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the call records into accepted and quarantine tables, and return the quarantined rows."""
    validated_df = validation.judge_employee_calls(
        Tables(spark, data_dir).employee_calls
    )
    return validation.write_validated(
        validated_df, resolve_output_folder(spark, output_dir)
    ).quarantine


def validate_employee_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the employee sales records into accepted and quarantine tables, and return the quarantined rows."""
    validated_df = validation.judge_employee_sales(
        Tables(spark, data_dir).employee_sales
    )
    return validation.write_validated(
        validated_df, resolve_output_folder(spark, output_dir)
    ).quarantine


def validate_call_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the sales into accepted and quarantine tables, and return the quarantined rows."""
    tables = Tables(spark, data_dir)
    validated_df = validation.judge_call_sales(tables.call_sales, tables.employee_calls)
    return validation.write_validated(
        validated_df, resolve_output_folder(spark, output_dir)
    ).quarantine


def employee_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that are missing or duplicated in either employee table."""
    tables = Tables(spark, data_dir)
    return ids.check_id_coverage(
        tables.employee_calls, tables.employee_sales, tables.call_sales
    )


def reconcile_country_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantities dropped and duplicated by the employee join, per country."""
    tables = Tables(spark, data_dir)
    return ids.reconcile_quantities(tables.employee_calls, tables.call_sales)


def namesakes_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names shared by multiple employees in the same department."""
    tables = Tables(spark, data_dir)
    return ids.find_ambiguous_names(tables.employee_calls, tables.employee_sales)


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of departments, countries and products, each with its canonical spelling."""
    tables = Tables(spark, data_dir)
    area_variants = labels.find_spelling_variants(tables.employee_calls, "area")
    return area_variants.unionByName(
        labels.find_spelling_variants(tables.call_sales, "country", "product_sold")
    )


def sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of corrected sales: the fields each later delivery changed, with old and new values."""
    return deliveries.get_corrections(Tables(spark, data_dir).call_sales)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's arrival delays in days, with the cumulative share of sales received."""
    return deliveries.compute_arrival_delays(Tables(spark, data_dir).call_sales)


def unusual_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose quantity is a high outlier for their product."""
    return outliers.find_quantity_outliers(Tables(spark, data_dir).call_sales)
