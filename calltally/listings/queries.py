"""Entry points that run the listing queries on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.listings import employees, sales
from calltally.operators import filter_in_list
from calltally.sinks import write_csv
from calltally.sources import Tables, read_csv
from calltally.sources.csv_files import LOSSLESS
from calltally.workspace import resolve_output_folder

#: Default products to filter sales by.
LISTED_PRODUCTS = ("Headset", "Café Corner", "Cable Kit, Long", "Fax Roll")


def filter_sales_by_product_list(
    spark: SparkSession, data_dir: str, products: list[str] | None = None
) -> DataFrame:
    """Filter sales to the given products, leaving the rows unchanged."""
    selected_products = list(LISTED_PRODUCTS) if products is None else products
    return filter_in_list(
        Tables(spark, data_dir).call_sales, "product_sold", selected_products
    )


def sort_sales_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number all sales by descending quantity."""
    return sales.sales_by_quantity(Tables(spark, data_dir).call_sales)


def top_sales_per_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two largest sales for each caller."""
    return sales.largest_sales_per_caller(Tables(spark, data_dir).call_sales)


def extract_company_legal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the legal form from the company name of each sale."""
    return sales.extract_legal_forms(Tables(spark, data_dir).call_sales)


def sort_employees_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff directory, sorted and numbered by name."""
    return employees.staff_directory(Tables(spark, data_dir).employee_sales)


def rank_employees_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by sales amount within each department."""
    tables = Tables(spark, data_dir)
    return employees.department_ranking(tables.employee_calls, tables.employee_sales)


def readable_employee_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's call counts, formatted sales amount and success percentage."""
    tables = Tables(spark, data_dir)
    return employees.format_employee_metrics(
        tables.employee_calls, tables.employee_sales
    )


def gift_mailing_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Marketing mailing list (street, postcode, city and gift count) to CSV and read it back."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    mailing_list = employees.build_mailing_list(
        tables.employee_calls, tables.employee_sales
    )
    write_csv(mailing_list, output_path)
    return read_csv(spark, output_path, mailing_list.schema, LOSSLESS)
