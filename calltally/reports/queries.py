"""Entry points that run the reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.reports import employees, sales, standard
from calltally.sinks import publish_report, write_csv_per_value
from calltally.sources import Tables
from calltally.workspace import materialize, resolve_output_folder


def _run_report(
    report: standard.Report, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    tables = Tables(spark, data_dir)
    inputs = {
        name: tables.read(name, columns) for name, columns in report.needs.items()
    }
    return report.write(inputs, resolve_output_folder(spark, output_dir))


def report_it_top_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the top 100 IT employees by sales amount, sorted lexicographically."""
    return _run_report(standard.IT_TOP_SELLERS, spark, data_dir, output_dir)


def report_marketing_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the addresses and postcodes of Marketing employees."""
    return _run_report(standard.MARKETING_ADDRESSES, spark, data_dir, output_dir)


def report_department_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the sales total, call totals and success percentage per department."""
    return _run_report(standard.DEPARTMENT_BREAKDOWN, spark, data_dir, output_dir)


def report_top_performers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each department's top three bonus candidates (over 75 successful calls) by formatted amount string."""
    return _run_report(standard.TOP_PERFORMERS, spark, data_dir, output_dir)


def report_top_products_netherlands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each department's three best-selling products in the Netherlands."""
    return _run_report(standard.TOP_PRODUCTS_NETHERLANDS, spark, data_dir, output_dir)


def report_best_salesperson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each country's top salesperson, ranked by sales amount times the number of sales in that country."""
    return _run_report(standard.BEST_SALESPERSON, spark, data_dir, output_dir)


def report_top_product_per_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each country's best-selling product."""
    return _run_report(standard.TOP_PRODUCT_PER_COUNTRY, spark, data_dir, output_dir)


def report_average_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the mean age recorded on each department's sales, truncated to whole years."""
    return _run_report(standard.AVERAGE_AGE, spark, data_dir, output_dir)


def it_top_sellers_by_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the top 100 IT employees by sales amount, sorted numerically."""
    tables = Tables(spark, data_dir)
    report_df = employees.top_sellers_by_value(
        tables.employee_calls, tables.employee_sales
    )
    return publish_report(report_df, resolve_output_folder(spark, output_dir), ["rank"])


def top_performers_by_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each department's top three bonus candidates (over 75 successful calls) by exact numeric amount."""
    tables = Tables(spark, data_dir)
    report_df = employees.top_performers(
        tables.employee_calls, tables.employee_sales, by_value=True
    )
    return publish_report(
        report_df, resolve_output_folder(spark, output_dir), ["area", "rank"]
    )


def top_performers_by_success_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each department's top three bonus candidates (call success rate above 75%) by sales amount."""
    tables = Tables(spark, data_dir)
    report_df = employees.top_performers_by_success_rate(
        tables.employee_calls, tables.employee_sales
    )
    return publish_report(
        report_df, resolve_output_folder(spark, output_dir), ["area", "rank"]
    )


def top_products_per_department_and_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each department's three best-selling products in every country, as one CSV file per country."""
    tables = Tables(spark, data_dir)
    report_df = materialize(
        sales.top_products_per_department_and_country(
            tables.employee_calls, tables.call_sales
        )
    )
    write_csv_per_value(
        report_df, resolve_output_folder(spark, output_dir), "country", ["area", "rank"]
    )
    return report_df


def best_salesperson_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee who sold the most units in each country."""
    tables = Tables(spark, data_dir)
    return sales.best_salesperson_by_quantity(tables.employee_sales, tables.call_sales)
