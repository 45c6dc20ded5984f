"""Entry points that run the analytical queries on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.insights import (
    attribution,
    countries,
    employees,
    estimates,
    products,
    trends,
)
from calltally.sources import Tables


def bonus_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees who would qualify for a bonus at thresholds from 50 to 95, by count and by rate."""
    return employees.threshold_sweep(Tables(spark, data_dir).employee_calls)


def employee_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's success rate, sales amount, sale and company counts, and top product."""
    tables = Tables(spark, data_dir)
    return employees.build_scorecard(
        tables.employee_calls, tables.employee_sales, tables.call_sales
    )


def postcode_district_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and call success by department and employee postcode district."""
    tables = Tables(spark, data_dir)
    return employees.district_breakdown(tables.employee_calls, tables.employee_sales)


def average_age_callers_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age per department, averaged over sales and over callers."""
    tables = Tables(spark, data_dir)
    return employees.mean_ages(tables.employee_calls, tables.call_sales)


def sales_amount_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate employees' sales amounts across the countries they sold in."""
    tables = Tables(spark, data_dir)
    return countries.allocate_amounts_by_country(
        tables.employee_sales, tables.call_sales
    )


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units and active callers by department, country and product, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return countries.rollup_sales(tables.employee_calls, tables.call_sales)


def top_companies_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers in each country and their share of its units sold."""
    return countries.top_companies(Tables(spark, data_dir).call_sales)


def top_products_per_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per country and ten-year age band."""
    return products.top_products_per_age_band(Tables(spark, data_dir).call_sales)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common buyers of each product pair."""
    return products.compute_product_cooccurrence(Tables(spark, data_dir).call_sales)


def monthly_department_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units per department and month, with month-over-month change and running total."""
    tables = Tables(spark, data_dir)
    return trends.department_trend(tables.employee_calls, tables.call_sales)


def monthly_seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers per country and month, with their rank in the previous month."""
    return trends.seller_leaderboard(Tables(spark, data_dir).call_sales)


def sales_by_department_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and units by the caller's department as of the time of sale."""
    tables = Tables(spark, data_dir)
    return attribution.sales_by_department_as_of_sale(
        tables.employee_calls, tables.employee_updates, tables.call_sales
    )


def approx_companies_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's distinct buyer count, per country and overall."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_distinct_companies(
        tables.employee_calls, tables.call_sales
    )


def approx_sales_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales amount percentiles for each department."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_amount_percentiles(
        tables.employee_calls, tables.employee_sales
    )


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key accounts: companies with at least 0.1% of all sales."""
    return estimates.find_frequent_companies(Tables(spark, data_dir).call_sales)
