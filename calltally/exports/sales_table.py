"""Denormalized sales table built from the three inputs, so downstream reports need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from calltally.functions.numbers import as_age, as_count
from calltally.operators import salted_join


def enrich_sales_with_employees(
    employee_calls: DataFrame, employee_sales: DataFrame, call_sales: DataFrame
) -> DataFrame:
    """Add the caller's department and name to each sale and parse its numeric columns.

    Duplicate employee rows fan out the join, and sales whose caller is missing from either table are dropped. The
    employee tables are joined first, so the sales are shuffled at most once.
    """
    employees = employee_calls.join(employee_sales, "id").select(
        col("id").alias("caller_id"), "area", "name"
    )
    detail_columns = ["company", "country", "product_sold", "quantity", "age"]
    sales = call_sales.select("sale_id", "caller_id", *detail_columns).withColumns(
        {"quantity": as_count("quantity"), "age": as_age("age")}
    )
    return salted_join(sales, employees, "caller_id").select(
        "sale_id", "caller_id", "area", "name", *detail_columns
    )
