"""Point-in-time attribution of sales to departments, accounting for employee transfers and departures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from calltally.functions.numbers import as_count
from calltally.operators import as_of_join
from calltally.pairing import sum_columns


def sales_by_department_as_of_sale(
    employee_calls: DataFrame, employee_updates: DataFrame, call_sales: DataFrame
) -> DataFrame:
    """Aggregate sale count and quantity by the caller's department at the time of each sale.

    ``basis`` gives the source of the department: the latest ``update`` at or before the sale, falling back to the
    ``initial`` table (the minimum, if it lists several). The department is null if that update says
    the caller had ``left``, or if the caller or the time of the sale is ``unknown``.
    """
    sales = call_sales.select(
        when(isnotnull("sold_at"), col("caller_id")).alias("id"),
        col("sold_at").alias("at"),
        as_count("quantity").alias("total_quantity"),
    )
    updates = employee_updates.select(
        "id", col("updated_at").alias("at"), "update_id", "has_left", "area"
    )
    caller_totals = (
        as_of_join(sales, updates, "id", "at", "update_id")
        .groupBy("id", "has_left", "area")
        .agg(count("*").alias("sale_rows"), *sum_columns("total_quantity"))
    )
    initial = employee_calls.groupBy("id").agg(
        F.min("area").alias("initial_area"), lit(True).alias("is_listed")
    )
    has_left = col("has_left")
    basis = (
        when(has_left, "left")
        .when(~has_left, "update")
        .when(col("is_listed"), "initial")
        .otherwise("unknown")
    )
    area = when(~has_left, col("area")).when(has_left.isNull(), col("initial_area"))
    return (
        caller_totals.join(initial, "id", "left")
        .groupBy(basis.alias("basis"), area.alias("area"))
        .agg(*sum_columns("sale_rows", "total_quantity"))
    )
