"""Sales breakdowns by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
)

from calltally.functions.numbers import as_count, count_or_zero
from calltally.operators import null_safe_join, top_n_per_group
from calltally.pairing import aggregate_department_sales, sum_columns, with_amount


def allocate_amounts_by_country(
    employee_sales: DataFrame, call_sales: DataFrame
) -> DataFrame:
    """Allocate each employee's sales amount to countries in proportion to their sale count in each.

    Amounts of employees without sales go to one row with ``has_sales`` false, so that the rows add up to
    the sum of all parseable amounts.
    """
    amounts = (
        with_amount(employee_sales)
        .groupBy(col("id").alias("caller_id"))
        .agg(
            count("sales_amount").alias("employee_rows"),
            F.sum("sales_amount").alias("amount"),
        )
        .filter(col("employee_rows") > 0)
    )
    sales = call_sales.groupBy("caller_id", "country").agg(
        count("*").alias("sale_rows")
    )
    shares = sales.withColumn(
        "share",
        col("sale_rows") / F.sum("sale_rows").over(Window.partitionBy("caller_id")),
    )
    allocated_amount = col("amount") * coalesce("share", lit(1.0))
    return (
        amounts.join(shares, "caller_id", "left")
        .groupBy(isnotnull("share").alias("has_sales"), "country")
        .agg(
            *sum_columns("employee_rows"),
            F.sum(allocated_amount).alias("total_sales_amount"),
        )
    )


def rollup_sales(employee_calls: DataFrame, call_sales: DataFrame) -> DataFrame:
    """Roll up sale count, active callers and quantity by department, country and product, with all subtotals.

    ``depth`` is the number of those three columns that a row is grouped by, which distinguishes a subtotal from a
    null in the data. Depth 0 is the grand total.
    """
    measures = {"sale_rows": count("*"), "total_quantity": F.sum(as_count("quantity"))}
    dimensions = ["area", "country", "product_sold"]
    # A caller has one row per product, so the finest grain, which has the most rows, needs no distinct count.
    product_totals = (
        aggregate_department_sales(
            employee_calls, call_sales, "country", "product_sold", **measures
        )
        .groupBy(dimensions)
        .agg(
            lit(3).alias("depth"), count("*").alias("callers"), *sum_columns(*measures)
        )
    )
    depth = (2 - bit_count(grouping_id())).alias("depth")
    subtotals = (
        aggregate_department_sales(employee_calls, call_sales, "country", **measures)
        .rollup("area", "country")
        .agg(
            depth, count_distinct("caller_id").alias("callers"), *sum_columns(*measures)
        )
    )
    all_totals = product_totals.unionByName(subtotals, allowMissingColumns=True)
    return all_totals.select(
        "depth", *dimensions, "sale_rows", "callers", "total_quantity"
    )


def top_companies(call_sales: DataFrame, n: int = 10) -> DataFrame:
    """Return each country's top ``n`` companies by quantity, with their caller count and share of the country total.

    Sales with a null company are excluded from both the ranking and the total.
    """
    sales = call_sales.filter(isnotnull("company")).withColumn(
        "total_quantity", count_or_zero("quantity")
    )
    company_totals = sales.groupBy("country", "company").agg(
        *sum_columns("total_quantity"), count_distinct("caller_id").alias("callers")
    )
    country_totals = sales.groupBy("country").agg(
        F.sum("total_quantity").alias("country_quantity")
    )
    top_n = top_n_per_group(
        company_totals, "country", "total_quantity", n, ties="company"
    )
    share = try_divide("total_quantity", "country_quantity").alias("country_share")
    return null_safe_join(top_n, country_totals, "country").select(
        "country", "company", "total_quantity", "callers", share, "rank"
    )
