"""Metrics for evaluating employee performance and the bonus rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from calltally.functions.addresses import postcode_district
from calltally.functions.numbers import MONEY_TOTAL, as_count
from calltally.pairing import (
    call_totals,
    caller_departments,
    employee_totals,
    max_sales_amounts,
    sum_columns,
)


def threshold_sweep(
    employee_calls: DataFrame, thresholds: Sequence[int] = range(50, 100, 5)
) -> DataFrame:
    """Count each department's employees above each threshold, by successful calls and by success percentage."""
    made = col("made")
    successful = col("successful")
    threshold = col("threshold")
    passes_by_count = successful > threshold
    passes_by_rate = (made > 0) & (100 * successful > threshold * made)
    return (
        call_totals(employee_calls)
        .withColumn("threshold", explode(lit(sorted(set(thresholds)))))
        .groupBy("area", "threshold")
        .agg(
            count("*").alias("employees"),
            count_if(passes_by_count).alias("pass_by_count"),
            count_if(passes_by_rate).alias("pass_by_rate"),
            count_if(passes_by_count & passes_by_rate).alias("pass_both"),
        )
    )


def build_scorecard(
    employee_calls: DataFrame, employee_sales: DataFrame, call_sales: DataFrame
) -> DataFrame:
    """Combine all three inputs into one row per employee and department.

    ``sales_amount`` is the maximum recorded for the id, and ``main_product`` is the most frequently sold product.
    """
    sales = call_sales.withColumn("id", col("caller_id"))
    company_counts = sales.groupBy("id").agg(
        count_distinct("company").alias("companies")
    )
    product_sort_key = when(
        isnotnull("product_sold"), struct(-col("sale_rows"), "product_sold")
    )
    sales_metrics = (
        sales.groupBy("id", "product_sold")
        .agg(
            count("*").alias("sale_rows"),
            F.sum(as_count("quantity")).alias("total_quantity"),
        )
        .groupBy("id")
        .agg(
            *sum_columns("sale_rows", "total_quantity"),
            F.min(product_sort_key)["product_sold"].alias("main_product"),
        )
    )
    return (
        call_totals(employee_calls)
        .join(max_sales_amounts(employee_sales), "id", "left")
        .join(sales_metrics, "id", "left")
        .join(company_counts, "id", "left")
        .fillna(0, ["sale_rows", "companies"])
        .withColumn("success_rate", try_divide("successful", "made"))
        .select(
            "id",
            "area",
            "success_rate",
            "sales_amount",
            "sale_rows",
            "companies",
            "total_quantity",
            "main_product",
        )
    )


def district_breakdown(
    employee_calls: DataFrame, employee_sales: DataFrame
) -> DataFrame:
    """Aggregate sales and call success rate by department and the employee's home postcode district."""
    return (
        employee_totals(
            employee_calls,
            employee_sales,
            postcode_district("address").alias("district"),
        )
        .groupBy("area", "district")
        .agg(
            # The totals have one row per id in each area and district.
            count("*").alias("employees"),
            F.sum("total_sales_amount").cast(MONEY_TOTAL).alias("total_sales_amount"),
            try_divide(
                F.sum("total_calls_successful"), F.sum("total_calls_made")
            ).alias("success_rate"),
        )
    )


def mean_ages(employee_calls: DataFrame, call_sales: DataFrame) -> DataFrame:
    """Compute each department's mean ``age`` in two ways: weighting sales equally and weighting callers equally."""
    age = as_count("age")
    caller_totals = call_sales.groupBy("caller_id").agg(
        F.sum(age).alias("years"), count(age).alias("ages")
    )
    return (
        caller_totals.filter(col("ages") > 0)
        .join(caller_departments(employee_calls), "caller_id")
        .groupBy("area")
        .agg(
            count("*").alias("callers"),
            (F.sum("years") / F.sum("ages")).alias("mean_of_sales"),
            avg(col("years") / col("ages")).alias("mean_of_callers"),
        )
    )
