"""Checks for missing and duplicate employee ids and their effect on the report joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from calltally.functions.numbers import count_or_zero


def check_id_coverage(
    employee_calls: DataFrame, employee_sales: DataFrame, call_sales: DataFrame
) -> DataFrame:
    """Return ids that do not appear exactly once in each employee table, with row counts for all three inputs.

    ``problem`` is ``missing`` if a join drops the id's rows, and ``repeated`` if it duplicates them.
    """
    id_dfs = {
        "calls_rows": employee_calls.select("id"),
        "people_rows": employee_sales.select("id"),
        "sale_rows": call_sales.select(col("caller_id").alias("id")),
    }
    tagged_dfs = [
        df.withColumn("source", lit(index)) for index, df in enumerate(id_dfs.values())
    ]
    count_exprs = [
        count_if(col("source") == index).alias(name)
        for index, name in enumerate(id_dfs)
    ]
    calls_rows = col("calls_rows")
    people_rows = col("people_rows")
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .filter(isnotnull("id"))
        .groupBy("id")
        .agg(*count_exprs)
        .filter((calls_rows != 1) | (people_rows != 1))
        .withColumn(
            "problem",
            when((calls_rows == 0) | (people_rows == 0), "missing").otherwise(
                "repeated"
            ),
        )
    )


def reconcile_quantities(employee_calls: DataFrame, call_sales: DataFrame) -> DataFrame:
    """Reconcile each country's total quantity with the sum over its departments.

    ``joined_quantity``, as used in the department reports, is ``input_quantity`` minus ``lost_quantity`` from
    unmatched callers, plus ``added_quantity`` from join fan-out on duplicate employee rows.
    """
    caller_totals = call_sales.groupBy("caller_id", "country").agg(
        count("*").alias("sale_rows"), F.sum(count_or_zero("quantity")).alias("units")
    )
    match_counts = employee_calls.groupBy(col("id").alias("caller_id")).agg(
        count("*").alias("matches")
    )
    units = col("units")
    matches = coalesce("matches", lit(0))
    return (
        caller_totals.join(match_counts, "caller_id", "left")
        .groupBy("country")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum(units).alias("input_quantity"),
            F.sum(when(matches == 0, units).otherwise(0)).alias("lost_quantity"),
            F.sum(when(matches > 1, units * (matches - 1)).otherwise(0)).alias(
                "added_quantity"
            ),
            F.sum(units * matches).alias("joined_quantity"),
        )
    )


def find_ambiguous_names(
    employee_calls: DataFrame, employee_sales: DataFrame
) -> DataFrame:
    """Find names shared by multiple ids in a department, which the bonus report treats as one employee.

    A single address suggests a duplicate record; multiple addresses suggest different people with the same name.
    """
    employees = employee_sales.select("id", "name", "address").distinct()
    return (
        employees.join(employee_calls.select("id", "area").distinct(), "id")
        .groupBy("area", "name")
        .agg(
            count_distinct("id").alias("employees"),
            F.min("id").alias("smallest_id"),
            F.max("id").alias("largest_id"),
            count_distinct("address").alias("addresses"),
        )
        .filter(col("employees") > 1)
    )
