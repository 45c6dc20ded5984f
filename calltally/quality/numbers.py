"""Profiling of numeric columns parsed from strings."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from calltally.functions.numbers import MONEY, MONEY_TOTAL, as_count, as_money


def profile_column(
    df: DataFrame, column: str, parser: Callable[[str], Column] = as_count
) -> DataFrame:
    """Return one row with counts of null, parseable, unparseable and negative values, plus the min, max and sum."""
    return df.select(
        isnull(column).alias("is_null"), parser(column).alias("number")
    ).agg(
        lit(column).alias("column_name"),
        count_if("is_null").alias("null_rows"),
        count("number").alias("readable_rows"),
        count_if(~col("is_null") & isnull("number")).alias("unreadable_rows"),
        count_if(col("number") < 0).alias("negative_rows"),
        F.min("number").cast(MONEY).alias("smallest"),
        F.max("number").cast(MONEY).alias("largest"),
        F.sum("number").cast(MONEY_TOTAL).alias("total"),
    )


def profile_inputs(
    employee_calls: DataFrame, employee_sales: DataFrame, call_sales: DataFrame
) -> DataFrame:
    """Run :func:`profile_column` on the five numeric input columns."""
    profiles = [
        profile_column(employee_calls, "calls_made"),
        profile_column(employee_calls, "calls_successful"),
        profile_column(employee_sales, "sales_amount", as_money),
        profile_column(call_sales, "quantity"),
        profile_column(call_sales, "age"),
    ]
    return reduce(DataFrame.unionByName, profiles)
