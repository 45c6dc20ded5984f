"""Joins between the three input tables.

Ids may be duplicated in any table, so joins are many-to-many; null ids match nothing. Jobs that
only need totals avoid the join fan-out. They pre-aggregate each side by id and multiply by the
other side's row count, so a high-volume caller or a heavily duplicated id enters the join as a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from calltally.functions.numbers import as_count, as_money
from calltally.operators import salted_join

#: The measure columns returned by :func:`employee_totals`.
EMPLOYEE_TOTALS = ("total_sales_amount", "total_calls_made", "total_calls_successful")


def sum_columns(*names: str) -> list[Column]:
    """Build sum expressions that keep their column names, for rolling totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in names]


def with_call_counts(employee_calls: DataFrame) -> DataFrame:
    """Parse the two call count columns from strings to numbers."""
    return employee_calls.withColumns(
        {name: as_count(name) for name in ("calls_made", "calls_successful")}
    )


def with_amount(employee_sales: DataFrame) -> DataFrame:
    """Parse ``sales_amount`` from a string to a decimal."""
    return employee_sales.withColumn("sales_amount", as_money("sales_amount"))


def call_totals(employee_calls: DataFrame) -> DataFrame:
    """Return the ``made`` and ``successful`` call totals per non-null ``id`` and ``area``."""
    return (
        employee_calls.filter(isnotnull("id"))
        .groupBy("id", "area")
        .agg(
            F.sum(as_count("calls_made")).alias("made"),
            F.sum(as_count("calls_successful")).alias("successful"),
        )
    )


def max_sales_amounts(employee_sales: DataFrame) -> DataFrame:
    """Return the maximum parseable ``sales_amount`` per ``id``."""
    return employee_sales.groupBy("id").agg(
        F.max(as_money("sales_amount")).alias("sales_amount")
    )


def join_employee_records(
    employee_calls: DataFrame, employee_sales: DataFrame
) -> DataFrame:
    """Parse the numeric columns and join on ``id``. Both sides are plain scans, so Spark handles skew itself."""
    return with_call_counts(employee_calls).join(with_amount(employee_sales), "id")


def semi_join_employee_sales(
    employee_calls: DataFrame, employee_sales: DataFrame
) -> DataFrame:
    """Return the rows of ``employee_sales`` whose id appears at least once in ``employee_calls``."""
    return salted_join(
        employee_sales, employee_calls.select("id").distinct(), "id", "left_semi"
    )


def employee_totals(
    employee_calls: DataFrame, employee_sales: DataFrame, *dimensions: Column | str
) -> DataFrame:
    """Compute :data:`EMPLOYEE_TOTALS` over the join, per ``id``, ``area`` and ``dimensions`` of ``employee_sales``."""
    calls = employee_calls.groupBy("id", "area").agg(
        count("*").alias("call_rows"),
        F.sum(as_count("calls_made")).alias("made"),
        F.sum(as_count("calls_successful")).alias("successful"),
    )
    sales = employee_sales.groupBy("id", *dimensions).agg(
        count("*").alias("people_rows"), F.sum(as_money("sales_amount")).alias("amount")
    )
    totals = {
        "total_sales_amount": col("amount") * col("call_rows"),
        "total_calls_made": col("made") * col("people_rows"),
        "total_calls_successful": col("successful") * col("people_rows"),
    }
    return (
        calls.join(sales, "id")
        .withColumns(totals)
        .drop("call_rows", "made", "successful", "people_rows", "amount")
    )


def caller_departments(employee_calls: DataFrame) -> DataFrame:
    """Return the distinct ``(caller_id, area)`` combinations, with their row counts in ``employee_rows``."""
    return employee_calls.groupBy(col("id").alias("caller_id"), "area").agg(
        count("*").alias("employee_rows")
    )


def aggregate_department_sales(
    employee_calls: DataFrame,
    call_sales: DataFrame,
    *dimensions: Column | str,
    **measures: Column,
) -> DataFrame:
    """Compute ``measures`` over the join, per ``caller_id``, ``area`` and ``dimensions`` of ``call_sales``.

    :param measures: sums or counts; other aggregates don't scale with the number of employee rows.
    """
    per_caller = call_sales.groupBy("caller_id", *dimensions).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return join_departments(per_caller, caller_departments(employee_calls), *measures)


def join_departments(
    per_caller: DataFrame, departments: DataFrame, *measures: str
) -> DataFrame:
    """Pair totals per caller with :func:`caller_departments`, counting ``measures`` once for each employee row."""
    weighted = {name: col(name) * col("employee_rows") for name in measures}
    return (
        per_caller.join(departments, "caller_id")
        .withColumns(weighted)
        .drop("employee_rows")
    )
