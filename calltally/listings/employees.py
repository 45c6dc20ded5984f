"""Employee and address listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, trim

from calltally.functions.addresses import parse_address
from calltally.functions.numbers import format_money, integer_percentage
from calltally.operators import filter_in_list, rank_in_groups, sort_numbered
from calltally.operators.arguments import Names, to_name_list
from calltally.pairing import join_employee_records, semi_join_employee_sales


def staff_directory(employee_sales: DataFrame) -> DataFrame:
    """Sort and number all employee records by name, in code point order with nulls first."""
    return sort_numbered(
        employee_sales.select("name", "id", "address"), "name", ties=["id", "address"]
    )


def department_ranking(
    employee_calls: DataFrame, employee_sales: DataFrame
) -> DataFrame:
    """Rank employee records by sales amount within each department, breaking ties by ascending id."""
    employees = join_employee_records(employee_calls, employee_sales).select(
        "area", "id", "sales_amount"
    )
    return rank_in_groups(employees, "area", "sales_amount", ties="id")


def format_employee_metrics(
    employee_calls: DataFrame, employee_sales: DataFrame
) -> DataFrame:
    """Return all employee records with the sales amount and success percentage formatted as in the reports."""
    return join_employee_records(employee_calls, employee_sales).select(
        "id",
        "area",
        "name",
        "calls_made",
        "calls_successful",
        format_money("sales_amount").alias("sales_amount"),
        integer_percentage("calls_successful", "calls_made").alias(
            "success_calls_perc"
        ),
    )


def build_mailing_list(
    employee_calls: DataFrame, employee_sales: DataFrame, areas: Names = "Marketing"
) -> DataFrame:
    """Return distinct employee addresses for ``areas``, parsed for mailing labels, with one gift per employee."""
    addresses = employee_sales.select("id", trim("address").alias("address")).dropna()
    recipients = semi_join_employee_sales(
        filter_in_list(employee_calls, "area", to_name_list(areas)), addresses
    )
    return (
        recipients.groupBy("address")
        .agg(count_distinct("id").alias("presents"))
        .select("address", *parse_address("address"), "presents")
    )
