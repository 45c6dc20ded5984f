"""Reports on the two employee tables. See :mod:`calltally.pairing` for the join semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from calltally.functions.addresses import POSTCODE
from calltally.functions.numbers import format_money, integer_percentage
from calltally.operators import extract_pattern, filter_in_list, top_k, top_n_per_group
from calltally.operators.arguments import Names, to_name_list
from calltally.operators.sorting import sort_keys
from calltally.pairing import (
    EMPLOYEE_TOTALS,
    employee_totals,
    semi_join_employee_sales,
    sum_columns,
    with_amount,
    with_call_counts,
)

#: Tiebreaker columns for sellers with the same sales amount.
SELLER_TIEBREAKERS = ("id", "calls_made", "calls_successful", "name", "address", "area")


def top_sellers(
    employee_calls: DataFrame,
    employee_sales: DataFrame,
    areas: Names = "IT",
    n: int = 100,
) -> DataFrame:
    """Return the top ``n`` employee records in the given departments by descending sales amount.

    Amounts are compared in their stored type, usually string, so ``950.5`` ranks above ``81000.25``.
    Use :func:`top_sellers_by_value` for numeric ordering.
    """
    calls = filter_in_list(employee_calls, "area", to_name_list(areas))
    # The top n joined rows can only come from the top n sales records, so limit before joining.
    candidates = top_k(
        semi_join_employee_sales(calls, employee_sales),
        "sales_amount",
        n,
        ["id", "name", "address"],
    )
    joined_df = calls.join(candidates, "id").select(
        "id",
        "area",
        "calls_made",
        "calls_successful",
        "name",
        "address",
        "sales_amount",
    )
    return top_k(joined_df, "sales_amount", n, SELLER_TIEBREAKERS)


def top_sellers_by_value(
    employee_calls: DataFrame,
    employee_sales: DataFrame,
    areas: Names = "IT",
    n: int = 100,
) -> DataFrame:
    """Run :func:`top_sellers` with counts and amounts parsed as numbers, and add a ``rank`` column."""
    top_df = top_sellers(
        with_call_counts(employee_calls), with_amount(employee_sales), areas, n
    )
    rank_window = Window.orderBy(
        sort_keys(top_df, "sales_amount", False, SELLER_TIEBREAKERS)
    )
    return top_df.withColumn("rank", row_number().over(rank_window).cast("bigint"))


def department_addresses(
    employee_calls: DataFrame, employee_sales: DataFrame, areas: Names = "Marketing"
) -> DataFrame:
    """Return employee addresses for the given departments, with an extracted ``postcode`` (empty if not found)."""
    joined_df = filter_in_list(employee_calls, "area", to_name_list(areas)).join(
        employee_sales, "id"
    )
    return extract_pattern(
        joined_df.select("id", "area", "name", "address"),
        "address",
        "postcode",
        POSTCODE,
    )


def department_breakdown(
    employee_calls: DataFrame, employee_sales: DataFrame
) -> DataFrame:
    """Return each department's formatted sales total, call totals and call success percentage."""
    return _format_totals(
        employee_totals(employee_calls, employee_sales)
        .groupBy("area")
        .agg(*sum_columns(*EMPLOYEE_TOTALS))
    )


def top_performers(
    employee_calls: DataFrame,
    employee_sales: DataFrame,
    threshold: int = 75,
    n: int = 3,
    by_value: bool = False,
) -> DataFrame:
    """Return the top ``n`` sellers per department with more than ``threshold`` successful calls.

    Employees with the same name in a department are aggregated as one person.

    :param by_value: rank by the exact numeric amount. Otherwise the formatted amount is sorted lexicographically,
        so ``9,100`` ranks above ``85,000``.
    """
    grouped_by_name = employee_totals(employee_calls, employee_sales, "name").groupBy(
        "area", "name"
    )
    eligible_df = grouped_by_name.agg(*sum_columns(*EMPLOYEE_TOTALS)).filter(
        col("total_calls_successful") > threshold
    )
    sort_key = (
        col("total_sales_amount") if by_value else format_money("total_sales_amount")
    )
    top_df = top_n_per_group(
        _format_totals(eligible_df.withColumn("standing", sort_key)),
        "area",
        "standing",
        n,
        ties="name",
    )
    return top_df.drop("standing")


def top_performers_by_success_rate(
    employee_calls: DataFrame,
    employee_sales: DataFrame,
    min_success_pct: int = 75,
    n: int = 3,
) -> DataFrame:
    """Return the top ``n`` sellers per department with a call success rate above ``min_success_pct`` percent.

    Each employee is ranked once per department, using their largest amount, so duplicate rows have no effect.
    """
    calls_made = col("calls_made")
    calls_successful = col("calls_successful")
    counts = struct(
        calls_made.alias("total_calls_made"),
        calls_successful.alias("total_calls_successful"),
    )
    eligible_df = (
        with_call_counts(employee_calls)
        .filter(
            (calls_made > 0) & (100 * calls_successful > min_success_pct * calls_made)
        )
        .groupBy("id", "area")
        .agg(F.min(counts).alias("counts"))
    )
    deduplicated_sales = top_n_per_group(
        with_amount(employee_sales), "id", "sales_amount", 1, ties="name"
    )
    candidates = eligible_df.join(deduplicated_sales, "id").select(
        "area",
        "id",
        "name",
        col("sales_amount").alias("total_sales_amount"),
        "counts.*",
        "sales_amount",
    )
    return top_n_per_group(
        _format_totals(candidates), "area", "sales_amount", n, ties="id"
    ).drop("sales_amount")


def _format_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "total_sales_amount": format_money("total_sales_amount"),
            "success_calls_perc": integer_percentage(
                "total_calls_successful", "total_calls_made"
            ),
        }
    )
