"""Sales reports. All input rows are counted, including duplicates and negative quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from calltally.functions.numbers import as_count, as_money
from calltally.operators import filter_in_list, top_n_per_group
from calltally.operators.arguments import Names, to_name_list
from calltally.pairing import aggregate_department_sales, sum_columns


def department_product_totals(
    employee_calls: DataFrame, call_sales: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute ``total_quantity`` by department, product and any additional sales columns in ``group_cols``."""
    quantity = F.sum(as_count("quantity"))
    caller_totals = aggregate_department_sales(
        employee_calls, call_sales, *group_cols, "product_sold", total_quantity=quantity
    )
    return caller_totals.groupBy(*group_cols, "area", "product_sold").agg(
        *sum_columns("total_quantity")
    )


def get_top_products(product_totals: DataFrame, group_cols: Names, n: int) -> DataFrame:
    """Return the top ``n`` products per group by ``total_quantity``, breaking ties by product name."""
    return top_n_per_group(
        product_totals, group_cols, "total_quantity", n, ties="product_sold"
    )


def top_products_per_department(
    employee_calls: DataFrame,
    call_sales: DataFrame,
    countries: Names = "Netherlands",
    n: int = 3,
) -> DataFrame:
    """Return the ``n`` best-selling products per department, aggregated across the given countries."""
    sales = filter_in_list(call_sales, "country", to_name_list(countries))
    return get_top_products(department_product_totals(employee_calls, sales), "area", n)


def top_products_per_department_and_country(
    employee_calls: DataFrame, call_sales: DataFrame, n: int = 3
) -> DataFrame:
    """Compute :func:`top_products_per_department` separately for each country, in a single pass."""
    return get_top_products(
        department_product_totals(employee_calls, call_sales, "country"),
        ["country", "area"],
        n,
    )


def top_products_per_country(call_sales: DataFrame, n: int = 1) -> DataFrame:
    """Return the ``n`` best-selling products per country, regardless of caller."""
    totals = call_sales.groupBy("country", "product_sold").agg(
        F.sum(as_count("quantity")).alias("total_quantity")
    )
    return get_top_products(totals, "country", n)


def best_salesperson(
    employee_sales: DataFrame, call_sales: DataFrame, n: int = 1
) -> DataFrame:
    """Return each country's top ``n`` salespeople by overall sales amount times their sale count in that country.

    The inputs have no per-sale amount, so ``total_sales_amount`` is a score rather than revenue in that
    country. It is truncated to an integer before ranking.
    """
    sale_counts = call_sales.groupBy("caller_id", "country").agg(
        count("*").alias("sale_rows")
    )
    employee_amounts = employee_sales.groupBy(col("id").alias("caller_id"), "name").agg(
        F.sum(as_money("sales_amount")).alias("amount")
    )
    score = (
        (col("amount") * col("sale_rows")).cast("bigint").alias("total_sales_amount")
    )
    scored_df = sale_counts.join(employee_amounts, "caller_id").select(
        "caller_id", "name", "country", score
    )
    return top_n_per_group(
        scored_df, "country", "total_sales_amount", n, ties=["caller_id", "name"]
    )


def best_salesperson_by_quantity(
    employee_sales: DataFrame, call_sales: DataFrame
) -> DataFrame:
    """Return the known employee who sold the most units in each country.

    Employees are deduplicated by id to avoid join fan-out.
    """
    caller_totals = call_sales.groupBy("caller_id", "country").agg(
        count("*").alias("sale_rows"),
        F.sum(as_count("quantity")).alias("total_quantity"),
    )
    names = employee_sales.groupBy(col("id").alias("caller_id")).agg(
        F.min("name").alias("name")
    )
    top_df = top_n_per_group(
        caller_totals.join(names, "caller_id"),
        "country",
        "total_quantity",
        1,
        ties="caller_id",
    )
    return top_df.select("country", "caller_id", "name", "sale_rows", "total_quantity")


def average_age(employee_calls: DataFrame, call_sales: DataFrame) -> DataFrame:
    """Return the mean age recorded on each department's sales, truncated to whole years.

    The mean is taken over sales, so callers with more sales carry more weight.
    """
    age = as_count("age")
    caller_totals = aggregate_department_sales(
        employee_calls, call_sales, years=F.sum(age), ages=count(age)
    )
    return caller_totals.groupBy("area").agg(
        try_divide(F.sum("years"), F.sum("ages")).cast("int").alias("avg_age")
    )
