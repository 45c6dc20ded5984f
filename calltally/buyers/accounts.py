"""ABC classification of buyers and detection of orphaned accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from calltally.functions.numbers import as_count
from calltally.operators import (
    HotKeys,
    latest_per_key,
    running_in_groups,
    with_group_totals,
)
from calltally.pairing import sum_columns
from calltally.staffing.history import employee_states


def classify_buyers_by_volume(
    call_sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each country's buyers with a positive total quantity as ``A``, ``B`` or ``C``.

    Buyers are ordered by descending quantity, then by name. Class A applies until the cumulative share reaches
    ``a_percent`` and class B until it reaches ``b_percent``. ``running_share`` includes the current buyer.
    """
    buyers = (
        call_sales.filter(isnotnull("company"))
        .groupBy("country", "company")
        .agg(F.sum(as_count("quantity")).alias("total_quantity"))
        .filter(col("total_quantity") > 0)
    )
    sort_order = [desc("total_quantity"), "company"]
    running_totals = running_in_groups(
        buyers, "country", sort_order, F.sum, "total_quantity", "covered"
    )
    preceding = coalesce("covered", lit(0))
    total = col("country_quantity")
    volume_class = when(100 * preceding < a_percent * total, "A").when(
        100 * preceding < b_percent * total, "B"
    )
    return with_group_totals(
        running_totals, "country", country_quantity=F.sum("total_quantity")
    ).select(
        *buyers.columns,
        ((preceding + col("total_quantity")) / total).alias("running_share"),
        volume_class.otherwise("C").alias("volume_class"),
    )


def find_orphaned_accounts(
    employee_calls: DataFrame, employee_updates: DataFrame, call_sales: DataFrame
) -> DataFrame:
    """Return companies whose primary caller has left, with the top-ranked active caller, if any, as replacement.

    Callers are ranked by their number of sales to the company, with ties broken by lowest id. Sales by
    unknown employees are excluded.
    """
    states = latest_per_key(
        employee_states(employee_calls, employee_updates),
        "id",
        ["updated_at", "update_id"],
    )
    employees = states.select(col("id").alias("caller_id"), "has_left")
    sales = call_sales.filter(isnotnull("company"))
    sale_counts = sales.groupBy("company", "caller_id").agg(
        count("*").alias("sale_rows")
    )
    rank_key = struct(-col("sale_rows"), "caller_id", "has_left")
    return (
        HotKeys.find(sales, "caller_id")
        .join(sale_counts, employees)
        .groupBy("company")
        .agg(
            *sum_columns("sale_rows"),
            F.min(rank_key).alias("usual"),
            F.min(when(~col("has_left"), rank_key))["caller_id"].alias("new_caller_id"),
        )
        .filter("usual.has_left")
        .select(
            "company",
            "sale_rows",
            col("usual.caller_id").alias("former_caller_id"),
            "new_caller_id",
        )
    )
