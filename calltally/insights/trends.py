"""Sales trends by UTC calendar month of ``sold_at``. Sales with a null timestamp are excluded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, isnotnull, lag, struct, when

from calltally.functions.dates import utc_month_start
from calltally.functions.numbers import count_or_zero
from calltally.operators import null_safe_join, top_n_per_group
from calltally.operators.arguments import require_positive
from calltally.operators.hot_keys import broadcast_if_small
from calltally.pairing import aggregate_department_sales, sum_columns
from calltally.workspace import materialize


def department_trend(employee_calls: DataFrame, call_sales: DataFrame) -> DataFrame:
    """Return callers and units per department and month, with month-over-month change and running total of units.

    The change is null after a month without sales.
    """
    quantity = F.sum(count_or_zero("quantity"))
    per_caller = aggregate_department_sales(
        employee_calls,
        _with_sale_month(call_sales),
        "sale_month",
        total_quantity=quantity,
    )
    per_month = per_caller.groupBy("area", "sale_month").agg(
        count("*").alias("callers"), *sum_columns("total_quantity")
    )
    window = Window.partitionBy("area").orderBy("sale_month")
    is_consecutive = lag("sale_month").over(window) == add_months("sale_month", -1)
    return per_month.withColumns(
        {
            "quantity_change": when(
                is_consecutive,
                col("total_quantity") - lag("total_quantity").over(window),
            ),
            "running_quantity": F.sum("total_quantity").over(window),
        }
    )


def seller_leaderboard(call_sales: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` callers by units per country and month, with their previous month's rank in that country.

    ``previous_rank`` is the rank among all callers, and is null for a caller with no sales in that month. To avoid
    a full sort, it is computed by counting the callers who ranked at or above the leader.
    """
    require_positive("n", n)
    group_keys = ["country", "sale_month"]
    caller_keys = ["country", "sale_month", "caller_id"]
    totals = materialize(
        _with_sale_month(call_sales.filter(isnotnull("caller_id")))
        .groupBy(caller_keys)
        .agg(F.sum(count_or_zero("quantity")).alias("total_quantity"))
    )
    leaders = materialize(
        top_n_per_group(totals, group_keys, "total_quantity", n, ties="caller_id")
    )
    maybe_broadcast = partial(broadcast_if_small, count=leaders.count())

    sort_key = struct((-col("total_quantity")).alias("shortfall"), "caller_id").alias(
        "standing"
    )
    previous_totals = totals.select(
        "country",
        add_months("sale_month", 1).alias("sale_month"),
        "caller_id",
        sort_key,
    )
    leader_previous_totals = null_safe_join(
        previous_totals, maybe_broadcast(leaders), caller_keys, "left_semi"
    )
    leader_sort_keys = leader_previous_totals.select(
        *group_keys, col("standing").alias("mark")
    )
    previous_ranks = (
        null_safe_join(previous_totals, maybe_broadcast(leader_sort_keys), group_keys)
        .filter(col("standing") <= col("mark"))
        .groupBy(*group_keys, col("mark.caller_id").alias("caller_id"))
        .agg(count("*").alias("previous_rank"))
    )
    return null_safe_join(leaders, maybe_broadcast(previous_ranks), caller_keys, "left")


def _with_sale_month(call_sales: DataFrame) -> DataFrame:
    return call_sales.filter(isnotnull("sold_at")).withColumn(
        "sale_month", utc_month_start("sold_at")
    )
