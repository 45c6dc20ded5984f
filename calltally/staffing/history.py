"""Derive department transitions from employee updates, ignoring those that only change call counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count_if,
    desc_nulls_last,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from calltally.functions.dates import month_sequence, utc_month_start
from calltally.operators import latest_per_key, running_per_key, with_previous
from calltally.operators.periods import date_range, fill_periods
from calltally.workspace import materialize


def employee_states(
    employee_calls: DataFrame, employee_updates: DataFrame
) -> DataFrame:
    """Return each employee's ``area`` and ``has_left`` states: all updates plus an initial state with a null timestamp.

    If an ID has multiple departments in ``employee_calls``, its initial state uses the minimum ``area`` value.
    """
    initial_df = (
        employee_calls.filter(isnotnull("id"))
        .groupBy("id")
        .agg(F.min("area").alias("area"), lit(False).alias("has_left"))
    )
    updates_df = employee_updates.select(
        "id", "updated_at", "update_id", "area", "has_left"
    )
    return updates_df.unionByName(initial_df, allowMissingColumns=True)


def build_department_history(
    employee_calls: DataFrame, employee_updates: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous assignment of an employee to a department.

    ``valid_from`` is null if the assignment predates the first update, and ``valid_to`` is null if it is current.
    """
    transitions_df = materialize(
        _get_transitions(employee_calls, employee_updates).drop("old_post")
    )
    return (
        running_per_key(
            transitions_df,
            "id",
            [desc_nulls_last("updated_at")],
            F.min,
            "updated_at",
            "valid_to",
        )
        .filter(isnotnull("new_post"))
        .select(
            "id", "new_post.area", col("updated_at").alias("valid_from"), "valid_to"
        )
    )


def compute_monthly_flows(
    employee_calls: DataFrame, employee_updates: DataFrame
) -> DataFrame:
    """Compute staff inflows, outflows and month-end ``headcount`` per department and UTC month.

    Every department has a row for each month from the first update to the last, including months with no changes.
    ``joiners`` counts new hires and rehires; ``leavers`` counts employees who left the company.
    """
    inflow = struct(
        col("new_post").alias("post"),
        when(isnull("old_post"), "joiners").otherwise("moved_in").alias("flow"),
    )
    outflow = struct(
        col("old_post").alias("post"),
        when(isnull("new_post"), "leavers").otherwise("moved_out").alias("flow"),
    )
    flow_counts = [
        count_if(col("flow") == flow).alias(flow)
        for flow in ("joiners", "moved_in", "moved_out", "leavers")
    ]
    net_change = col("joiners") + col("moved_in") - col("moved_out") - col("leavers")
    flows_df = materialize(
        _get_transitions(employee_calls, employee_updates)
        .select(
            utc_month_start("updated_at").alias("month"), inline(array(inflow, outflow))
        )
        .filter(isnotnull("post"))
        .groupBy("post.area", "month")
        .agg(*flow_counts)
    )
    return (
        fill_periods(
            flows_df,
            "area",
            "month",
            month_sequence(
                *date_range(employee_updates, utc_month_start("updated_at"))
            ),
        )
        # Initial employees count as joiners with a null month, which seeds the running total.
        .withColumn(
            "headcount",
            F.sum(net_change).over(
                Window.partitionBy("area").orderBy(asc_nulls_first("month"))
            ),
        ).filter(isnotnull("month"))
    )


def _get_transitions(
    employee_calls: DataFrame, employee_updates: DataFrame
) -> DataFrame:
    """Return one row for each change in an employee's assignment, from ``old_post`` to ``new_post``.

    The area is wrapped in a struct to distinguish a null department from not being employed (a null struct).
    """
    new_post = when(~col("has_left"), struct("area")).alias("new_post")
    states_df = latest_per_key(
        employee_states(employee_calls, employee_updates),
        ["id", "updated_at"],
        "update_id",
    )
    return (
        with_previous(
            materialize(states_df.select("id", "updated_at", new_post)),
            "id",
            "updated_at",
            "new_post",
        )
        .select(
            "id", "updated_at", col("previous.new_post").alias("old_post"), "new_post"
        )
        .filter(~col("new_post").eqNullSafe(col("old_post")))
    )
