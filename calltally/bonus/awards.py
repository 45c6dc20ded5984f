"""Bonus candidates and payouts per department.

Each employee is evaluated on their summed call counts and the maximum sales amount recorded for their id.
A success rate is valid only with at least one call and no more successes than calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from calltally.functions.numbers import MONEY, to_cents, truncate_divide
from calltally.operators import running_in_groups, with_group_totals
from calltally.pairing import call_totals, max_sales_amounts


def select_bonus_candidates(
    employee_calls: DataFrame, employee_sales: DataFrame, min_calls: int = 1
) -> DataFrame:
    """Return the employees on each department's Pareto frontier of success rate and sales amount.

    The result contains the top employee under any weighting of the two metrics. Raise ``min_calls``
    to exclude success rates based on small samples.

    To avoid pairwise comparisons, rows are ordered by descending rate and checked against the running maximum amount.
    """
    employees = (
        _join_calls_and_amounts(employee_calls, employee_sales)
        .filter(_has_valid_success_rate() & (col("made") >= min_calls))
        .select(
            "area",
            "id",
            (col("successful") / col("made")).alias("success_rate"),
            "sales_amount",
        )
    )
    scored = employees.withColumn("merit", struct("sales_amount", "success_rate"))
    sort_order = [desc("success_rate"), desc("sales_amount")]
    return (
        running_in_groups(scored, "area", sort_order, F.max, "merit", "best_before")
        .filter(isnull("best_before") | (col("best_before") <= col("merit")))
        .select(employees.columns)
    )


def compute_bonus_payouts(
    employee_calls: DataFrame,
    employee_sales: DataFrame,
    threshold_percent: int = 75,
    pool_percent: int = 1,
) -> DataFrame:
    """Allocate each department's bonus pool to employees whose success rate exceeds ``threshold_percent``.

    The ``pool`` is ``pool_percent`` of all sales amounts in the department, regardless of call counts, floored at zero.
    Each ``bonus`` is proportional to the sales amount. Rounding shares individually would change their total, so the
    cumulative sum is rounded: every bonus is within a cent of its exact value, and the bonuses sum exactly to the pool.
    """
    is_eligible = _has_valid_success_rate() & (
        100 * col("successful") > threshold_percent * col("made")
    )
    eligible_cents = when(
        is_eligible & (col("sales_amount") > 0), to_cents("sales_amount")
    ).alias("claim")
    employees = _join_calls_and_amounts(employee_calls, employee_sales).select(
        "area", "id", "sales_amount", eligible_cents
    )
    with_totals = with_group_totals(
        running_in_groups(employees, "area", ["id"], F.sum, "claim", "claims_before"),
        "area",
        pool=greatest(
            truncate_divide(F.sum(to_cents("sales_amount")) * pool_percent + 50, 100),
            lit(0),
        ),
        claims=F.sum("claim"),
    )
    preceding_cents = coalesce("claims_before", lit(0))
    paid_before = truncate_divide(col("pool") * preceding_cents, col("claims"))
    paid_after = truncate_divide(
        col("pool") * (preceding_cents + col("claim")), col("claims")
    )
    cents = {"pool": col("pool"), "bonus": paid_after - paid_before}
    money_columns = [
        (value.cast("decimal(20,0)") / 100).cast(MONEY).alias(name)
        for name, value in cents.items()
    ]
    return with_totals.filter(isnotnull("claim")).select(
        "area", "id", "sales_amount", *money_columns
    )


def _join_calls_and_amounts(
    employee_calls: DataFrame, employee_sales: DataFrame
) -> DataFrame:
    return (
        call_totals(employee_calls)
        .join(max_sales_amounts(employee_sales), "id")
        .filter(isnotnull("sales_amount"))
    )


def _has_valid_success_rate() -> Column:
    return (col("made") > 0) & col("successful").between(0, col("made"))
