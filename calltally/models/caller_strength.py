"""Estimate each caller's effect on order size, controlling for the companies they sell to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    ln,
    monotonically_increasing_id,
    try_divide,
)

from calltally.functions.numbers import as_count
from calltally.operators import HotKeys
from calltally.operators.arguments import require_positive
from calltally.operators.hot_keys import SALT
from calltally.workspace import materialize, release

#: Number of iterations between materializations of the effects. Bounds recomputation after an executor is lost.
ITERATIONS_PER_STAGE = 3


def estimate_caller_strengths(
    call_sales: DataFrame, sweeps: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Estimate each caller's ``strength``: 1.2 means orders 20% larger than the same companies place with others.

    Log quantity is modelled as the global mean plus a caller effect plus a company effect. Each of the ``sweeps``
    iterations refits the caller effects and then the company effects. ``shrinkage`` acts as a pseudo-count of
    average sales, which keeps callers with few sales close to 1.

    Sales are aggregated to one edge per caller and company. Within a stage Spark reuses the shuffled edges,
    so an iteration transfers only effects and partial sums, and only between executors.
    """
    require_positive("sweeps", sweeps)
    edges = _build_caller_company_edges(call_sales)
    (global_mean,) = edges.agg(
        coalesce(try_divide(F.sum("log_total"), F.sum("sales")), lit(0.0))
    ).first()
    hot_callers = HotKeys.find(edges, "caller_id")
    hot_companies = HotKeys.find(edges, "company")

    residual_sum = F.sum(
        col("log_total") - col("sales") * (col("effect") + global_mean)
    )
    updated_effect = (residual_sum / (F.sum("sales") + shrinkage)).alias("effect")
    with_company_effects = edges.withColumn("effect", lit(0.0))
    for iteration in range(sweeps - 1):
        caller_effects = with_company_effects.groupBy("caller_id").agg(updated_effect)
        if iteration and iteration % ITERATIONS_PER_STAGE == 0:
            caller_effects = materialize(caller_effects)
        company_effects = (
            _join_lookup(edges, caller_effects, hot_callers)
            .groupBy("company")
            .agg(updated_effect)
        )
        with_company_effects = _join_lookup(edges, company_effects, hot_companies)
    caller_effects = with_company_effects.groupBy("caller_id").agg(
        F.sum("sales").alias("sale_rows"), updated_effect
    )
    return caller_effects.select(
        "caller_id", "sale_rows", exp("effect").alias("strength")
    )


def _build_caller_company_edges(call_sales: DataFrame) -> DataFrame:
    """Aggregate ``sales`` and ``log_total`` per caller and company. Numeric company ids avoid shuffling names later."""
    sales = call_sales.select(
        "caller_id", "company", as_count("quantity").alias("quantity")
    )
    pair_totals = materialize(
        sales.filter(
            isnotnull("caller_id") & isnotnull("company") & (col("quantity") > 0)
        )
        .groupBy("caller_id", "company")
        .agg(count("*").alias("sales"), F.sum(ln("quantity")).alias("log_total"))
    )
    surrogate_key = monotonically_increasing_id().cast("decimal(18,0)")
    company_ids = materialize(
        pair_totals.select("company").distinct().withColumn("number", surrogate_key)
    )
    with_ids = _join_lookup(
        pair_totals, company_ids, HotKeys.find(pair_totals, "company")
    )
    edges = materialize(
        with_ids.select(
            "caller_id", col("number").alias("company"), "sales", "log_total"
        )
    )
    release(pair_totals, company_ids)
    return edges


def _join_lookup(edges: DataFrame, lookup: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join each edge to its caller's or company's row in ``lookup``, salting hot keys.

    Always uses a sort-merge join: a broadcast would collect all effects on the driver in every iteration.
    """
    if hot_keys.table is None:
        return edges.join(lookup.hint("merge"), hot_keys.column)
    return (
        hot_keys.deal(edges)
        .join(hot_keys.repeat(lookup).hint("merge"), [hot_keys.column, SALT])
        .drop(SALT)
    )
