"""Joins on nullable or skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from calltally.operators.arguments import Names, to_name_list
from calltally.operators.hot_keys import HotKeys
from calltally.workspace import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Names, how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. The result has the key columns of ``left`` only."""
    right_keys = {key: f"_right_{key}" for key in to_name_list(keys)}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_totals(
    df: DataFrame, group_cols: Names, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, avoiding a window that would send a whole group to one task.

    The aggregates are materialized first, so Spark knows their size and broadcasts them only if they are small.
    """
    totals = df.groupBy(to_name_list(group_cols)).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return null_safe_join(df, materialize(totals), group_cols)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Names, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table of any size, salting hot values of the first join key.

    Spark's adaptive skew join applies only if both sides come directly from a shuffle. That rules
    out the most common case here: a lookup table that was just aggregated by the join key.
    """
    skewed_key, *extra_keys = to_name_list(keys)
    return HotKeys.find(df, skewed_key).join(df, lookup, how, extra_keys)
