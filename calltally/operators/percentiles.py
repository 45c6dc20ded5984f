"""Exact percentiles for groups of any size. Spark's built-ins collect all distinct values of a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from calltally.operators.arguments import Names, to_name_list, require_columns
from calltally.operators.joins import with_group_totals
from calltally.operators.running import running_in_groups


def exact_percentiles(
    df: DataFrame, group_cols: Names, column: str, **percentiles: int
) -> DataFrame:
    """Compute the named nearest-rank ``percentiles`` (0 to 100) of ``column`` for each group, ignoring nulls."""
    group_cols = to_name_list(group_cols)
    require_columns(df, [*group_cols, column])
    value_counts = (
        df.filter(isnotnull(column))
        .groupBy(*group_cols, column)
        .agg(count("*").alias("_rows"))
    )
    running_counts = running_in_groups(
        value_counts, group_cols, [column], F.sum, "_rows", "_below"
    )
    cumulative_count = coalesce("_below", lit(0)) + col("_rows")
    percentile_exprs = [
        F.min(
            when(100 * cumulative_count >= percentile * col("_all"), col(column))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        with_group_totals(running_counts, group_cols, _all=F.sum("_rows"))
        .groupBy(group_cols)
        .agg(*percentile_exprs)
    )
