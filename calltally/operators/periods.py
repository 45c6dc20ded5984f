"""Gap filling for time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit

from calltally.operators.arguments import Names, to_name_list, require_columns


def date_range(df: DataFrame, date_col: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum of ``date_col`` as date literals, which are null if there are no dates."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return lit(min_date).cast("date"), lit(max_date).cast("date")


def fill_periods(
    totals: DataFrame, group_cols: Names, period_col: str, calendar: Column
) -> DataFrame:
    """Add a zero-filled row for every period in the ``calendar`` array that a group is missing.

    All non-key columns must be numeric. ``calendar`` may depend on the group's keys. ``totals`` is read twice, so
    it should be materialized.
    """
    keys = [*to_name_list(group_cols), period_col]
    require_columns(totals, keys)
    measures = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in totals.columns
        if name not in keys
    ]
    date_spine = (
        totals.select(to_name_list(group_cols))
        .distinct()
        .withColumn(period_col, explode(calendar))
    )
    return (
        totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(keys)
        .agg(*measures)
    )
