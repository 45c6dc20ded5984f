"""Gap-based sessionization of time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from calltally.functions.numbers import floor_divide
from calltally.operators.arguments import require_columns, require_positive


def merge_sessions(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    gap: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing ``sum_cols``.

    An interval is a single event (``start`` equals ``end``) or an existing session, so sessions can be extended
    incrementally. Intervals that start in the same time bucket of length ``gap`` always merge, so they are aggregated
    before the shuffle. That reduces even a hot key to one row per bucket: 17,520 a year at 30 minutes.
    """
    require_columns(intervals, [key, start, end, *sum_cols])
    gap_micros = gap // timedelta(microseconds=1)
    require_positive("gap", gap_micros)
    agg_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    time_buckets = intervals.groupBy(
        key, floor_divide(unix_micros(start), gap_micros).alias("_slot")
    ).agg(*agg_exprs)

    window = Window.partitionBy(key).orderBy("_slot")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        time_buckets.withColumn(
            "_after_pause",
            unix_micros(start) - unix_micros(max_previous_end) > gap_micros,
        )
        .withColumn("_session", count_if("_after_pause").over(window))
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
