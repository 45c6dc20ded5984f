"""Running aggregates over the preceding rows of a group, for groups of any size.

Summing the preceding values gives a running total. Taking the maximum of a struct that starts with the
sort columns gives the previous row (lag), or the last known state if some rows have none (forward fill).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnotnull, struct

from calltally.operators.arguments import Names, to_name_list, require_columns
from calltally.operators.hot_keys import SALT_BUCKETS, HotKeys
from calltally.operators.slices import ROW_INDEX, SLICE, assign_sorted_slices

#: ``F.sum``, ``F.min`` or ``F.max``: an aggregate that can be reapplied to combine its partial results.
Aggregate = Callable[[str], Column]


def running_in_groups(
    rows: DataFrame,
    groups: Names,
    order: Sequence[Column | str],
    aggregate: Aggregate,
    source: str,
    target: str,
) -> DataFrame:
    """Add ``target``, the ``aggregate`` of ``source`` over the group's preceding rows; null for the first row.

    The rows are range-partitioned into evenly sized slices. When a group continues into another slice, a
    carry-over row with the aggregate of its preceding slices is prepended, so no window is larger than a slice.
    """
    groups = to_name_list(groups)
    require_columns(rows, [*groups, source])
    sliced = assign_sorted_slices(rows, [*groups, *order])
    carry_over = (
        sliced.groupBy(SLICE, *groups)
        .agg(aggregate(source).alias(source))
        .withColumn(
            source, aggregate(source).over(_preceding_rows_window(groups, [SLICE]))
        )
        .filter(isnotnull(source))
    )
    return (
        sliced.unionByName(carry_over, allowMissingColumns=True)
        .withColumn(
            target,
            aggregate(source).over(
                _preceding_rows_window([SLICE, *groups], [asc_nulls_first(ROW_INDEX)])
            ),
        )
        .filter(isnotnull(ROW_INDEX))
        .drop(SLICE, ROW_INDEX)
    )


def running_per_key(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    aggregate: Aggregate,
    source: str,
    target: str,
) -> DataFrame:
    """Like :func:`running_in_groups`, for many small groups and a few large ones. Only hot keys are sliced.

    ``rows`` is read more than once, so it should come directly from a table.
    """
    require_columns(rows, [key, source])
    hot_keys = HotKeys.find(rows, key)
    running_value = aggregate(source).over(_preceding_rows_window([key], order))
    if hot_keys.table is None:
        return rows.withColumn(target, running_value)
    annotated = hot_keys.with_pieces(rows)
    is_hot = col(SALT_BUCKETS) > 1
    hot_result = running_in_groups(
        annotated.filter(is_hot).drop(SALT_BUCKETS),
        key,
        order,
        aggregate,
        source,
        target,
    )
    return (
        annotated.filter(~is_hot)
        .drop(SALT_BUCKETS)
        .withColumn(target, running_value)
        .unionByName(hot_result)
    )


def with_previous(
    rows: DataFrame, key: str, order: Names, columns: Names, target: str = "previous"
) -> DataFrame:
    """Add the struct ``target`` with the ``order`` and ``columns`` of the key's previous row; nulls sort first."""
    order = to_name_list(order)
    require_columns(rows, [*order, *to_name_list(columns)])
    with_struct = rows.withColumn("_row", struct(*order, *to_name_list(columns)))
    return running_per_key(with_struct, key, order, F.max, "_row", target).drop("_row")


def _preceding_rows_window(
    groups: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
