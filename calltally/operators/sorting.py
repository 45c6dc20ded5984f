"""Global sorting and row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    from_json,
    lit,
)

from calltally.operators.arguments import (
    Names,
    to_name_list,
    require_columns,
    require_positive,
)
from calltally.operators.slices import ROW_INDEX, SLICE, assign_sorted_slices


def sort_keys(
    df: DataFrame, column: str, ascending: bool, ties: Names = ()
) -> list[Column]:
    """Build sort expressions for ``column``, with null as the smallest value, then ``ties`` ascending, nulls last.

    :raises ValueError: for an unknown column.
    """
    require_columns(df, [column, *to_name_list(ties)])
    primary_sort = asc_nulls_first(column) if ascending else desc_nulls_last(column)
    return [primary_sort, *map(asc_nulls_last, to_name_list(ties))]


def sort_rows(
    df: DataFrame, column: str, ascending: bool = True, ties: Names = ()
) -> DataFrame:
    """Sort by :func:`sort_keys`. Strings are compared by code point."""
    return df.orderBy(sort_keys(df, column, ascending, ties))


def top_k(df: DataFrame, column: str, k: int, ties: Names = ()) -> DataFrame:
    """Return the ``k`` rows with the largest ``column``, in descending order. Each task emits only its local top ``k``."""
    require_positive("k", k)
    return sort_rows(df, column, ascending=False, ties=ties).limit(k)


def sort_numbered(
    df: DataFrame,
    column: str,
    ascending: bool = True,
    ties: Names = (),
    position: str = "sort_position",
) -> DataFrame:
    """Sort like :func:`sort_rows` and add a consecutive, 1-based row number as the first column.

    The slices are numbered in parallel; only one summary row per partition is collected to the driver.
    """
    sliced = assign_sorted_slices(df, sort_keys(df, column, ascending, ties))
    slice_stats = sliced.groupBy(SLICE).agg(F.min(ROW_INDEX), count("*")).collect()
    offsets = [0] * (max((row[SLICE] for row in slice_stats), default=0) + 1)
    next_position = 1
    for slice_id, first_index, row_count in sorted(slice_stats):
        offsets[slice_id] = next_position - first_index
        next_position += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col(SLICE)]
    return sliced.select(
        (col(ROW_INDEX) + offset).alias(position), *df.drop(position).columns
    )
