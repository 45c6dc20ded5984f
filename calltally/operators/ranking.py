"""Ranking and deduplication within groups. Null keys form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, row_number

from calltally.operators.arguments import (
    Names,
    to_name_list,
    require_columns,
    require_positive,
)
from calltally.operators.joins import null_safe_join
from calltally.operators.slices import ROW_INDEX, SLICE, assign_sorted_slices
from calltally.operators.sorting import sort_keys
from calltally.workspace import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Names, order_col: str, n: int, ties: Names = ()
) -> DataFrame:
    """Return the ``n`` rows with the largest ``order_col`` in each group, with a 1-based ``rank`` column.

    Ties are broken by ``ties``, ascending; nulls sort last. Each task keeps only its local
    top ``n`` per group before the shuffle, so this is safe for groups of any size.

    :raises ValueError: for an unknown column, or if ``n`` is not a positive integer.
    """
    require_columns(df, to_name_list(group_cols))
    require_positive("n", n)
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold, Spark does not apply the window group limit before the shuffle.
        ranked = rank_in_groups(df, group_cols, order_col, ties)
    else:
        window = Window.partitionBy(to_name_list(group_cols)).orderBy(
            sort_keys(df, order_col, False, ties)
        )
        ranked = df.withColumn("rank", row_number().over(window))
    return ranked.filter(col("rank") <= n).withColumn(
        "rank", col("rank").cast("bigint")
    )


def rank_in_groups(
    df: DataFrame,
    group_cols: Names,
    order_col: str,
    ties: Names = (),
    ascending: bool = False,
) -> DataFrame:
    """Add ``rank``, a 1-based row number within each group, ordered by ``order_col`` (descending by default).

    A large group spans many slices (sorted range partitions). A row's rank is its position in its slice plus
    the group's row count in preceding slices, so no task has to hold a whole group.
    """
    group_cols = to_name_list(group_cols)
    require_columns(df, group_cols)
    sliced = assign_sorted_slices(
        df, [*group_cols, *sort_keys(df, order_col, ascending, ties)]
    )
    slice_stats = sliced.groupBy(SLICE, *group_cols).agg(
        F.max(ROW_INDEX).alias("_last"), count("*").alias("_rows")
    )
    last_row_rank = F.sum("_rows").over(Window.partitionBy(group_cols).orderBy(SLICE))
    offsets = materialize(
        slice_stats.select(
            SLICE, *group_cols, (last_row_rank - col("_last")).alias("_shift")
        )
    )
    ranked = null_safe_join(sliced, offsets, [SLICE, *group_cols]).withColumn(
        "rank", col(ROW_INDEX) + col("_shift")
    )
    return ranked.drop(SLICE, ROW_INDEX, "_shift")


def latest_per_key(df: DataFrame, keys: Names, version_cols: Names) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Tasks drop older rows before the shuffle."""
    require_columns(df, [*to_name_list(keys), *to_name_list(version_cols)])
    window = Window.partitionBy(to_name_list(keys)).orderBy(
        *map(desc_nulls_last, to_name_list(version_cols))
    )
    return (
        df.withColumn("_age", row_number().over(window))
        .filter(col("_age") == 1)
        .drop("_age")
    )
