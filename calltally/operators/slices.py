"""Range partitioning of data into sorted, evenly sized partitions, called slices.

A window sends a whole group to one task. Order-dependent operators that must support groups
of any size work on slices instead, and propagate only a summary of each slice to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from calltally.session import get_shuffle_partitions
from calltally.workspace import materialize

SLICE = "_slice"
ROW_INDEX = "_serial"
_SOURCE_PARTITION = "_origin"


def assign_sorted_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``SLICE``, the range partition id in sort order, and ``ROW_INDEX``, which is consecutive within a slice.

    The source partition id is the last range key, so even a long run of equal rows can be split. The partition
    count is fixed, or Spark would coalesce such a run again because of its small compressed size. The result is
    materialized because Spark resamples the range bounds on each execution, and all readers must see the same ones.
    """
    sorted_df = (
        df.withColumn(_SOURCE_PARTITION, spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *order, _SOURCE_PARTITION
        )
        .drop(_SOURCE_PARTITION)
        .sortWithinPartitions(*order)
    )
    return materialize(
        sorted_df.withColumns(
            {SLICE: spark_partition_id(), ROW_INDEX: monotonically_increasing_id()}
        )
    )
