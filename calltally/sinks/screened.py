"""Accepted and quarantine tables, written as separate partitions in a single pass over the input::

<path>/destination=accepted/
<path>/destination=quarantine/
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


class Screened(NamedTuple):
    accepted: DataFrame
    quarantine: DataFrame

    @classmethod
    def split(cls, df: DataFrame) -> Screened:
        return cls(
            *(
                df.filter(col("destination") == dest).drop("destination")
                for dest in (ACCEPTED, QUARANTINE)
            )
        )


def write_screened(df: DataFrame, is_rejected: Column, path: str) -> Screened:
    """Overwrite the accepted and quarantine tables at ``path`` and read them back."""
    routed_df = _with_destination(df, is_rejected)
    routed_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "destination"
    )
    return Screened.split(df.sparkSession.read.schema(routed_df.schema).parquet(path))


def append_with_quarantine(
    df: DataFrame, is_rejected: Column, path: str, batch_id: int, by: Sequence[str] = ()
) -> None:
    """Append a batch to both tables, partitioned by ``batch_id``. Rerunning a batch overwrites only its partitions.

    :param by: additional partition columns, placed before ``batch_id``.
    """
    routed_df = (
        _with_destination(df, is_rejected)
        .withColumn("batch_id", lit(batch_id))
        .hint("rebalance", "destination", *by)
    )
    partition_cols = ["destination", *by, "batch_id"]
    routed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_cols
    )


def _with_destination(df: DataFrame, is_rejected: Column) -> DataFrame:
    return df.withColumn(
        "destination", when(is_rejected, QUARANTINE).otherwise(ACCEPTED)
    )
