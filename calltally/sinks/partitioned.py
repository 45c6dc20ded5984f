"""Parquet tables partitioned by one column to enable partition pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. Empty strings in ``partition_col`` are read back as null.

    Rebalancing splits large partitions across tasks and writes each small partition as a single file.
    """
    writer = (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
