"""CSV writers. Every file includes a header, and every write overwrites the output directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count

from calltally.sources.csv_files import LOSSLESS, read_csv

log = logging.getLogger(__name__)


def _build_writer(df: DataFrame, escape: str = LOSSLESS.escape) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        header=True,
        escape=escape,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=0,
        partitionOverwriteMode="static",
    )


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    order: Sequence[Column | str] = (),
    escape: str = LOSSLESS.escape,
) -> int:
    """Write ``df`` losslessly as CSV and return the row count. An empty DataFrame produces a header-only file.

    :param single_file: write a single file regardless of size. The rows are still computed in parallel, and one
        task streams them to the file.
    :param order: the columns to sort by within each file.
    """
    if single_file:
        df = df.repartition(1)
    if order:
        df = df.sortWithinPartitions(*order)
    observation = Observation()
    _build_writer(df.observe(observation, count("*").alias("rows")), escape).csv(path)
    log.info("Wrote %s", path)
    return observation.get["rows"]


def write_csv_per_value(
    df: DataFrame, path: str, partition_col: str, order: Sequence[Column | str] = ()
) -> None:
    """Write one file per partition under ``<path>/<partition_col>=<value>``, for reports with small partitions."""
    _build_writer(
        df.repartition(partition_col).sortWithinPartitions(partition_col, *order)
    ).partitionBy(partition_col).csv(path)
    log.info("Wrote %s by %s", path, partition_col)


def publish_report(
    df: DataFrame, path: str, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Write a report as a single CSV file and read it back."""
    write_csv(df, path, single_file=True, order=order)
    return read_csv(df.sparkSession, path, df.schema, LOSSLESS)
