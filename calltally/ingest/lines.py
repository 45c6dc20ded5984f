"""Read input files as ``csv_lines`` rows, the format used for validation and loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    lit,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

from calltally.functions.csv_fields import field_value, split_fields
from calltally.operators import rank_in_groups
from calltally.sources.csv_files import require_path

HEADER_LINE = 1


def read_lines(spark: SparkSession, path: str, feed_name: str) -> DataFrame:
    """Read the text files at ``path`` and number their lines. Large files are split across tasks.

    ``file_id`` is a hash of the file's path, which is kept in the extra column ``file_path``.
    """
    require_path(spark, path)
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("order_in_block"),
        col("value").alias("line_text"),
    )
    numbered_lines = rank_in_groups(
        lines, "file_path", "file_block_start", "order_in_block", ascending=True
    )
    return numbered_lines.select(
        xxhash64("file_path").alias("file_id"),
        col("rank").alias("line_no"),
        lit(feed_name).alias("feed"),
        "line_text",
        "file_path",
    )


def parse_headers(csv_lines: DataFrame) -> DataFrame:
    """Return ``feed``, ``file_id`` and the column ``names`` (null if malformed) of each file with a header."""
    column_names = transform(split_fields(col("line_text")), field_value)
    return csv_lines.filter(col("line_no") == HEADER_LINE).select(
        "feed", "file_id", column_names.alias("names")
    )


def has_required_columns(required_columns: list[str]) -> Column:
    """Check whether a :func:`parse_headers` row contains every required column; null for a malformed header."""
    return array_size(array_except(lit(required_columns), "names")) == 0
