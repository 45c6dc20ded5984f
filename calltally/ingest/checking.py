"""Data quality checks to run on each input file before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, size, when

from calltally.functions.csv_fields import split_fields
from calltally.ingest.feeds import FEEDS, Feed
from calltally.ingest.lines import HEADER_LINE, parse_headers, has_required_columns


def validate_files(csv_lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate each file's header and count its empty, malformed, short, long and valid data lines.

    The five counts are null if the header is invalid. The header of an unknown feed is always invalid.
    Lines are aggregated by field count before the join to their header, so no line text is shuffled.
    """
    line = col("line_text")
    field_count = col("width")
    header_field_count = col("header_width")
    line_counts = csv_lines.groupBy(
        "feed",
        "file_id",
        when(line == "", 0).otherwise(array_size(split_fields(line))).alias("width"),
    ).agg(count_if(col("line_no") != HEADER_LINE).alias("lines"))

    is_valid = coalesce(
        *(
            when(col("feed") == feed.name, has_required_columns(feed.needed))
            for feed in feeds
        )
    )
    headers = parse_headers(csv_lines).select(
        "feed", "file_id", when(is_valid, size("names")).alias("header_width")
    )
    categories = {
        "empty_lines": field_count == 0,
        "broken_lines": field_count.isNull(),
        "short_lines": (field_count > 0) & (field_count < header_field_count),
        "long_lines": field_count > header_field_count,
        "good_lines": field_count == header_field_count,
    }
    header_ok = header_field_count.isNotNull()
    category_counts = [
        F.sum(when(header_ok, when(condition, col("lines")).otherwise(0))).alias(name)
        for name, condition in categories.items()
    ]
    return (
        line_counts.join(headers, ["feed", "file_id"], "left")
        .groupBy("feed", "file_id", header_ok.alias("header_ok"))
        .agg(F.sum("lines").alias("data_lines"), *category_counts)
    )
