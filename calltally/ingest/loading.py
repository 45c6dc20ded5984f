"""Load raw CSV lines into a table, parsing each line with the header of its own file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from calltally.functions.csv_fields import field_value, split_fields
from calltally.ingest.feeds import Feed
from calltally.ingest.lines import HEADER_LINE, parse_headers, has_required_columns
from calltally.operators import salted_join
from calltally.sinks import Screened, write_screened


def parse_feed(csv_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's valid data lines into ``file_id``, ``line_no`` and the feed's columns as strings.

    Missing and empty fields are null, and extra fields are dropped.
    """
    return (
        validate_lines(csv_lines, feed)
        .filter(isnull("reason"))
        .select("file_id", "line_no", *feed.columns)
    )


def load_feed(csv_lines: DataFrame, feed: Feed, output_dir: str) -> Screened:
    """Overwrite the feed's table and its quarantine in ``output_dir``, in one pass over the lines.

    The table is the output of :func:`parse_feed` with its numeric columns parsed. An unparseable number becomes null
    and is counted in ``unreadable_fields``; its row is kept.

    The quarantine holds ``file_id``, ``line_no``, ``line_text`` and a ``reason``: ``broken_line``, or for
    every line of a rejected file ``missing_header``, ``broken_header`` or ``missing_column``.
    """
    numeric_cols = {name: parse(name) for name, parse in feed.numbers.items()}
    errors = [
        (isnotnull(name) & parsed.isNull()).cast("int")
        for name, parsed in numeric_cols.items()
    ]
    is_rejected = isnotnull("reason")
    typed_lines = validate_lines(csv_lines, feed).withColumns(
        {
            **numeric_cols,
            "unreadable_fields": sum(errors, lit(0)),
            "line_text": when(is_rejected, col("line_text")),
        }
    )
    accepted, quarantine = write_screened(typed_lines, is_rejected, output_dir)
    quarantine_cols = ["line_text", "reason"]
    return Screened(
        accepted.drop(*quarantine_cols),
        quarantine.select("file_id", "line_no", *quarantine_cols),
    )


def validate_lines(csv_lines: DataFrame, feed: Feed) -> DataFrame:
    """Return valid data lines with their parsed values, and rejected lines with a ``reason``."""
    lines = csv_lines.filter(col("feed") == feed.name)
    header_status = when(isnull("names"), "broken_header").when(
        has_required_columns(feed.needed), "usable"
    )
    layouts = parse_headers(lines).select(
        "file_id",
        header_status.otherwise("missing_column").alias("verdict"),
        array(
            *(array_position("names", name).cast("int") - 1 for name in feed.columns)
        ).alias("positions"),
    )
    lines_with_layout = salted_join(
        lines.select("file_id", "line_no", "line_text"), layouts, "file_id", "left"
    )

    has_valid_header = col("verdict").eqNullSafe("usable")
    is_data_line = (col("line_no") != HEADER_LINE) & (col("line_text") != "")
    # Wrap the split in a generator so it is evaluated once. Otherwise each downstream filter would repeat it.
    fields = explode(array(when(has_valid_header, split_fields(col("line_text")))))
    header_error = coalesce("verdict", lit("missing_header"))
    reason = when(~has_valid_header, header_error).when(isnull("fields"), "broken_line")
    values = [
        field_value(get("fields", col("positions")[i])).alias(name)
        for i, name in enumerate(feed.columns)
    ]
    return (
        lines_with_layout.filter(is_data_line | ~has_valid_header)
        .withColumn("fields", fields)
        .select("file_id", "line_no", *values, "line_text", reason.alias("reason"))
    )
