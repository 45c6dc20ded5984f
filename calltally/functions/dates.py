"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    month,
    months_between,
    pmod,
    sequence,
    transform,
    trunc,
    unix_micros,
    year,
)

from calltally.functions.numbers import floor_divide

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(utc_date(timestamp), "month")


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(utc_date(timestamp), "week")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2025-01-31T23:00:00.000000Z``."""
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_DAY))
    seconds = floor_divide(micros, 1_000_000)
    time_parts = [
        floor_divide(seconds, 3600),
        floor_divide(seconds, 60) % 60,
        seconds % 60,
        micros % 1_000_000,
    ]
    return concat(
        utc_date(timestamp).cast("string"),
        format_string("T%02d:%02d:%02d.%06dZ", *time_parts),
    )


def month_number(day: Column | str) -> Column:
    """Return a date's month as a ``yyyyMM`` integer, e.g. 202503."""
    return year(day) * 100 + month(day)


def month_sequence(first_month: Column, last_month: Column) -> Column:
    """Return an array of month start dates between two month start dates, inclusive."""
    offsets = sequence(lit(0), months_between(last_month, first_month).cast("int"))
    return transform(offsets, lambda offset: add_months(first_month, offset))


def start_of_next_month(day: date) -> Column:
    """Return the UTC timestamp at the start of the month after ``day``."""
    return lit(
        datetime(day.year + day.month // 12, day.month % 12 + 1, 1, tzinfo=timezone.utc)
    )
