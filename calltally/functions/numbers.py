"""Numeric parsing, arithmetic and formatting.

Counts and monetary amounts arrive as strings. A value is valid if it is a plain number with an optional sign
and surrounding spaces; anything else (``n/a``, ``12,5``, ``1e3``) parses to null and never raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    format_number,
    lit,
    try_divide,
    when,
)

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def _parse_number(column: Column | str, digits_pattern: str, data_type: str) -> Column:
    text = col(column) if isinstance(column, str) else column
    return when(text.rlike(rf"\A *[+-]?{digits_pattern} *\z"), text.try_cast(data_type))


def as_count(column: Column | str) -> Column:
    """Parse an integer of up to nine digits as ``bigint``."""
    return _parse_number(column, "[0-9]{1,9}", "bigint")


def as_age(column: Column | str) -> Column:
    """Parse an age in years as ``int``, using the same rules as :func:`as_count`."""
    return _parse_number(column, "[0-9]{1,9}", "int")


def as_id(column: Column | str, max_digits: int = 18) -> Column:
    """Parse an identifier as ``bigint``, so that ``04`` and ``4`` compare equal."""
    return _parse_number(column, f"[0-9]{{1,{max_digits}}}", "bigint")


def as_money(column: Column | str) -> Column:
    """Parse an amount with up to nine integer digits and two decimal places as an exact decimal."""
    return _parse_number(column, r"[0-9]{1,9}(?:\.[0-9]{1,2})?", MONEY)


def count_or_zero(column: Column | str) -> Column:
    """Parse like :func:`as_count`, but default to 0 so that missing values sum to 0 instead of null."""
    return coalesce(as_count(column), lit(0))


def to_cents(column: str) -> Column:
    """Convert a column parsed by :func:`as_money` to cents, as a decimal so that sums and products stay exact."""
    return (col(column) * 100).cast("decimal(11,0)")


def truncate_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero; ``/`` would lose precision on large numbers."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide like :func:`truncate_divide`, but round toward negative infinity."""
    return truncate_divide(dividend, divisor) - (dividend % divisor < 0).cast("int")


def format_money(amount: Column | str) -> Column:
    """Format as whole units with thousands separators, rounding half to even: 1234.50 becomes ``1,234``."""
    # Round before formatting so that -0.40 is not rendered as "-0".
    return format_number(bround(amount, 0), 0)


def integer_percentage(part: Column | str, total: Column | str) -> Column:
    """Compute ``part / total * 100`` as a double and truncate toward zero; null if undefined or on ``int`` overflow."""
    return (try_divide(part, total) * 100).try_cast("int")
