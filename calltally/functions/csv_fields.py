"""Strict field parsing for raw CSV lines.

Spark's CSV reader guesses how to recover from a stray or unclosed quote, which shifts values into the
wrong columns. This module enforces a strict format so that malformed lines can be quarantined: a
field either contains no double quotes or is fully enclosed in them, in which case a backslash
escapes a quote or a backslash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"\\]++|\\.)*+"|[^",]*+)'
_WELL_FORMED_LINE = rf"(?s)\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf"(?s)({_FIELD}),"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes; null if the line is malformed."""
    quoted_split = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), quoted_split
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`; null if the result is empty."""
    unquoted = regexp_replace(
        substring(field, 2, length(field) - 2), r'\\(["\\])', "$1"
    )
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )
