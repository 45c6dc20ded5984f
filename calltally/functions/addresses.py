"""Parsing of Dutch addresses in the formats ``1234 AB, Place`` and ``Street 5, 1234 AB, Place``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_extract,
    regexp_substr,
    substring,
    translate,
    trim,
    upper,
    when,
)

#: Matches a Dutch postcode anywhere in a string: four digits, optional whitespace and two uppercase letters.
POSTCODE = r"[0-9]{4}\s?[A-Z]{2}"

#: Matches the first comma-separated segment containing only a postcode, plus the adjacent segments.
#: Groups: 1 the previous segment and its comma, 2 the digits, 3 the letters, 4 the comma and the next segment.
_ADDRESS_PATTERN = r"(?<![^,])([^,]*+,)?? *+([0-9]{4}) *+([A-Za-z]{2}) *+(,[^,]*+|\z)"


def postcode_district(address: Column | str) -> Column:
    """Extract the first two digits of the leftmost postcode, or null if there is none."""
    return substring(regexp_substr(address, lit(POSTCODE)), 1, 2)


def parse_address(address: Column | str) -> list[Column]:
    """Parse an address into ``street``, ``postcode`` (as ``1234 AB``) and ``place``; missing parts are null.

    Mailing labels need more accurate matching than :data:`POSTCODE`: lowercase postcodes are accepted, and
    a house number such as ``1204 II`` within the street is not mistaken for a postcode.
    """
    street, digits, letters, place = (
        regexp_extract(address, _ADDRESS_PATTERN, n) for n in range(1, 5)
    )

    def clean_segment(segment: Column) -> Column:
        return when(segment != "", trim(translate(segment, ",", "")))

    return [
        clean_segment(street).alias("street"),
        when(digits != "", concat_ws(" ", digits, upper(letters))).alias("postcode"),
        clean_segment(place).alias("place"),
    ]
