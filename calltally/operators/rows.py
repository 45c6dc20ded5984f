"""Row-level transformations that need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from calltally.operators.arguments import require_columns


def filter_in_list(df: DataFrame, column: str, values: list) -> DataFrame:
    """Keep the rows whose ``column`` equals one of ``values`` exactly.

    Null never matches and an empty list returns no rows. The predicate is pushed down to the file scan.

    :raises ValueError: for an unknown column, or if ``values`` is not a list.
    """
    require_columns(df, [column])
    if not isinstance(values, list):
        raise ValueError(f"values must be a list, not {type(values).__name__}.")
    return df.filter(col(column).isin(values))


def extract_pattern(
    df: DataFrame, source: str, target: str, pattern: str, group: int = 0
) -> DataFrame:
    """Add the column ``target`` with the leftmost match of a Java regular expression in ``source``.

    The value is an empty string if there is no match, and null if the source is null.

    :param group: the capturing group to extract; 0 is the whole match.
    :raises ValueError: for an unknown source column.
    """
    require_columns(df, [source])
    return df.withColumn(target, regexp_extract(source, pattern, group))
