"""Point-in-time filtering of training data for predictive models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from calltally.functions.dates import MICROS_PER_DAY


def utc_day_start(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_micros(lit((day - date(1970, 1, 1)).days * MICROS_PER_DAY))


def filter_sales_before(
    call_sales: DataFrame, cutoff: date, required_columns: Sequence[str]
) -> DataFrame:
    """Return sales made before the UTC date ``cutoff`` that have no nulls in ``required_columns``."""
    return call_sales.filter(col("sold_at") < utc_day_start(cutoff)).dropna(
        subset=list(required_columns)
    )
