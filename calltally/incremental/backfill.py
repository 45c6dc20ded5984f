"""Batched backfill of historical data, so that an interruption loses only the current batch."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from calltally.operators.arguments import require_columns, require_positive


def split_into_time_batches(
    df: DataFrame, time_col: str, count: int = 3
) -> Iterator[tuple[DataFrame, str]]:
    """Split ``df`` into ``count`` equal intervals of the non-null column ``time_col``, oldest first.

    Each batch is yielded with a name built from its interval and an order-independent digest of all rows in
    ``df``. A restart on the same data produces the same names, while different data produces new ones.
    """
    require_columns(df, [time_col])
    require_positive("count", count)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28,0)")
    first, last, digest = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col)), F.sum(row_hash)
    ).first()
    if first is None:
        return
    bounds = sorted(
        {first + (last + 1 - first) * step // count for step in range(count + 1)}
    )
    for start, stop in zip(bounds, bounds[1:]):
        in_interval = col(time_col).between(
            timestamp_micros(lit(start)), timestamp_micros(lit(stop - 1))
        )
        yield df.filter(
            in_interval
        ), f"{time_col} {start} to {stop} of delivery {digest}"
