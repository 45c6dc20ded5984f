"""Exactly-once ingestion of the sales stream."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    from_json,
    isnull,
    lit,
    unix_micros,
    when,
)

from calltally.files import FileSystemClient
from calltally.functions.dates import month_number, utc_date
from calltally.functions.numbers import as_age, as_count
from calltally.operators import latest_per_key
from calltally.sinks.screened import Screened, append_with_quarantine
from calltally.sources.schemas import create_empty_df
from calltally.streaming.job import StreamJob

#: Maps (month number, day of month) to the earliest and latest arrival time in epoch microseconds.
ArrivalDays = dict[tuple[int, int], tuple[int, int]]

_DELIVERY_KEY = ["sale_id", "received_at"]
_RAW_TEXT_COLUMNS = {"raw_quantity": "quantity", "raw_age": "age"}
_STORED_SCHEMA = """
    sale_id bigint, received_at timestamp, caller_id bigint, company string, country string, product_sold string,
    quantity bigint, age int, sold_at timestamp, raw_quantity string, raw_age string,
    destination string, received_month int, received_days string, batch_id bigint
"""


class SalesLanding(StreamJob):
    """Appends each delivery once to a typed table, or quarantines it if it has no caller or no valid quantity.

    Duplicates are dropped however late they arrive, while later deliveries of the same sale are kept. Deduplicating
    against the output tables avoids an unbounded state store. A duplicate has the same ``received_at`` as its
    original, so each batch reads only the keys within its own arrival time ranges.

    Each batch writes one partition per range of consecutive days in a month: a single day when the stream is up to
    date, and a whole month during a backfill, which avoids writing a small file per day.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        received_date = utc_date("received_at")
        return stream_df.withColumns(
            {
                "received_month": month_number(received_date),
                "day": dayofmonth(received_date),
            }
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days = get_arrival_days(batch_df)
        if not days:
            return
        existing_df = self.possible_originals(days).filter(col("batch_id") < batch_id)
        is_invalid = isnull("caller_id") | isnull("quantity")
        new_df = (
            latest_per_key(batch_df, _DELIVERY_KEY, "received_at")
            .join(existing_df, _DELIVERY_KEY, "left_anti")
            .withColumnsRenamed({name: raw for raw, name in _RAW_TEXT_COLUMNS.items()})
            .withColumns(
                {"quantity": as_count("raw_quantity"), "age": as_age("raw_age")}
            )
            .withColumns({raw: when(is_invalid, col(raw)) for raw in _RAW_TEXT_COLUMNS})
            .withColumn("received_days", _consecutive_day_range(days))
            .drop("day")
        )
        append_with_quarantine(
            new_df,
            is_invalid,
            f"{self.folder}/sales",
            batch_id,
            by=["received_month", "received_days"],
        )

    def read(self) -> DataFrame:
        """Read both accepted and quarantined rows, distinguished by ``destination``."""
        return self._stored(self._folders()).drop(
            *_RAW_TEXT_COLUMNS, "received_month", "received_days", "batch_id"
        )

    def tables(self) -> Screened:
        """Return the accepted and quarantined sales; quarantined rows keep their raw quantity and age strings."""
        accepted_df, quarantine_df = Screened.split(self._stored(self._folders()))
        return Screened(accepted_df.drop(*_RAW_TEXT_COLUMNS), quarantine_df)

    def possible_originals(self, days: ArrivalDays) -> DataFrame:
        """Read stored rows received in the given time ranges, pruning other partitions before listing their files."""

        def overlaps(folder: str) -> bool:
            month, first, last = map(
                int, re.search(r"=(\d+)/received_days=(\d+)-(\d+)$", folder).groups()
            )
            return any((month, day) in days for day in range(first, last + 1))

        months = ",".join({str(month) for month, _ in days})
        folders = filter(
            overlaps, self._folders(f"/received_month={{{months}}}/received_days=*")
        )
        predicates = (
            f"received_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            for start, end in days.values()
        )
        return self._stored(list(folders)).filter(" OR ".join(predicates))

    def _folders(self, pattern: str = "") -> list[str]:
        return FileSystemClient(self.spark).glob(
            f"{self.folder}/sales/destination=*{pattern}"
        )

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, _STORED_SCHEMA)
        return (
            self.spark.read.schema(_STORED_SCHEMA)
            .option("basePath", f"{self.folder}/sales")
            .parquet(*folders)
        )


def get_arrival_days(df: DataFrame) -> ArrivalDays:
    received_micros = unix_micros("received_at")
    ranges_df = df.groupBy("received_month", "day").agg(
        F.min(received_micros), F.max(received_micros)
    )
    return {
        (month, day): (first, last) for month, day, first, last in ranges_df.collect()
    }


def _consecutive_day_range(days: ArrivalDays) -> Column:
    """Return a column with the range of consecutive ``days`` that contains each row's day, such as ``2-9``."""
    day_ranges = {}
    for month, day in days:
        first = last = day
        while (month, first - 1) in days:
            first -= 1
        while (month, last + 1) in days:
            last += 1
        day_ranges.setdefault(month, [None] * 32)[day] = f"{first}-{last}"
    ranges_by_month = from_json(
        lit(json.dumps(day_ranges)), "map<string,array<string>>"
    )
    return ranges_by_month[col("received_month").cast("string")][col("day")]
