"""Streaming sessionization of each caller's sales."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from calltally.functions.dates import month_number, utc_date
from calltally.functions.numbers import as_count
from calltally.operators.sessions import merge_sessions
from calltally.sinks import VersionedTable
from calltally.streaming.job import StreamJob
from calltally.workspace import materialize, release

_SESSIONS_SCHEMA = "caller_id bigint, first_sold_at timestamp, last_sold_at timestamp, sale_rows bigint, total_quantity bigint"
_MONTH_SHIFT = 10**8
#: Adding a sale to a session increases its row count, so these columns are enough to detect a change.
_CHANGE_DETECTION_COLUMNS = ["caller_id", "first_sold_at", "sale_rows"]


class SellingSessions(StreamJob):
    """Groups each caller's sales into sessions in which consecutive sales are at most ``gap`` apart (inclusive).

    Sessions are never finalized, because a late sale may extend one or merge it with the next. Spark's built-in
    session windows would require a watermark and would send all sales of a high-volume caller to one task.

    Sessions are partitioned by their start and end month, so partitions that a batch cannot affect are
    pruned by name alone. Each batch writes only the sessions that it changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        self.table = VersionedTable(spark, f"{folder}/sessions", _SESSIONS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset=["caller_id", "sold_at"]).select(
            "caller_id",
            col("sold_at").alias("first_sold_at"),
            col("sold_at").alias("last_sold_at"),
            lit(1).alias("sale_rows"),
            as_count("quantity").alias("total_quantity"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        affected_partitions = self._partitions_in_reach(batch_df)
        if not affected_partitions:
            self.table.change(
                self._merged(batch_df), None, _session_partition(), batch_id
            )
            return
        sold_at = col("first_sold_at")
        time_bounds = [
            (F.min(sold_at) - self._gap).alias("earliest"),
            (F.max(sold_at) + self._gap).alias("latest"),
        ]
        bounds_df = materialize(
            batch_df.groupBy(col("caller_id").alias("seller")).agg(*time_bounds)
        )
        overlaps = expr(
            "caller_id = seller AND first_sold_at <= latest AND last_sold_at >= earliest"
        )
        existing_df = materialize(
            self.table.read_for_change(affected_partitions).join(
                bounds_df, overlaps, "left_semi"
            )
        )
        merged_df = self._merged(
            existing_df.select(batch_df.columns).unionByName(batch_df)
        )
        added_df = merged_df.join(existing_df, _CHANGE_DETECTION_COLUMNS, "left_anti")
        removed_df = existing_df.join(merged_df, _CHANGE_DETECTION_COLUMNS, "left_anti")
        self.table.change(added_df, removed_df, _session_partition(), batch_id)
        release(bounds_df, existing_df)

    def read(self) -> DataFrame:
        return self.table.read()

    def tidy(self, keep_versions: int = 2) -> list[str]:
        self.table.compact(_session_partition())
        return self.table.remove_unused(keep_versions)

    def _merged(self, sessions_df: DataFrame) -> DataFrame:
        sum_columns = ["sale_rows", "total_quantity"]
        return merge_sessions(
            sessions_df,
            "caller_id",
            "first_sold_at",
            "last_sold_at",
            self._gap,
            sum_columns,
        )

    def _partitions_in_reach(self, sales_df: DataFrame) -> list[int]:
        partition_ranges = {
            number: divmod(number, _MONTH_SHIFT) for number in self.table.partitions()
        }
        if not partition_ranges:
            return []
        sold_at = col("first_sold_at")
        batch_ranges = (
            sales_df.select(
                _utc_month_number(sold_at - self._gap),
                _utc_month_number(sold_at + self._gap),
            )
            .distinct()
            .collect()
        )
        return [
            number
            for number, (first_month, last_month) in partition_ranges.items()
            if any(
                first_month <= latest and earliest <= last_month
                for earliest, latest in batch_ranges
            )
        ]


def _utc_month_number(timestamp: Column) -> Column:
    return month_number(utc_date(timestamp)).cast("bigint")


def _session_partition() -> Column:
    """Encode a session's start and end month as its partition number."""
    return _utc_month_number(col("first_sold_at")) * _MONTH_SHIFT + _utc_month_number(
        col("last_sold_at")
    )
