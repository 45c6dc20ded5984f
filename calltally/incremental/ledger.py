"""An append-only ledger of monthly sales closes. Published figures are immutable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
)

from calltally.functions.dates import month_number, start_of_next_month, utc_month_start
from calltally.functions.numbers import count_or_zero
from calltally.operators import latest_per_key
from calltally.pairing import sum_columns
from calltally.sinks import VersionedTable

_GROUP_COLUMNS = ["closed_month", "sale_month", "country"]
_CHANGE_COLUMNS = ["sales_change", "quantity_change"]
_ENTRY_SCHEMA = "closed_month date, sale_month date, country string, sales_change bigint, quantity_change bigint"


class SalesLedger:
    """The change in sale count and quantity at each monthly close, by sale month and country.

    A sale is booked in the UTC month in which it is received, regardless of when it was made. A correction
    received in a later month reverses that booking and adds a new one. Sale-level bookings are stored alongside the
    ledger, so a close needs only the records received since the previous one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.bookings = VersionedTable(
            spark, f"{path}/bookings", f"sale_id bigint, {_ENTRY_SCHEMA}"
        )
        self.entries = VersionedTable(spark, f"{path}/ledger", _ENTRY_SCHEMA)

    def close(self, call_sales: DataFrame, through: date | None = None) -> None:
        """Close every open month in which a sale was received, up to and including ``through`` if given.

        Records received in an already closed month are ignored, so closing is idempotent. An interrupted close is
        completed by the next call.
        """
        received_at = col("received_at")
        if (last_closed := self.bookings.version().batch_number) > 0:
            call_sales = call_sales.filter(
                received_at >= start_of_next_month(date(*divmod(last_closed, 100), 1))
            )
        if through:
            call_sales = call_sales.filter(received_at < start_of_next_month(through))
        last_month_expr = month_number(utc_month_start(F.max(received_at)))
        last_month, *id_range = call_sales.agg(
            last_month_expr, F.min("sale_id"), F.max("sale_id")
        ).first()
        if last_month:
            self.bookings.change(
                self._bookings(call_sales, id_range),
                None,
                month_number("closed_month"),
                last_month,
            )
        if pending_months := [
            month
            for month in self.bookings.partitions()
            if not self.entries.has_batch(month)
        ]:
            totals = (
                self.bookings.read(pending_months)
                .groupBy(_GROUP_COLUMNS)
                .agg(*sum_columns(*_CHANGE_COLUMNS))
            )
            nonzero_totals = totals.filter(
                (col("sales_change") != 0) | (col("quantity_change") != 0)
            )
            self.entries.change(
                nonzero_totals, None, month_number("closed_month"), max(pending_months)
            )

    def read(self) -> DataFrame:
        return self.entries.read()

    def _bookings(self, call_sales: DataFrame, id_range: list[int]) -> DataFrame:
        incoming = call_sales.select(
            "sale_id",
            "received_at",
            utc_month_start("received_at").alias("closed_month"),
            utc_month_start("sold_at").alias("sale_month"),
            "country",
            lit(1).cast("bigint").alias("sales_change"),
            count_or_zero("quantity").alias("quantity_change"),
        )
        stored = self.bookings.read().filter(
            col("sale_id").between(*id_range) & (col("sales_change") == 1)
        )
        # A sale has at most one version per month, so each window partition is small.
        versions = latest_per_key(
            incoming, ["sale_id", "closed_month"], "received_at"
        ).unionByName(
            stored.join(call_sales, "sale_id", "left_semi"), allowMissingColumns=True
        )
        booking = struct("sale_month", "country", *_CHANGE_COLUMNS)
        reversal = struct(
            "sale_month",
            "country",
            *((-col(name)).alias(name) for name in _CHANGE_COLUMNS),
        )
        return (
            versions.withColumn(
                "reversal",
                lag(reversal).over(
                    Window.partitionBy("sale_id").orderBy("closed_month")
                ),
            )
            .filter(isnotnull("received_at"))
            .select(
                "sale_id",
                "closed_month",
                inline(array_compact(array(booking, "reversal"))),
            )
        )
