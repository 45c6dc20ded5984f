"""The latest version of each sale, and incremental product totals that reflect corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, row_number

from calltally.functions.dates import utc_month_start
from calltally.functions.numbers import as_count, count_or_zero
from calltally.incremental.keyed_table import KeyedTable
from calltally.incremental.running_totals import RunningTotals
from calltally.operators.sorting import sort_keys
from calltally.sinks.versioned_table import BatchId, VersionedTable
from calltally.sources.schemas import CALL_SALES, select_fields


class SalesTable(KeyedTable):
    """The most recently received record for each sale. A later record replaces the whole row."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys_per_partition: int | None = None,
        columns: list[str] | None = None,
    ):
        schema = select_fields(
            CALL_SALES, ["sale_id", "received_at", *(columns or CALL_SALES.names)]
        )
        super().__init__(
            VersionedTable(spark, path, schema),
            "sale_id",
            ["received_at"],
            keys_per_partition,
        )

    def inventory(self) -> DataFrame:
        """Return the sale count, total quantity and physical row count (``stored_rows``) per UTC month of sale."""
        current = self.read().select(
            "sold_at", count_or_zero("quantity").alias("units")
        )
        non_current = self.table.read_storage(skip_current=True).select("sold_at")
        all_rows = current.unionByName(non_current, allowMissingColumns=True)
        return all_rows.groupBy(utc_month_start("sold_at").alias("sale_month")).agg(
            count("units").alias("sale_count"),
            coalesce(F.sum("units"), lit(0)).alias("total_quantity"),
            count("*").alias("stored_rows"),
        )


class ProductTotals:
    """Sale count and quantity per country and product, counting only the latest version of each sale.

    A narrow ledger table records each sale's contribution to the totals. A correction retracts that contribution,
    even if the country or product changed, without rereading earlier batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys_per_partition: int | None = None
    ):
        self.ledger = SalesTable(
            spark,
            f"{path}/ledger",
            keys_per_partition,
            ["country", "product_sold", "quantity"],
        )
        self.totals = RunningTotals(
            spark, f"{path}/totals", ["country", "product_sold"], ["total_quantity"]
        )

    def merge(self, call_sales: DataFrame, batch_id: BatchId) -> None:
        """Apply a batch of sales. This is idempotent, even after an interrupted run."""
        self.ledger.merge(call_sales, batch_id)
        self._refresh()

    def tidy(self, keep_versions: int = 2) -> list[str]:
        """Like :meth:`KeyedTable.tidy`, but refresh the totals before removing any folder they may need."""
        self.ledger.compact()
        self._refresh()
        return self.ledger.table.remove_unused(
            keep_versions
        ) + self.totals.table.remove_unused(keep_versions)

    def read(self) -> DataFrame:
        """Return the totals, with each country's products ranked by quantity."""
        totals = self.totals.read().withColumnRenamed("row_count", "sale_count")
        sort_order = sort_keys(
            totals, "total_quantity", ascending=False, ties="product_sold"
        )
        country_window = Window.partitionBy("country").orderBy(sort_order)
        return totals.withColumn(
            "rank", row_number().over(country_window).cast("bigint")
        )

    def _refresh(self) -> None:
        self.totals.follow(
            self.ledger.table,
            lambda sales: sales.withColumn("total_quantity", as_count("quantity")),
        )
