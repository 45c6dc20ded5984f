"""Streaming aggregation of daily sales per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from calltally.functions.dates import month_number, utc_date
from calltally.functions.numbers import as_count
from calltally.operators import null_safe_join
from calltally.sinks.versioned_table import VersionedTable, count_rows_by_partition
from calltally.streaming.job import StreamJob

_TOTALS_SCHEMA = "sale_day date, country string, sale_rows bigint, late_rows bigint, total_quantity bigint"


class DailyCountryTotals(StreamJob):
    """Aggregates sales and units per country and UTC sale date; ``late_rows`` counts rows received on a later date.

    The state store holds one row per day and country, and Spark emits the rows updated by each batch. Only
    the month partitions containing those rows are rewritten.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(isnotnull("sold_at"))
            .withColumn("sale_day", utc_date("sold_at"))
            .groupBy("sale_day", "country")
            .agg(
                count("*").alias("sale_rows"),
                count_if(utc_date("received_at") > col("sale_day")).alias("late_rows"),
                F.sum(as_count("quantity")).alias("total_quantity"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        month = month_number("sale_day")
        # Cache the batch so that each action does not rerun the stateful aggregation.
        batch_df.persist()
        try:
            affected_partitions = count_rows_by_partition(batch_df, month)
            unchanged_df = null_safe_join(
                self.table.read(affected_partitions),
                batch_df,
                ["sale_day", "country"],
                "left_anti",
            )
            self.table.replace_partitions(
                unchanged_df.unionByName(batch_df), month, affected_partitions, batch_id
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return self.table.read()

    def tidy(self, keep_versions: int = 2) -> list[str]:
        return self.table.remove_unused(keep_versions)
