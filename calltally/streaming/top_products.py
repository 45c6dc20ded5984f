"""Streaming report of the top products per department."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.functions.numbers import as_count
from calltally.incremental import RunningTotals
from calltally.operators import filter_in_list
from calltally.operators.arguments import Names, to_name_list
from calltally.pairing import caller_departments, join_departments
from calltally.reports.sales import get_top_products
from calltally.sinks import VersionedTable
from calltally.streaming.job import StreamJob
from calltally.workspace import materialize, release

_REPORT_SCHEMA = "area string, product_sold string, total_quantity bigint, rank bigint"


class LiveTopProducts(StreamJob):
    """Maintains each department's ``n`` best-selling products in ``countries``, using a static department lookup.

    Employees are aggregated once per run, and each batch is pre-aggregated per caller before the join. Both sides
    are materialized, so Spark knows their sizes and can broadcast a small batch instead of shuffling the employees.
    Joining the stream directly would cause skew by sending all sales of a high-volume caller to one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        employee_calls: DataFrame,
        countries: Names = "Netherlands",
        n: int = 3,
    ):
        super().__init__(spark, folder)
        self._employee_calls = employee_calls
        self._countries = to_name_list(countries)
        self._n = n
        self._totals = RunningTotals(
            spark, f"{folder}/totals", ["area", "product_sold"], ["total_quantity"]
        )
        self._report = VersionedTable(spark, f"{folder}/report", _REPORT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_in_list(stream_df, "country", self._countries).select(
            "caller_id", "product_sold", "quantity"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        total_quantity = F.sum(as_count("quantity")).alias("total_quantity")
        caller_totals_df = materialize(
            batch_df.groupBy("caller_id", "product_sold").agg(total_quantity)
        )
        self._totals.add(
            join_departments(caller_totals_df, self._departments, "total_quantity"),
            batch_id,
        )
        self._report.replace(
            get_top_products(self._totals.read(), "area", self._n), batch_id
        )
        release(caller_totals_df)

    def read(self) -> DataFrame:
        return self._report.read()

    def tidy(self, keep_versions: int = 2) -> list[str]:
        return self._totals.table.remove_unused(
            keep_versions
        ) + self._report.remove_unused(keep_versions)

    @cached_property
    def _departments(self) -> DataFrame:
        return materialize(caller_departments(self._employee_calls))
