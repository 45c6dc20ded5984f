"""Call success rate per department, maintained from a stream of employee updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from calltally.functions.numbers import integer_percentage
from calltally.incremental import EmployeeTable, RunningTotals
from calltally.incremental.employees import get_active_employees
from calltally.pairing import with_call_counts
from calltally.sources.schemas import EMPLOYEE_UPDATES
from calltally.streaming.job import StreamJob


class DepartmentSuccessRate(StreamJob):
    """Maintains call totals and success percentage per department, initialized from ``employee_calls``.

    Updates are upserted into an employee table. Totals are updated incrementally from its changed rows, so
    the calls of an employee who transfers or leaves are subtracted from their previous department.
    """

    input_schema = EMPLOYEE_UPDATES

    def __init__(self, spark: SparkSession, folder: str, employee_calls: DataFrame):
        super().__init__(spark, folder)
        self._employee_calls = employee_calls
        self._employees = EmployeeTable(spark, f"{folder}/employees")
        self._totals = RunningTotals(
            spark, f"{folder}/totals", ["area"], ["calls_made", "calls_successful"]
        )

    def start(
        self,
        source_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        self._employees.start(self._employee_calls)
        self._refresh_totals()
        return super().start(source_dir, interval, files_per_batch)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._employees.merge(batch_df, batch_id)
        self._refresh_totals()

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "area",
            col("row_count").alias("employee_rows"),
            col("calls_made").alias("total_calls_made"),
            col("calls_successful").alias("total_calls_successful"),
            integer_percentage("calls_successful", "calls_made").alias(
                "success_calls_perc"
            ),
        )

    def tidy(self, keep_versions: int = 2) -> list[str]:
        self._employees.compact()
        self._refresh_totals()
        return self._employees.table.remove_unused(
            keep_versions
        ) + self._totals.table.remove_unused(keep_versions)

    def _refresh_totals(self) -> None:
        self._totals.follow(
            self._employees.table, lambda df: with_call_counts(get_active_employees(df))
        )
