"""Employee calls table, maintained incrementally from updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from calltally.incremental.keyed_table import KeyedTable
from calltally.sinks import VersionedTable
from calltally.sources.schemas import EMPLOYEE_CALLS, EMPLOYEE_UPDATES


def get_active_employees(employees: DataFrame) -> DataFrame:
    """Return employees who have not left, with the ``employee_calls`` columns and ``updated_at``."""
    return employees.filter(~col("has_left")).select(
        *EMPLOYEE_CALLS.names, "updated_at"
    )


class EmployeeTable(KeyedTable):
    """Employee table upserted by id: the latest update, by ``updated_at`` then ``update_id``, replaces the id's rows.

    Rows without an update are left unchanged, including duplicates and null ids. Former employees are kept as
    tombstones, so that a late-arriving older update cannot reactivate them.
    """

    _may_repeat_keys = True

    def __init__(
        self, spark: SparkSession, path: str, keys_per_partition: int | None = None
    ):
        table = VersionedTable(spark, path, EMPLOYEE_UPDATES)
        super().__init__(table, "id", ["updated_at", "update_id"], keys_per_partition)

    def start(self, employee_calls: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if self.table.version().number == 0:
            snapshot = employee_calls.select(
                *EMPLOYEE_CALLS.names, lit(False).alias("has_left")
            ).to(EMPLOYEE_UPDATES)
            self._start(snapshot, self._first_width(snapshot), "start")

    def read(self) -> DataFrame:
        return get_active_employees(self.table.read())
