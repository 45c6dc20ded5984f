"""Incrementally maintained counts and sums per group, with support for retractions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from calltally.pairing import sum_columns
from calltally.sinks.versioned_table import BatchId, VersionedTable


class RunningTotals:
    """A stored ``row_count`` and sum of each column in ``values``, grouped by the string columns ``keys``.

    Each sum is stored with its non-null count, so that it reverts to null rather than 0 when its last non-null
    value is retracted. A group is removed when its last row is retracted.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]
    ):
        self._keys = list(keys)
        self._values = list(values)
        self._measures = ["row_count", *values, *(f"{name}_count" for name in values)]
        columns = [
            *(f"{name} string" for name in keys),
            *(f"{name} bigint" for name in self._measures),
        ]
        self.table = VersionedTable(spark, path, ", ".join(columns))

    def read(self) -> DataFrame:
        totals = [
            when(col(f"{name}_count") > 0, col(name)).alias(name)
            for name in self._values
        ]
        return self.table.read().select(*self._keys, "row_count", *totals)

    def add(self, df: DataFrame, batch_id: BatchId) -> None:
        """Add a batch of rows to the totals, unless it has already been applied."""
        if not self.table.has_batch(batch_id):
            self._apply(self._signed(df, 1), batch_id)

    def follow(
        self, source: VersionedTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Sync the totals with ``source``, reading only the rows that changed since the last call.

        The last applied source version is stored with the totals, so the next call recovers from a failure between
        the two tables' commits, and a repeated call is a no-op.

        :param transform: maps source rows to rows with the key and value columns.
        """
        applied_version = self.table.version().notes.get("source_version", 0)
        latest = source.version()
        if applied_version == latest.number:
            return
        removed, added = source.changes(source.version(applied_version), latest)
        delta = self._signed(transform(added), 1).unionByName(
            self._signed(transform(removed), -1)
        )
        self._apply(delta, None, {"source_version": latest.number})

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *self._keys,
            lit(sign).alias("row_count"),
            *((col(name) * sign).alias(name) for name in self._values),
            *(
                (isnotnull(name).cast("int") * sign).alias(f"{name}_count")
                for name in self._values
            ),
        )

    def _apply(
        self,
        delta: DataFrame,
        batch_id: BatchId | None,
        metadata: Mapping[str, int] | None = None,
    ) -> None:
        totals = (
            self.table.read()
            .unionByName(delta)
            .groupBy(self._keys)
            .agg(*sum_columns(*self._measures))
        )
        self.table.replace(totals.filter(col("row_count") > 0), batch_id, metadata)
