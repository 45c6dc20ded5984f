"""A stored table that holds the latest version of each key."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    first,
    lit,
    percentile_approx,
    pmod,
    struct,
)

from calltally.functions.numbers import floor_divide
from calltally.operators import latest_per_key
from calltally.operators.arguments import require_positive
from calltally.session import BROADCAST_ROWS
from calltally.sinks.versioned_table import (
    BatchId,
    VersionedTable,
    count_rows_by_partition,
)

log = logging.getLogger(__name__)

#: Key ranges map to partitions modulo this value, which bounds the number of folders for any key distribution.
MAX_PARTITIONS = 16_384
#: By default, the range width is chosen so that the first batch spans this many partitions,
#: subject to the rows-per-partition bounds below.
FIRST_BATCH_PARTITIONS = 32
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 20_000_000
#: Handling conflicting keys separately is only worthwhile up to this ratio of conflicting keys to batch rows.
MAX_CONFLICT_FRACTION = 0.25

_NULL_KEY_PARTITION = -1
_LARGEST_KEY = 2**63 - 1


class KeyedTable:
    """A table that supports upserts and is range-partitioned by an integer key.

    A merge reads only the partitions that contain the batch's keys, and writes only the added rows and those they
    supersede. Superseded rows are filtered out on read until :meth:`tidy` deletes them permanently.

    :param version_columns: the columns that order the versions of one key.
    :param keys_per_partition: the width of a key range. It is fixed by the first batch.
    """

    #: Merges store each key once, but a table initialised from other rows may contain duplicate keys.
    _may_repeat_keys = False

    def __init__(
        self,
        table: VersionedTable,
        key: str,
        version_columns: Sequence[str],
        keys_per_partition: int | None = None,
    ):
        self.table = table
        self._key = key
        self._version = version_columns
        self._keys_per_partition = keys_per_partition

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, df: DataFrame, batch_id: BatchId) -> None:
        """Upsert a batch, keeping the latest version of each key. Named batches may be out of order or replayed.

        A key-only scan finds the conflicting keys: those duplicated in the batch or already stored. If there are
        few, only their rows are compared, and all other rows are shuffled just once, for the write.

        :param batch_id: the batch's name or number. A restarted job skips batches that are already committed.
        """
        if self.table.has_batch(batch_id):
            log.info("%s already holds batch %s", self.table.path, batch_id)
            return
        is_first_batch = not self.table.partitions()
        # Caching gives Spark the batch's size, so it can broadcast a small batch when joining to the stored rows.
        incoming = df.select(self.table.schema.names).to(self.table.schema).persist()
        with ExitStack() as cleanup:
            cleanup.callback(incoming.unpersist)
            range_width = (
                self._first_width(incoming) if is_first_batch else self._width()
            )
            partition = self._partition(range_width)
            incoming_counts = count_rows_by_partition(incoming, partition)
            conflict_keys = self._contested_keys(
                incoming, self.table.read(incoming_counts)
            ).persist()
            cleanup.callback(conflict_keys.unpersist)
            conflict_counts = count_rows_by_partition(conflict_keys, partition)
            max_conflicts = min(
                BROADCAST_ROWS.of(self.table.spark),
                incoming_counts.total() * MAX_CONFLICT_FRACTION,
            )
            broadcast_keys = (
                broadcast(conflict_keys)
                if conflict_counts.total() <= max_conflicts
                else None
            )
            inserts, latest = self._split(incoming, broadcast_keys)
            if is_first_batch:
                self._start(inserts.unionByName(latest), range_width, batch_id)
                return
            stored = self.table.read_for_change(conflict_counts, broadcast_keys)
            pairwise = broadcast_keys is not None and not self._may_repeat_keys
            self.table.change(
                inserts, self._compared(latest, stored, pairwise), partition, batch_id
            )
        log.info("Stored batch %s in %s", batch_id, self.table.path)

    def compact(self) -> None:
        """Compact small files and drop superseded rows. An interrupted run leaves the table unchanged."""
        if self.table.partitions():
            self.table.compact(self._partition(self._width()))

    def tidy(self, keep_versions: int = 2) -> list[str]:
        """Run :meth:`compact`, then :meth:`VersionedTable.remove_unused`. Replayed batches are still detected."""
        require_positive("keep_versions", keep_versions)
        self.compact()
        return self.table.remove_unused(keep_versions)

    def _contested_keys(self, incoming: DataFrame, stored: DataFrame) -> DataFrame:
        """Return the incoming keys that are duplicated in the batch or already stored."""
        keys = incoming.select(self._key, lit(True).alias("_arrived")).union(
            stored.select(self._key, lit(False))
        )
        has_conflict = (bool_or("_arrived") & (F.count("*") > 1)).alias("_contested")
        return (
            keys.dropna()
            .groupBy(self._key)
            .agg(has_conflict)
            .filter("_contested")
            .select(self._key)
        )

    def _split(
        self, incoming: DataFrame, conflict_keys: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split a batch into conflict-free inserts and the latest row for each remaining key.

        If ``conflict_keys`` is None, every key is treated as conflicting.
        """
        if conflict_keys is None:
            return incoming.limit(0), latest_per_key(incoming, self._key, self._version)
        key = col(self._key)
        matched_key = col("_contested_key")
        inserts = incoming.filter(key.isNotNull()).join(
            conflict_keys, self._key, "left_anti"
        )
        joined = incoming.join(
            conflict_keys.toDF("_contested_key"), key == matched_key, "left"
        )
        conflicts = joined.filter(matched_key.isNotNull() | key.isNull()).select(
            incoming.columns
        )
        return inserts, latest_per_key(conflicts, self._key, self._version)

    def _compared(
        self, latest: DataFrame, stored: DataFrame, pairwise: bool
    ) -> DataFrame:
        """Return the new and updated rows of ``latest``, together with the stored rows they supersede.

        :param pairwise: whether the keys of ``stored`` are unique and all occur in ``latest``. If so, a two-row window
            scans each side once. Otherwise two joins scan them twice, but avoid sending a key's full rows to one task.
        """
        if not pairwise:
            added = self._joined(latest, stored, operator.le, "left_anti")
            return added.unionByName(
                self._joined(stored, latest, operator.lt, "left_semi"),
                allowMissingColumns=True,
            )
        versions = latest.withColumn("_arrived", lit(True)).unionByName(
            stored.withColumn("_arrived", lit(False)), allowMissingColumns=True
        )
        # On a version tie, the stored row sorts first and is kept.
        window = Window.partitionBy(self._key).orderBy(
            *map(desc_nulls_last, self._version), "_arrived"
        )
        return (
            versions.withColumn("_wins", first("_arrived").over(window))
            .filter("_wins")
            .select(stored.columns)
        )

    def _joined(
        self, left: DataFrame, right: DataFrame, compare: Callable, how: str
    ) -> DataFrame:
        """Join on the key and on ``compare(left_version, right_version)``."""
        version = struct(*self._version)
        lookup = right.select(
            col(self._key).alias("_rival_key"), version.alias("_rival")
        )
        return left.join(
            lookup,
            (col(self._key) == col("_rival_key")) & compare(version, col("_rival")),
            how,
        )

    def _start(self, df: DataFrame, range_width: int, batch_id: BatchId) -> None:
        self.table.change(
            df,
            None,
            self._partition(range_width),
            batch_id,
            {"keys_per_partition": range_width},
        )
        log.info("Started %s with batch %s", self.table.path, batch_id)

    def _width(self) -> int:
        return self.table.version().notes["keys_per_partition"]

    def _partition(self, range_width: int) -> Column:
        partition_id = pmod(
            floor_divide(col(self._key), range_width), lit(MAX_PARTITIONS)
        )
        return coalesce(partition_id, lit(_NULL_KEY_PARTITION))

    def _first_width(self, df: DataFrame) -> int:
        if self._keys_per_partition:
            return self._keys_per_partition
        # Estimate the key spread from the interquartile range, since the min and max could be outliers.
        count, quartiles = df.agg(
            F.count(self._key), percentile_approx(self._key, [0.25, 0.75], 100)
        ).first()
        keys_per_row = 2 * (quartiles[1] - quartiles[0]) / count if count else 1
        partition_rows = min(
            max(count // FIRST_BATCH_PARTITIONS, MIN_PARTITION_ROWS), MAX_PARTITION_ROWS
        )
        return min(round(partition_rows * max(keys_per_row, 1)), _LARGEST_KEY)
