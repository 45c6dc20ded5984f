"""Detection and salting of hot keys, which have too many rows for a single task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from calltally.operators.arguments import Names, to_name_list
from calltally.session import BROADCAST_ROWS, HOT_KEY_ROWS, get_shuffle_partitions
from calltally.workspace import materialize

#: Expected number of sampled rows for a key right at the hot-key threshold.
MIN_SAMPLE_HITS = 100
#: Buckets are hashed to tasks, so a few per task are needed to balance the load. More would only replicate lookup rows.
SALT_BUCKETS_PER_TASK = 4

SALT_BUCKETS = "_pieces"
SALT = "_salt"
_KEY = "_hot_key"


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Mark a narrow table of ``count`` rows for broadcast if it is within the limit. Otherwise its join shuffles."""
    return broadcast(rows) if count <= BROADCAST_ROWS.of(rows.sparkSession) else rows


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a column, whose rows must be spread across tasks. They affect the plan, never the result."""

    column: str
    #: Each hot key with its number of salt buckets; None if there are no hot keys.
    table: DataFrame | None

    @classmethod
    def find(cls, rows: DataFrame, column: str) -> HotKeys:
        """Detect hot keys from sampled row counts, in a single pass that reads only ``column``."""
        spark = rows.sparkSession
        threshold = HOT_KEY_ROWS.of(spark)
        fraction = min(1.0, MIN_SAMPLE_HITS / threshold)
        sample_counts = (
            rows.select(col(column).alias(_KEY))
            .sample(fraction, seed=0)
            .groupBy(_KEY)
            .count()
        )
        tasks_needed = col("count") / (threshold * fraction)
        num_buckets = (
            least(ceil(tasks_needed), lit(get_shuffle_partitions(spark)))
            * SALT_BUCKETS_PER_TASK
        )
        hot_keys = (
            sample_counts.filter(tasks_needed > 1)
            .select(_KEY, num_buckets.cast("int").alias(SALT_BUCKETS))
            .persist()
        )
        try:
            count = hot_keys.count()
            # Materialize so that both sides of a join see the same keys even if the cache is lost.
            return cls(
                column,
                broadcast_if_small(materialize(hot_keys), count) if count else None,
            )
        finally:
            hot_keys.unpersist()

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add the ``SALT_BUCKETS`` column, which is greater than 1 for rows with a hot key."""
        if self.table is None:
            return rows.withColumn(SALT_BUCKETS, lit(1))
        joined = rows.join(self.table, col(self.column).eqNullSafe(col(_KEY)), "left")
        return joined.withColumn(SALT_BUCKETS, coalesce(SALT_BUCKETS, lit(1))).drop(
            _KEY
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add the ``SALT`` column, assigning each row to one of its key's salt buckets."""
        hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        # The partition id spreads exact duplicates and, unlike a random number, is stable across task retries.
        salt = pmod(F.hash(*hashable_cols, spark_partition_id()), col(SALT_BUCKETS))
        return (
            self.with_pieces(rows)
            .withColumn(SALT, when(col(SALT_BUCKETS) > 1, salt).otherwise(0))
            .drop(SALT_BUCKETS)
        )

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per possible ``SALT`` value of its key."""
        salts = sequence(lit(0), col(SALT_BUCKETS) - 1)
        return (
            self.with_pieces(lookup).withColumn(SALT, explode(salts)).drop(SALT_BUCKETS)
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        extra_keys: Names = (),
    ) -> DataFrame:
        """Return the equivalent of ``rows.join(lookup, keys, how)`` for an inner, left, semi or anti join.

        Rows with a hot key are salted, and that key's lookup rows are replicated to each salt bucket.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A {how} join cannot be salted.")
        keys = [self.column, *to_name_list(extra_keys)]
        if self.table is None:
            return rows.join(lookup, keys, how)
        return self.deal(rows).join(self.repeat(lookup), [*keys, SALT], how).drop(SALT)
