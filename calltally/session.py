"""SparkSession creation and library-specific configuration.

The jobs also run on any caller-provided session: results do not depend on the session time zone
or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A size threshold, set via Spark config, that controls a job's execution strategy without affecting results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


#: Row count above which a key is treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.calltally.hotKeyRows", 100_000)
#: Maximum row count for broadcasting a table with an id and one numeric column.
BROADCAST_ROWS = Setting("spark.calltally.broadcastRows", 3_000_000)
#: Maximum number of graph edges that a task holds in memory at a time.
BLOCK_EDGES = Setting("spark.calltally.blockEdges", 2_000_000)
#: Approximate number of candidate offers scored per task.
TASK_CANDIDATES = Setting("spark.calltally.taskCandidates", 1_000_000)

#: Boolean flags for the built-in queries: compare ids as strings, and allow line breaks in quoted CSV fields.
TEXT_IDS = "spark.calltally.textIds"
MULTILINE_CSV = "spark.calltally.multilineCsv"


def is_enabled(spark: SparkSession, key: str) -> bool:
    return spark.conf.get(key, "false").lower() == "true"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("calltally").config(
        map={**defaults, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
