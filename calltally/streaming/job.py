"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from calltally.sources.csv_files import require_path
from calltally.sources.schemas import CALL_SALES

#: By default Spark skips files over a week older than the newest, which can exclude moved or restored files.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. :meth:`apply` is
    idempotent, which gives exactly-once semantics.
    """

    input_schema = CALL_SALES
    output_mode = "append"
    #: Number of batches between table maintenance runs, which keep small files from accumulating.
    batches_per_tidy = 100

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to :meth:`apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results written so far."""

    def tidy(self, keep_versions: int = 2) -> list[str]:
        """Compact the job's tables and remove old versions; return unused folders left by earlier runs."""
        return []

    def start(
        self,
        source_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming from ``source_dir``, resuming from the checkpoint.

        :param interval: trigger interval, such as ``1 minute``. If omitted, the query stops after
            processing the currently available files.
        """
        require_path(self.spark, source_dir)
        rate_limits = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        reader = self.spark.readStream.schema(self.input_schema).options(
            maxFileAge=_MAX_FILE_AGE, **rate_limits
        )
        return (
            self.prepare(reader.parquet(source_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self._process)
            .start()
        )

    def catch_up(
        self, source_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(source_dir, files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        if (batch_id + 1) % self.batches_per_tidy == 0:
            self.tidy()
