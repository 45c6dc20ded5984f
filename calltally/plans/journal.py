"""A journal of report runs, stored alongside the reports so that it survives interruptions::

    <output_dir>/_runs/<run>/started.json
    <output_dir>/_runs/<run>/reports/<folder>.json

The journal is append-only.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from calltally.files import FileSystemClient


@dataclass(frozen=True)
class Outcome:
    """Metadata for a successfully written report folder."""

    folder: str
    written_by_run: int
    row_count: int


def fingerprints(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, str]:
    """Fingerprint each input for change detection. Only file paths, sizes and modification times are read."""
    listings = [
        spark.read.load(path, format="binaryFile", recursiveFileLookup=True).select(
            lit(name).alias("input"),
            xxhash64("path", "length", "modificationTime").alias("file"),
        )
        for name, path in paths.items()
    ]
    summary = (
        reduce(DataFrame.unionByName, listings)
        .groupBy("input")
        .agg(count("*"), bit_xor("file"))
    )
    input_fingerprints = {
        name: f"{file_count} files, {digest}"
        for name, file_count, digest in summary.collect()
    }
    return {name: input_fingerprints.get(name, "no files") for name in paths}


class RunJournal:
    """The journal of a single run. Creating it allocates the next run number in the output directory."""

    def __init__(
        self, spark: SparkSession, output_dir: str, input_paths: Mapping[str, str]
    ):
        self._files = FileSystemClient(spark)
        self._output_dir = output_dir
        previous_runs = self._files.glob(f"{output_dir}/_runs/*/started.json")
        self.run = int(previous_runs[-1].split("/")[-2]) + 1 if previous_runs else 1
        self._run_dir = f"{output_dir}/_runs/{self.run:08d}"
        self._files.create_record(f"{self._run_dir}/started.json", dict(input_paths))

    def record_complete(
        self, folder: str, dependencies: Mapping[str, str], row_count: int
    ) -> Outcome:
        """Record a completed report. ``dependencies`` must cover everything that affects its rows."""
        self._record(
            folder,
            state="complete",
            basis=dependencies,
            files=self._listing(folder),
            row_count=row_count,
        )
        return Outcome(folder, self.run, row_count)

    def record_failure(self, folder: str, error: BaseException) -> None:
        self._record(folder, state="failed", error=str(error))

    def still_complete(
        self, folder: str, dependencies: Mapping[str, str]
    ) -> Outcome | None:
        """Return the report's latest outcome if it completed and its ``dependencies`` and output files are unchanged.

        Spark generates new file names for every write, so this also detects a later, interrupted write.
        """
        paths = self._files.glob(f"{self._output_dir}/_runs/*/reports/{folder}.json")
        if not paths:
            return None
        latest = self._files.read_record(paths[-1])
        if (
            latest["state"] != "complete"
            or latest["basis"] != dependencies
            or latest["files"] != self._listing(folder)
        ):
            return None
        return Outcome(folder, latest["run"], latest["row_count"])

    def _record(self, folder: str, **fields) -> None:
        self._files.create_record(
            f"{self._run_dir}/reports/{folder}.json", {"run": self.run, **fields}
        )

    def _listing(self, folder: str) -> dict[str, int]:
        return self._files.sizes(f"{self._output_dir}/{folder}")
