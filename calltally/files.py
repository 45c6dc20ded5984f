"""File utilities for any file system Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession

#: Uniquely named directories created by this process. The library never deletes any others.
_OWNED_DIRS: set[str] = set()


class FileSystemClient:
    """Client for file listings and small JSON records. Table data always goes through Spark's readers and writers."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _statuses(self, pattern: str):
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def count(self, pattern: str) -> int:
        """Count the files and directories matching a glob pattern."""
        return len(self._statuses(pattern))

    def exists(self, pattern: str) -> bool:
        return self.count(pattern) > 0

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern."""
        return sorted(status.getPath().toString() for status in self._statuses(pattern))

    def sizes(self, directory: str) -> dict[str, int]:
        """Map each direct child's name to its size in bytes; empty if the directory does not exist."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._statuses(f"{directory}/*")
        }

    def read_record(self, path: str) -> dict[str, Any]:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_record(self, path: str, record: dict[str, Any]) -> None:
        """Write a new JSON record atomically.

        :raises FileExistsError: if the record already exists, which indicates a concurrent writer.
        """
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(
            f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record, sort_keys=True).encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def default_scratch_folder(self) -> str:
        """Return ``hadoop.tmp.dir`` as a fully qualified path on the default file system."""
        fs, hadoop_path = self._locate(self._configuration.get("hadoop.tmp.dir"))
        return fs.makeQualified(hadoop_path).toString()

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory in ``parent``."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        _OWNED_DIRS.add(path)
        return path

    def temporary_folder(self, parent: str) -> str:
        """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
        path = self.new_folder(parent, "temporary")
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)
        return path

    def remove_own(self, path: str) -> bool:
        """Delete a directory at or under one created by :meth:`new_folder` in this process; otherwise return False."""
        parts = path.split("/")
        if ".." in parts or _OWNED_DIRS.isdisjoint(
            "/".join(parts[: n + 1]) for n in range(len(parts))
        ):
            return False
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        _OWNED_DIRS.discard(path)
        return True
