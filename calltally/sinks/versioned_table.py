"""A versioned Parquet table with atomic batch commits.

Overwriting Parquet in place corrupts the table if a job fails midway. Instead, each batch writes its added and
removed rows to a new folder, then commits a small manifest that lists all current folders. Readers use the latest
manifest, so they never see an uncommitted batch::

    <path>/versions/0000000007.json
    <path>/data/<version>-<suffix>/change=<added or removed>/part=<number>/*.parquet

Concurrent writers are not supported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from calltally.files import FileSystemClient
from calltally.operators.hot_keys import broadcast_if_small
from calltally.sources.schemas import create_empty_df

#: A batch name or a streaming batch number. Numbers increase monotonically, so only the highest is tracked.
BatchId = str | int

#: Internal columns that uniquely identify each stored row.
_ROW_ID_COLUMNS = ["_stored_in", "_stored_as"]


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the empty table before the first commit."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    batch_names: list[str] = field(default_factory=list)
    batch_number: int = -1
    notes: dict[str, int] = field(default_factory=dict)
    columns: list[str] = field(default_factory=list)


def count_rows_by_partition(df: DataFrame, partition_expr: Column) -> Counter[int]:
    """Return the row count for each partition number in ``df``."""
    return Counter(dict(df.groupBy(partition_expr).count().collect()))


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = FileSystemClient(spark)
        self._latest = Version()

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default.

        :raises ValueError: if the stored table's columns do not match the schema.
        """
        if number is not None:
            return (
                Version(**self._files.read_record(self._record_path(number)))
                if number
                else Version()
            )
        # List the manifests once, then only probe for the next one, so the cost does not grow with the history.
        if not self._latest.number:
            self._latest = self.version(
                self._files.count(f"{self.path}/versions/*.json")
            )
        while self._files.exists(self._record_path(self._latest.number + 1)):
            self._latest = self.version(self._latest.number + 1)
        if self._latest.number and self._latest.columns != self.schema.names:
            raise ValueError(
                f"{self.path} holds another kind of table, with the columns {self._latest.columns}."
            )
        return self._latest

    def has_batch(self, batch_id: BatchId) -> bool:
        version = self.version()
        return (
            batch_id <= version.batch_number
            if isinstance(batch_id, int)
            else batch_id in version.batch_names
        )

    def partitions(self, min_folders: int = 1) -> list[int]:
        """Return the numbers of the partitions that span at least ``min_folders`` folders."""
        folder_counts = Counter(map(_partition, self.version().folders))
        return sorted(
            number for number, count in folder_counts.items() if count >= min_folders
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest committed version, optionally limited to the given partitions."""
        return self.read_for_change(partitions).drop(*_ROW_ID_COLUMNS)

    def read_for_change(
        self,
        partitions: Collection[int] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but include the row ID columns that :meth:`change` needs to delete rows.

        :param keys_df: keep only rows that match one of these keys on all its columns. Applied before any shuffle.
        """
        added, removed = self._folders_of(
            self.partitions() if partitions is None else partitions
        )
        df = self._read_folders(added)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
        return (
            df.join(self._read_folders(removed), _ROW_ID_COLUMNS, "left_anti")
            if removed
            else df
        )

    def changes(
        self, from_version: Version, to_version: Version
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows to delete and the rows to insert to get from ``from_version`` to ``to_version``."""
        before = set(from_version.folders)
        after = set(to_version.folders)
        (dropped, restored), (added, removed) = _split_by_change_type(
            before - after
        ), _split_by_change_type(after - before)
        return tuple(
            self._read_folders(folders).drop(*_ROW_ID_COLUMNS)
            for folders in (dropped + removed, restored + added)
        )

    def change(
        self,
        added_df: DataFrame,
        removed_df: DataFrame | None,
        partition_expr: Column,
        batch_id: BatchId | None,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        """Insert new rows and delete rows returned by :meth:`read_for_change`, writing only the changes.

        :param removed_df: may also contain new rows with null row IDs. These are inserted, so a plan that
            produces both inserts and deletes only has to run once.
        :param partition_expr: expression that computes each row's partition number.
        """
        self._commit(
            self.version().folders + self._write(added_df, removed_df, partition_expr),
            batch_id,
            notes,
        )

    def replace(
        self,
        df: DataFrame,
        batch_id: BatchId | None,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(self._write(df, None, lit(0)), batch_id, notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[int],
        batch_id: BatchId | None,
    ) -> None:
        """Overwrite the given ``partitions`` with ``df``, leaving the others unchanged."""
        partitions = set(partitions)
        retained_folders = [
            folder
            for folder in self.version().folders
            if _partition(folder) not in partitions
        ]
        self._commit(
            retained_folders + self._write(df, None, partition_expr), batch_id, None
        )

    def compact(self, partition_expr: Column) -> None:
        """Rewrite partitions modified by multiple batches into fewer files, dropping deleted rows."""
        if fragmented_partitions := self.partitions(min_folders=2):
            df, removed_df = map(
                self._read_folders, self._folders_of(fragmented_partitions)
            )
            if count := removed_df.count():
                # If the deleted row IDs can be broadcast, the data is shuffled only once, for the write.
                df = df.join(
                    broadcast_if_small(removed_df.select(_ROW_ID_COLUMNS), count),
                    _ROW_ID_COLUMNS,
                    "left_anti",
                )
            self.replace_partitions(df, partition_expr, fragmented_partitions, None)

    def remove_unused(self, keep_versions: int = 2) -> list[str]:
        """Delete folders not referenced by the latest ``keep_versions`` versions, including those of failed writes.

        Only folders written during the current run are deleted. Unused folders from earlier runs are returned
        for manual cleanup.
        """
        latest = self.version().number
        retained_versions = range(
            max(latest - max(keep_versions, 1), 0) + 1, latest + 1
        )
        used = {
            folder
            for number in retained_versions
            for folder in self.version(number).folders
        }
        used_attempts = {folder.split("/")[1] for folder in used}
        unused = [
            f"data/{attempt}"
            for attempt in self._files.sizes(f"{self.path}/data").keys() - used_attempts
        ]
        unused += [
            folder
            for attempt in used_attempts
            for folder in self._list_folders(attempt)
            if folder not in used
        ]
        paths = sorted(f"{self.path}/{folder}" for folder in unused)
        return [path for path in paths if not self._files.remove_own(path)]

    def read_storage(self, skip_current: bool = False) -> DataFrame:
        """Read all data files, including those that no version references.

        :param skip_current: exclude the rows returned by :meth:`read`, which avoids scanning their files.
        """
        added, removed = _split_by_change_type(
            self.version().folders if skip_current else []
        )
        df = self._read_folders(set(self._list_folders()) - set(added))
        # The skipped files also contain deleted rows. Recover them from their tombstones, which are exact copies.
        return df.unionByName(self._read_folders(removed)).drop(*_ROW_ID_COLUMNS)

    def _write(
        self, added_df: DataFrame, removed_df: DataFrame | None, partition_expr: Column
    ) -> list[str]:
        next_version = self.version().number + 1
        df = added_df.select(
            *self.schema.names, *(lit(None).alias(name) for name in _ROW_ID_COLUMNS)
        )
        if removed_df is not None:
            df = df.unionByName(removed_df.select(df.columns))
        change_type = when(isnull(_ROW_ID_COLUMNS[0]), "added").otherwise("removed")
        new_row_id = dict(
            zip(
                _ROW_ID_COLUMNS,
                [lit(next_version).cast("bigint"), monotonically_increasing_id()],
            )
        )
        folder = self._files.new_folder(f"{self.path}/data", str(next_version))
        (
            df.withColumns({"change": change_type, "part": partition_expr})
            .hint("rebalance", "change", "part")
            .withColumns(
                {name: coalesce(name, value) for name, value in new_row_id.items()}
            )
            .write.parquet(folder, "append", ["change", "part"])
        )
        return self._list_folders(folder.rpartition("/")[2])

    def _folders_of(self, partitions: Collection[int]) -> tuple[list[str], list[str]]:
        selected = set(partitions)
        return _split_by_change_type(
            folder
            for folder in self.version().folders
            if _partition(folder) in selected
        )

    def _list_folders(self, attempt: str = "*") -> list[str]:
        paths = self._files.glob(f"{self.path}/data/{attempt}/change=*/part=*")
        return ["/".join(path.split("/")[-4:]) for path in paths]

    def _commit(
        self,
        folders: list[str],
        batch_id: BatchId | None,
        notes: Mapping[str, int] | None,
    ) -> None:
        # Use the version this batch was based on, without refreshing it, so that a concurrent writer is detected.
        base_version = self._latest
        batch_names = (
            [*base_version.batch_names, batch_id]
            if isinstance(batch_id, str)
            else base_version.batch_names
        )
        batch_number = (
            max(base_version.batch_number, batch_id)
            if isinstance(batch_id, int)
            else base_version.batch_number
        )
        notes = {**base_version.notes, **(notes or {})}
        version = Version(
            base_version.number + 1,
            folders,
            batch_names,
            batch_number,
            notes,
            self.schema.names,
        )
        self._files.create_record(self._record_path(version.number), asdict(version))

    def _record_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType(
            [*self.schema, *(StructField(name, LongType()) for name in _ROW_ID_COLUMNS)]
        )
        paths = sorted(f"{self.path}/{folder}" for folder in folders)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )


def _partition(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _split_by_change_type(folders: Iterable[str]) -> tuple[list[str], list[str]]:
    """Split ``folders`` by change type into ``(added, removed)``."""
    groups = [], []
    for folder in folders:
        groups["/change=removed/" in folder].append(folder)
    return groups
