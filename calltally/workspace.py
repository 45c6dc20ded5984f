"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written tables, so a lost executor costs only its running tasks.
"""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Callable
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from calltally.files import FileSystemClient

#: Maps each DataFrame returned by :func:`materialize` to its backing directory.
_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
#: Directories to delete when the innermost active :func:`materialize_job` call exits.
_JOB_FOLDERS: ContextVar[list[tuple[FileSystemClient, str]]] = ContextVar("job_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the library's subdirectory of the checkpoint directory shared by all executors.

    Falls back to the default file system's scratch directory if no checkpoint directory is configured.

    :raises RuntimeError: if the fallback is on local disk and the session is running on a cluster.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        base_dir = FileSystemClient(spark).default_scratch_folder()
        if base_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    return f"{base_dir.rstrip('/')}/calltally"


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path in the shared directory."""
    return output_dir or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files last until released or the application exits.

    This truncates the lineage and gives downstream plans accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    fs = FileSystemClient(spark)
    temp_dir = fs.temporary_folder(shared_folder(spark))
    _JOB_FOLDERS.get([]).append((fs, temp_dir))
    rows.write.parquet(f"{temp_dir}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
    _FOLDERS[materialized_df] = temp_dir
    return materialized_df


def materialize_job(job: Callable[..., DataFrame], *args) -> DataFrame:
    """:func:`materialize` the result of ``job(*args)`` and delete the intermediate tables the job materialized.

    Cleanup also runs on failure. Tables materialized earlier or by other threads are not affected.
    """
    context, temp_dirs = copy_context(), []
    context.run(_JOB_FOLDERS.set, temp_dirs)
    try:
        return materialize(context.run(job, *args))
    finally:
        for fs, temp_dir in temp_dirs:
            fs.remove_own(temp_dir)


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if temp_dir := _FOLDERS.pop(df, None):
            FileSystemClient(df.sparkSession).remove_own(temp_dir)
