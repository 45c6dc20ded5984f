"""A common reader for DataFrame, Parquet and CSV inputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error, trim, when
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from calltally.files import FileSystemClient
from calltally.functions.numbers import as_id
from calltally.operators.arguments import require_columns
from calltally.session import MULTILINE_CSV, TEXT_IDS, is_enabled
from calltally.sources.csv_files import (
    SPLITTABLE,
    CsvFormat,
    read_csv,
    require_path,
    require_single_line_records,
)
from calltally.sources.schemas import SCHEMAS, select_fields, with_text_ids

log = logging.getLogger(__name__)

#: A DataFrame (such as ``spark.table(...)``), or a path to Parquet or CSV files.
Source = DataFrame | str


def read_input(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    csv_format: CsvFormat = SPLITTABLE,
    text_ids: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns from ``source`` by name and cast them to their types; other columns are ignored.

    A non-blank, non-numeric ID fails the job that reads it, since its row would otherwise be silently dropped
    from every join.

    :param text_ids: read employee IDs as strings, so that ``E-4`` is valid and ``04`` is distinct from ``4``.
    :raises ValueError: if the source does not exist, is missing a column, or contains a multiline record while
        multiline mode is off.
    """
    if text_ids:
        schema = with_text_ids(schema)
    if isinstance(source, DataFrame):
        df, label = source, "The input table"
    else:
        log.info("Reading %s", source)
        df, label = _read_path(spark, source, csv_format), f"Input {source}"
    require_columns(df, schema.names, label)
    return df.select(
        [
            _cast_to_declared_type(field, df.schema[field.name].dataType)
            for field in schema
        ]
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` ends in ``.parquet`` or is a folder (optionally partitioned) of such files."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    fs = FileSystemClient(spark)
    while fs.exists(f"{path}/*=*"):
        path = f"{path}/*=*"
    return fs.exists(f"{path}/*.parquet")


def _read_path(spark: SparkSession, path: str, csv_format: CsvFormat) -> DataFrame:
    if not is_parquet(spark, path):
        require_single_line_records(spark, path, csv_format)
        return read_csv(spark, path, csv_format=csv_format)
    require_path(spark, path)
    return spark.read.parquet(path)


def _cast_to_declared_type(field: StructField, source_type: DataType) -> Column | str:
    if source_type == field.dataType:
        return field.name
    if (source_type, field.dataType) == (StringType(), LongType()):
        message = format_string(
            f"The {field.name} '%s' is no number; read such input with text ids.",
            field.name,
        )
        invalid_id_error = when(trim(field.name) != "", raise_error(message))
        return coalesce(as_id(field.name, max_digits=19), invalid_id_error).alias(
            field.name
        )
    return col(field.name).try_cast(field.dataType).alias(field.name)


@dataclass(frozen=True)
class Tables:
    """The input tables in a folder, each stored as ``<name>.parquet`` or ``<name>.csv``.

    See :func:`read_input` for ``csv_format`` and ``text_ids``. Both default to the session configuration, which is
    how they are set for the built-in queries.
    """

    spark: SparkSession
    folder: str
    csv_format: CsvFormat | None = None
    text_ids: bool | None = None

    def path(self, name: str) -> str:
        parquet_path = f"{self.folder}/{name}.parquet"
        csv_path = f"{self.folder}/{name}.csv"
        fs = FileSystemClient(self.spark)
        return (
            csv_path
            if not fs.exists(parquet_path) and fs.exists(csv_path)
            else parquet_path
        )

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table by name. If ``columns`` is given, only those columns are required and returned."""
        csv_format = self.csv_format or CsvFormat(
            multiline=is_enabled(self.spark, MULTILINE_CSV)
        )
        text_ids = (
            is_enabled(self.spark, TEXT_IDS) if self.text_ids is None else self.text_ids
        )
        schema = select_fields(SCHEMAS[name], columns or SCHEMAS[name].names)
        return read_input(self.spark, self.path(name), schema, csv_format, text_ids)

    @cached_property
    def employee_calls(self) -> DataFrame:
        return self.read("employee_calls")

    @cached_property
    def employee_sales(self) -> DataFrame:
        return self.read("employee_sales")

    @cached_property
    def call_sales(self) -> DataFrame:
        return self.read("call_sales")

    @cached_property
    def employee_updates(self) -> DataFrame:
        return self.read("employee_updates")

    @cached_property
    def csv_lines(self) -> DataFrame:
        return self.read("csv_lines")
