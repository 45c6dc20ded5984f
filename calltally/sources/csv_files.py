"""Read and validate CSV files with a header row."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit
from pyspark.sql.types import StructType

from calltally.files import FileSystemClient
from calltally.sources.schemas import build_string_schema

# Spark reads "" as null unless another null marker is set. Unicode noncharacters do not occur in real text.
_UNUSED_NULL_MARKER = chr(0xFFFF) + chr(0xFDD0)


@dataclass(frozen=True)
class CsvFormat:
    """CSV parsing options.

    :param escape: character that escapes a quote inside a quoted field: a backslash, as in the branch
        offices' files, or a second quote, as in RFC 4180.
    :param multiline: whether fields may contain line breaks. If so, each file is read by a single task.
    :param keep_empty_text: whether to read ``""`` as an empty string. An unquoted empty field is always null.
    """

    escape: str = "\\"
    multiline: bool = False
    keep_empty_text: bool = False

    def reader_options(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "escape": self.escape,
            "multiLine": self.multiline,
            "nullValue": _UNUSED_NULL_MARKER if self.keep_empty_text else "",
        }


#: One record per line, so that Spark can split large files across tasks.
SPLITTABLE = CsvFormat()
#: Round-trips the values written by :func:`calltally.sinks.write_csv` exactly.
LOSSLESS = CsvFormat(multiline=True, keep_empty_text=True)


def require_path(spark: SparkSession, path: str) -> None:
    if not FileSystemClient(spark).exists(path):
        raise ValueError(f"Input {path} does not exist.")


def require_single_line_records(
    spark: SparkSession, path: str, csv_format: CsvFormat
) -> None:
    """Refuse files that are to be read line by line if a line ends inside a quoted field.

    Spark would cut the field short, lose the fields after it and take the next line for a record of its own.
    """
    if csv_format.multiline:
        return
    require_path(spark, path)
    escape = re.escape(csv_format.escape)
    quoted_prefix = (
        '"(?:[^"]++|"")*+'
        if csv_format.escape == '"'
        else f'"(?:[^"{escape}]++|{escape}.?)*+'
    )
    unclosed_quote_pattern = (
        rf'(?s)\A(?:(?:{quoted_prefix}"|(?!"))[^,]*+,)*+{quoted_prefix}\z'
    )
    line = col("value")
    malformed_df = spark.read.text(path).filter(
        line.contains('"') & line.rlike(unclosed_quote_pattern)
    )
    if malformed_row := malformed_df.select(
        "_metadata.file_name", left(line, lit(80))
    ).first():
        raise ValueError(
            f"A line of {malformed_row[0]} ends inside a quoted field: {malformed_row[1]!r}. Read it as multiline CSV if fields may "
            "hold line breaks, or load it as a delivery to set broken lines aside."
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    csv_format: CsvFormat = SPLITTABLE,
) -> DataFrame:
    """Read a CSV file, folder or glob. Without ``schema``, every header column is read as a string.

    Types are never inferred. Each file's header is validated on read, so a file with a different column
    order fails the job; use :mod:`calltally.ingest` to load files with mixed layouts.

    :raises ValueError: if ``path`` does not exist.
    """
    require_path(spark, path)
    options = csv_format.reader_options()
    if schema is None:
        schema = build_string_schema(spark.read.options(**options).csv(path).columns)
    return spark.read.options(**options, enforceSchema=False).schema(schema).csv(path)
