"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    struct,
    transform,
    translate,
    xxhash64,
)

#: Matches a word: a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    field_names = df.select(struct_column).schema[0].dataType.names
    temp_name = "_" * (1 + max(map(len, df.columns)))
    return (
        df.withColumn(temp_name, struct_column)
        .withColumns({name: col(temp_name)[name] for name in field_names})
        .drop(temp_name)
    )


def row_key(df: DataFrame, id_column: str, *content_columns: str) -> Column:
    """Build a compact key from the id and a content hash, to identify a row even if its id is null or duplicated."""
    digest = xxhash64(*content_columns, *map(isnull, content_columns))
    # Make the fields nullable up front, as Parquet does. Otherwise a join with a stored key would cast this key
    # and trigger a second shuffle.
    id_type = df.schema[id_column].dataType.simpleString()
    return struct(id_column, digest).cast(f"struct<id:{id_type},digest:bigint>")


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Return one row per key as ``key`` and ``row`` (a struct of all columns). Tasks deduplicate before the shuffle."""
    keyed = df.select(key.alias("key"), struct("*").alias("row"))
    hashable_columns = [
        f"row.`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype
    ]
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(*hashable_columns))
    )
    return keyed.withColumn("place", row_number).filter(col("place") == 1).drop("place")
