"""Input table schemas. Counts, ages and monetary amounts remain strings until a job parses them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


#: Each employee's department and call counts.
EMPLOYEE_CALLS = _build_schema(
    id=_ID, area=_TEXT, calls_made=_TEXT, calls_successful=_TEXT
)

#: Each employee's personal details and sales total.
EMPLOYEE_SALES = _build_schema(id=_ID, name=_TEXT, address=_TEXT, sales_amount=_TEXT)

#: One row per delivery of a sale record; a record may be redelivered as a duplicate or a correction.
CALL_SALES = _build_schema(
    sale_id=_ID,
    caller_id=_ID,
    company=_TEXT,
    country=_TEXT,
    product_sold=_TEXT,
    quantity=_TEXT,
    age=_TEXT,
    sold_at=_INSTANT,
    received_at=_INSTANT,
)

#: Change records for ``employee_calls``; each replaces the employee's entire row.
EMPLOYEE_UPDATES = _build_schema(
    update_id=_ID,
    id=_ID,
    area=_TEXT,
    calls_made=_TEXT,
    calls_successful=_TEXT,
    has_left=BooleanType(),
    updated_at=_INSTANT,
)

#: The branch offices' CSV files, one row per line; line 1 of each file is its header.
CSV_LINES = _build_schema(file_id=_ID, line_no=_ID, feed=_TEXT, line_text=_TEXT)

SCHEMAS = {
    "employee_calls": EMPLOYEE_CALLS,
    "employee_sales": EMPLOYEE_SALES,
    "call_sales": CALL_SALES,
    "employee_updates": EMPLOYEE_UPDATES,
    "csv_lines": CSV_LINES,
}


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, preserving their order in ``schema``."""
    selected = set(names)
    return StructType([field for field in schema if field.name in selected])


def build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, _TEXT) for name in names])


def with_text_ids(schema: StructType) -> StructType:
    """Return ``schema`` with the employee ID columns typed as strings."""
    id_columns = ("id", "caller_id")
    return StructType(
        [
            StructField(field.name, _TEXT) if field.name in id_columns else field
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(columns).filter("false")
