"""Helpers for building test inputs and comparing results."""

import csv
import itertools
import os
import re
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calltally.files import FileSystemClient
from calltally.sources.schemas import EMPLOYEE_CALLS, EMPLOYEE_SALES, SCHEMAS


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def parse_count(text):
    return int(text) if re.fullmatch(" *[+-]?[0-9]{1,9} *", text or "") else None


def parse_amount(text):
    return (
        Decimal(text)
        if re.fullmatch(" *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *", text or "")
        else None
    )


def sum_quantities(sales):
    """Return the sum of the parseable quantities, or None if there are none."""
    counts = [
        count for sale in sales if (count := parse_count(sale["quantity"])) is not None
    ]
    return sum(counts) if counts else None


def create_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def employees(spark, records):
    """Build both employee DataFrames from (area, calls_made, calls_successful, sales_amount) records."""
    call_rows = [
        (n, area, str(made), str(successful))
        for n, (area, made, successful, _) in enumerate(records)
    ]
    sales_rows = [(n, None, None, str(record[3])) for n, record in enumerate(records)]
    return create_df(spark, call_rows, EMPLOYEE_CALLS), create_df(
        spark, sales_rows, EMPLOYEE_SALES
    )


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def write_tables(folder, **tables):
    """Write each input table as three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        for part in range(3):
            write_parquet(
                folder / f"{name}.parquet" / f"{part}.parquet",
                tables.get(name, [])[part::3],
                schema,
            )
    return str(folder)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_rows(df):
    """Collect a DataFrame as tuples, preserving row order and converting timestamps to UTC."""
    return [
        _to_utc(row)
        for row in zip(*(column.to_pylist() for column in df.toArrow().columns))
    ]


def assert_rows_equal(df, expected):
    """Assert that rows match, including duplicates but ignoring order. Floats are compared with a tolerance."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(_to_utc, expected), key=_sort_key)
    assert actual_rows == [
        tuple(_approx_if_float(value) for value in row) for row in expected_rows
    ]


def assert_matches_sql(df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert [dtype for _, dtype in df.dtypes] == [
        _to_spark_type(dtype) for dtype in expected.types
    ]
    assert_rows_equal(df, expected.fetchall())


def list_csv_files(folder):
    return sorted(Path(folder).glob("*.csv"))


def csv_records(path):
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file, escapechar="\\", doublequote=False))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_components(nodes, is_adjacent):
    """Find connected components by brute-force pairwise comparison."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if is_adjacent(node, other)}
            unvisited -= neighbors
            component.extend(neighbors)
        components.append(frozenset(component))
    return components


def is_within_one_edit(a, b):
    """Return whether two strings are equal or differ by one insertion, deletion or substitution."""
    n = len(os.path.commonprefix([a, b]))
    return a[n + 1 :] in (b[n + 1 :], b[n:]) or a[n:] == b[n + 1 :]


@contextmanager
def stop_at_record(path_part, skip=0):
    """Inject a failure just before a job commits a record whose path contains ``path_part``."""
    create_record = FileSystemClient.create_record
    match_counter = itertools.count()

    def create_or_fail(fs, path, record):
        if path_part in path and next(match_counter) >= skip:
            raise InterruptedError("stopped by the test")
        create_record(fs, path, record)

    expect_failure = pytest.raises(Exception, match="stopped by the test")
    with mock.patch.object(
        FileSystemClient, "create_record", create_or_fail
    ), expect_failure:
        yield


@contextmanager
def settings(spark, options):
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_utc(row):
    def convert(value):
        if not isinstance(value, datetime):
            return value
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )

    return tuple(map(convert, row))


def _sort_key(row):
    """Sort by non-float values first so that floating-point error does not misalign rows."""
    exact_key = [
        (
            value is None or isinstance(value, float),
            None if isinstance(value, float) else value,
        )
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _to_spark_type(duckdb_type):
    name = str(duckdb_type).lower()
    return {"varchar": "string", "integer": "int"}.get(name, name)
