"""Check that every query with a reference SQL implementation returns exactly the same result."""

import pytest

from calltally.catalog import discover_queries, read_reference_sql
from tests.support import assert_matches_sql, connect_duckdb, settings

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if read_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        read_reference_sql(QUERIES_WITH_SQL[name]),
        data_dir,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_data(odd_dir, name):
    assert (
        connect_duckdb(odd_dir)
        .sql(read_reference_sql(QUERIES_WITH_SQL[name]))
        .fetchall()
    )


@pytest.mark.parametrize(
    "name",
    [
        "report_department_breakdown",
        "readable_employee_figures",
        "load_call_sales_csv",
        "sort_sales_by_quantity",
    ],
)
def test_query_matches_reference_sql_with_ansi_and_aqe_disabled(spark, odd_dir, name):
    with settings(
        spark,
        {"spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, odd_dir),
            read_reference_sql(QUERIES_WITH_SQL[name]),
            odd_dir,
        )
