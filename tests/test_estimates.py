from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from calltally.insights import estimates, queries
from tests.support import assert_rows_equal, connect_duckdb, collect_rows


def test_distinct_company_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT area, grouping(country) = 1, country, count(DISTINCT company)
        FROM call_sales JOIN employee_calls ON caller_id = id WHERE company IS NOT NULL
        GROUP BY GROUPING SETS ((area, country), (area))
    """)
    approx_counts = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_companies_reached(spark, data_dir))
    }
    assert approx_counts == {
        row[:3]: pytest.approx(row[3], rel=0.05) for row in exact_counts.fetchall()
    }


def test_distinct_company_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    sales_df = spark.range(300_000).selectExpr(
        "id div 100 AS caller_id", "'NL' AS country", "hex(id) AS company"
    )
    estimates_df = estimates.estimate_distinct_companies(
        spark.range(3000).withColumn("area", lit("IT")), sales_df.union(sales_df)
    )
    assert [row[3] for row in collect_rows(estimates_df)] == [
        pytest.approx(300_000, rel=0.05)
    ] * 2


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    area_amounts = connect_duckdb(data_dir).sql("""
        SELECT area, list_sort(list(sales_amount::DECIMAL(18, 2))) FROM employee_calls JOIN employee_sales USING (id)
        WHERE regexp_full_match(sales_amount, ' *[+-]?[0-9]{1,9}([.][0-9]{1,2})? *') GROUP BY area
    """)
    amounts = dict(area_amounts.fetchall())
    percentiles_df = queries.approx_sales_amount_percentiles(spark, data_dir)
    expected = [
        (area, percentile, len(amounts[area]))
        for area in amounts
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert_rows_equal(percentiles_df.drop("sales_amount"), expected)
    for area, percentile, count, amount in collect_rows(percentiles_df):
        ranks = range(
            bisect_left(amounts[area], amount) + 1,
            bisect_right(amounts[area], amount) + 1,
        )
        assert any(
            abs(rank - count * percentile / 100) <= count / 1000 + 1 for rank in ranks
        )


def test_finds_frequent_companies_in_long_tail_distribution(spark):
    company = (
        when(col("id") < 100, "just enough")
        .when(col("id") < 199, "one short")
        .otherwise(F.hex("id"))
    )
    sales_df = spark.range(100_000).select(company.alias("company")).repartition(7)
    assert collect_rows(estimates.find_frequent_companies(sales_df)) == [
        ("just enough", 100, 100_000)
    ]
