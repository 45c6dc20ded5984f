"""Tests for the query plan properties that performance at scale depends on."""

import re
from unittest import mock

from calltally.insights import estimates, trends
from calltally.listings.sales import largest_sales_per_caller
from calltally.models.caller_strength import estimate_caller_strengths
from calltally.reports import employees, sales
from calltally.sources import Tables
from tests.support import assert_rows_equal, get_executed_plan, collect_rows, settings


def test_product_report_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    tables = Tables(spark, small_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(
            sales.top_products_per_department(tables.employee_calls, tables.call_sales)
        )
    assert "EqualTo(country,Netherlands)" in plan
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<caller_id:bigint,country:string,product_sold:string,quantity:string>",
        "struct<id:bigint,area:string>",
    }


def test_partial_window_group_limit_runs_before_single_shuffle(spark, small_dir):
    _, before_shuffle = get_executed_plan(
        largest_sales_per_caller(Tables(spark, small_dir).call_sales)
    ).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_top_sellers_avoids_global_sort(spread_out, small_dir):
    tables = Tables(spread_out, small_dir)
    plan = get_executed_plan(
        employees.top_sellers(tables.employee_calls, tables.employee_sales)
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_totals_and_percentiles_avoid_join_explosion_on_duplicate_ids(spark):
    """One id has 300,000 rows in both tables. Materializing its 90 billion joined rows would take hours."""
    num_rows = 300_000
    base_df = spark.range(num_rows).selectExpr(
        f"id div {num_rows} AS id", "id + 1 AS number"
    )
    calls_df = base_df.selectExpr(
        "id", "'IT' AS area", "'4' AS calls_made", "'3' AS calls_successful"
    )
    sales_df = base_df.selectExpr("id", "string(number) AS sales_amount")
    num_pairs = num_rows**2
    total = num_pairs * (num_rows + 1) // 2
    assert_rows_equal(
        employees.department_breakdown(calls_df, sales_df),
        [("IT", f"{total:,}", 4 * num_pairs, 3 * num_pairs, 75)],
    )
    ((_, _, count, median),) = collect_rows(
        estimates.estimate_amount_percentiles(calls_df, sales_df, [50])
    )
    assert count == num_pairs and abs(median - num_rows // 2) <= num_rows // 1000


def test_caller_strength_salts_company_key_and_avoids_shuffled_hash_join(
    spread_out, odd_dir
):
    plan = get_executed_plan(
        estimate_caller_strengths(Tables(spread_out, odd_dir).call_sales, sweeps=2)
    )
    assert "ShuffledHashJoin" not in plan and re.search(
        r"hashpartitioning\(company#\d+, _salt", plan
    )


def test_caller_strength_does_not_broadcast_effects(spark):
    sales_df = spark.range(200).selectExpr(
        "id % 20 AS caller_id", "string(id % 7) AS company", "string(id) AS quantity"
    )
    strengths_df = estimate_caller_strengths(sales_df, sweeps=3)
    assert len(strengths_df.collect()) == 20
    plan = get_executed_plan(strengths_df)
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan


def test_leaderboard_avoids_range_partitioning_and_sort_merge_join(spark, small_dir):
    call_sales_df = Tables(spark, small_dir).call_sales
    with mock.patch.object(
        type(call_sales_df), "repartitionByRange", side_effect=AssertionError
    ):
        plan = get_executed_plan(trends.seller_leaderboard(call_sales_df))
    assert "rangepartitioning" not in plan and "SortMergeJoin" not in plan


def test_company_hll_sketches_are_grouped_by_department_not_caller(spark, small_dir):
    tables = Tables(spark, small_dir)
    plan = get_executed_plan(
        estimates.estimate_distinct_companies(tables.employee_calls, tables.call_sales)
    )
    grouping_keys = re.findall(r"keys=\[(.*?)\], functions=\[\w*hll_sketch_agg", plan)
    assert grouping_keys and not any("caller_id" in keys for keys in grouping_keys)
