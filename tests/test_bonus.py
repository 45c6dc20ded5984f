from decimal import Decimal

from pyspark.sql import functions as F

from calltally.bonus import awards, queries
from tests.support import assert_rows_equal, employees, collect_rows


def test_candidate_selection_keeps_ties_and_drops_only_dominated_employees(spark):
    records = [
        ("IT", 100, 90, 10),
        ("IT", 50, 45, 10),
        ("IT", 100, 90, 9),
        ("IT", 100, 80, 10),
        ("IT", 100, 10, 11),
    ]
    records += [
        ("HR", 19, 19, 99),
        ("HR", 100, 90, 10),
        (None, 20, 0, 1),
        (None, 2, 1, 0),
    ]
    employee_dfs = employees(spark, records)
    assert_rows_equal(
        awards.select_bonus_candidates(*employee_dfs).select("id"),
        [(0,), (1,), (4,), (5,), (7,), (8,)],
    )
    assert_rows_equal(
        awards.select_bonus_candidates(*employee_dfs, min_calls=20).select("id"),
        [(0,), (1,), (4,), (6,), (7,)],
    )


def test_pool_includes_sales_of_employees_with_invalid_call_counts(spark):
    records = [
        ("IT", 10, 8, 100),
        ("IT", "n/a", 8, 200),
        ("IT", 0, 0, 300),
        ("IT", 5, 9, 500),
        ("IT", 9, 9, -100),
    ]
    assert_rows_equal(
        awards.compute_bonus_payouts(*employees(spark, records)).select(
            "id", "pool", "bonus"
        ),
        [(0, 10, 10)],
    )


def test_uneven_pool_split_allocates_rounding_remainder(spark):
    records = [("IT", 10, 8, 10)] * 3 + [("IT", 4, 3, 70), ("HR", 10, 1, 500)]
    payouts_df = awards.compute_bonus_payouts(*employees(spark, records))
    assert_rows_equal(
        payouts_df.select("id", "bonus"),
        [(0, Decimal("0.33")), (1, Decimal("0.33")), (2, Decimal("0.34"))],
    )


def test_bonuses_sum_to_pool_and_are_within_one_cent_of_exact_share(
    spread_out, small_dir
):
    payouts_df = queries.bonus_payouts(spread_out, small_dir)
    totals = {
        area: sums
        for area, *sums in collect_rows(
            payouts_df.groupBy("area").agg(F.sum("sales_amount"), F.sum("bonus"))
        )
    }
    assert totals
    for area, _, amount, pool, bonus in collect_rows(payouts_df):
        total_sales, total_bonus = totals[area]
        assert total_bonus == pool and abs(
            bonus - pool * amount / total_sales
        ) < Decimal("0.01")
