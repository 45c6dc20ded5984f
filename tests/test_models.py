"""Test exact models against reference calculations and backtest predictive models on holdout data."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from calltally.models import queries
from calltally.models.amount_fit import fit_amounts
from calltally.models.demand import forecast
from calltally.models.history import utc_day_start
from calltally.models.recommendations import recommend
from calltally.models.repeat_purchase import repeat_probabilities
from calltally.models.segments import cluster_employees
from calltally.session import BROADCAST_ROWS, TASK_CANDIDATES
from calltally.sources import Tables
from calltally.sources.schemas import CALL_SALES
from tests.support import (
    parse_amount,
    assert_rows_equal,
    at,
    parse_count,
    connect_duckdb,
    employees,
    create_df,
    collect_rows,
    settings,
)

OCTOBER = at("2025-10-01")
DECEMBER = at("2025-12-01")


def load_complete_sales(data_dir, columns):
    return [
        row
        for row in connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM call_sales")
        .fetchall()
        if None not in row
    ]


def load_complete_pairs(data_dir):
    pairs = connect_duckdb(data_dir).sql("""
        SELECT area, id, calls_made, calls_successful, sales_amount FROM employee_calls JOIN employee_sales USING (id)
    """)
    parsed_rows = [
        (*row[:2], parse_count(row[2]), parse_count(row[3]), parse_amount(row[4]))
        for row in pairs.fetchall()
    ]
    return [row for row in parsed_rows if None not in row[2:]]


def test_caller_strength_matches_ten_backfitting_iterations(spark, data_dir):
    rows = load_complete_sales(data_dir, "caller_id, company, quantity")
    sales = [
        (caller, company, math.log(parse_count(quantity)))
        for caller, company, quantity in rows
        if (parse_count(quantity) or 0) > 0
    ]
    mean = sum(y for _, _, y in sales) / max(len(sales), 1)

    def estimate_effects(residuals):
        totals, counts = Counter(), Counter()
        for key, residual in residuals:
            totals[key] += residual
            counts[key] += 1
        return {key: totals[key] / (counts[key] + 5) for key in counts}

    company_effects = Counter()
    for _ in range(10):
        caller_effects = estimate_effects(
            (caller, y - mean - company_effects[company])
            for caller, company, y in sales
        )
        company_effects = estimate_effects(
            (company, y - mean - caller_effects[caller]) for caller, company, y in sales
        )
    sale_counts = Counter(caller for caller, _, _ in sales)
    expected = [
        (caller, sale_counts[caller], math.exp(effect))
        for caller, effect in caller_effects.items()
    ]
    assert_rows_equal(queries.caller_strength(spark, data_dir), expected)


def test_amount_fit_matches_numpy_least_squares(spark, data_dir):
    pairs = load_complete_pairs(data_dir)
    expected = []
    for area, count in Counter(pair[0] for pair in pairs).items():
        if count >= 30:
            matrix = np.array(
                [(1, *pair[2:]) for pair in pairs if pair[0] == area], dtype=float
            )
            coefficients, (squared_error,), *_ = np.linalg.lstsq(
                matrix[:, :3], matrix[:, 3]
            )
            expected.append(
                (
                    area,
                    count,
                    *coefficients,
                    1 - squared_error / (matrix[:, 3].var() * count),
                )
            )
    assert_rows_equal(queries.fit_sales_amount(spark, data_dir), expected)


def test_amount_fit_distinguishes_singular_from_ill_conditioned_inputs(spark):
    records = [("collinear", 2 * n + 1, n, n * n) for n in range(30)] + [
        ("too few", n, n * n, n) for n in range(29)
    ]
    records += [("flat", n, n * n, 5) for n in range(30)]
    calls_with_outlier = [(10**8, 10**8), *((n, n % 2) for n in range(29))]
    records += [
        ("outlier", made, successful, 3 + 2 * made - successful)
        for made, successful in calls_with_outlier
    ]
    assert_rows_equal(
        fit_amounts(*employees(spark, records)),
        [
            ("collinear", 30, None, None, None, None),
            ("flat", 30, 5.0, 0.0, 0.0, None),
            ("outlier", 30, 3.0, 2.0, -1.0, 1.0),
        ],
    )


def test_segments_are_compact_and_cover_all_valid_pairs(spark, data_dir):
    result_df = queries.segment_employees(spark, data_dir)
    pairs = load_complete_pairs(data_dir)
    valid_pairs = [
        (employee_id, made, successful / made, amount)
        for _, employee_id, made, successful, amount in pairs
        if 0 <= successful <= made > 0
    ]
    assert_rows_equal(result_df.drop("segment"), valid_pairs)
    if not valid_pairs:
        return
    matrix = np.array([row[1:] for row in collect_rows(result_df)], dtype=float)
    points = matrix[:, :3] / matrix[:, :3].std(axis=0)
    segments = matrix[:, 3].astype(int)
    assert set(segments) == {0, 1, 2, 3}
    distances = np.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    is_high_volume = points[:, 0] > points[:, 0].mean()
    baseline_inertia = sum(
        cluster.var(axis=0).sum() * len(cluster)
        for cluster in (points[is_high_volume], points[~is_high_volume])
    )
    assert segments.choose(distances).sum() < baseline_inertia


@pytest.mark.parametrize("others, segments", [([], 1), ([1.01, 1.02, 900_000_000], 4)])
def test_segment_count_for_nearly_identical_employees(spark, others, segments):
    records = [("IT", 10, 5, amount) for amount in [1] * 500 + others]
    assignments = set(
        collect_rows(
            cluster_employees(*employees(spark, records)).select(
                "sales_amount", "segment"
            )
        )
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == segments


def load_baskets(data_dir):
    train_baskets, holdout_baskets = {}, {}
    for company, product, sold_at in load_complete_sales(
        data_dir, "company, product_sold, sold_at"
    ):
        (train_baskets if sold_at < OCTOBER else holdout_baskets).setdefault(
            company, set()
        ).add(product)
    return train_baskets, holdout_baskets


def test_recommends_up_to_three_unpurchased_products_per_company(spark, data_dir):
    train_baskets, _ = load_baskets(data_dir)
    known_products = set().union(*train_baskets.values())
    recommendations_by_company = {company: [] for company in train_baskets}
    for company, *recommendation in sorted(
        collect_rows(queries.recommend_products(spark, data_dir))
    ):
        recommendations_by_company[company].append(recommendation)
    for company, recommendations in recommendations_by_company.items():
        candidates = known_products - train_baskets[company]
        assert [rank for rank, _, _ in recommendations] == list(
            range(1, min(3, len(candidates)) + 1)
        )
        assert len({product for _, product, _ in recommendations} & candidates) == len(
            recommendations
        )
        scores = [score for _, _, score in recommendations]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, medium_dir):
    train_baskets, holdout_baskets = load_baskets(medium_dir)
    buyer_counts = Counter(
        product for basket in train_baskets.values() for product in basket
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not holdout_baskets.get(company, set()).isdisjoint(
            [product for product in popular_products if product not in basket][:3]
        )
        for company, basket in train_baskets.items()
    )
    recommendations = collect_rows(queries.recommend_products(spark, medium_dir))
    assert (
        len(
            {
                company
                for company, _, product, _ in recommendations
                if product in holdout_baskets.get(company, ())
            }
        )
        > 1.3 * baseline_hits
    )


@pytest.mark.parametrize("broadcast_rows", [BROADCAST_ROWS.default, 0])
def test_recommendation_scoring_bounds_partition_size(spark, broadcast_rows):
    columns = [
        "string(id div 2) AS company",
        "string(id % 11) AS product_sold",
        "timestamp'2025-01-02' AS sold_at",
    ]
    sales_df = spark.range(2_000).selectExpr(*columns)
    with settings(
        spark, {TASK_CANDIDATES.key: 500, BROADCAST_ROWS.key: broadcast_rows}
    ):
        rows = collect_rows(
            recommend(sales_df, OCTOBER.date()).withColumn("task", spark_partition_id())
        )
    assert (
        len(rows) == 3_000
        and max(Counter(partition_id for *_, partition_id in rows).values()) < 250
    )
    assert_rows_equal(recommend(sales_df, OCTOBER.date()), [row[:-1] for row in rows])


def test_predicts_repeat_probability_for_every_company_in_history(spark, data_dir):
    timestamps_by_company = {}
    for company, sold_at in load_complete_sales(data_dir, "company, sold_at"):
        if sold_at < OCTOBER:
            timestamps_by_company.setdefault(company, []).append(sold_at)
    result_df = queries.predict_repeat_purchase(spark, data_dir)
    assert_rows_equal(
        result_df.drop("probability"),
        [
            (company, len(timestamps), max(timestamps))
            for company, timestamps in timestamps_by_company.items()
        ],
    )
    assert all(0 <= row[-1] <= 1 for row in collect_rows(result_df))


def test_repeat_probabilities_meet_auc_threshold_and_beat_constant_baseline(
    spark, medium_dir
):
    sales = load_complete_sales(medium_dir, "company, sold_at")
    holdout_buyers = {
        company
        for company, sold_at in sales
        if OCTOBER <= sold_at < OCTOBER + timedelta(days=90)
    }
    rows = collect_rows(queries.predict_repeat_purchase(spark, medium_dir))
    probabilities = np.array([row[-1] for row in rows])
    labels = np.array([row[0] in holdout_buyers for row in rows])
    assert (probabilities[labels][:, None] > probabilities[~labels]).mean() >= 0.75
    assert ((probabilities - labels) ** 2).mean() < labels.var()


def load_weekly_units(data_dir):
    units = Counter()
    sales = load_complete_sales(
        data_dir, "country, product_sold, sold_at, coalesce(quantity, '')"
    )
    for country, product, sold_at, quantity in sales:
        week_start = (
            DECEMBER + (sold_at - DECEMBER) // timedelta(weeks=1) * timedelta(weeks=1)
        ).date()
        units[country, product, week_start] += parse_count(quantity) or 0
    return units


def test_every_series_has_four_finite_non_negative_forecasts(spark, data_dir):
    units = load_weekly_units(data_dir)
    series = {key[:2] for key in units if key[2] < DECEMBER.date()}
    result_df = queries.forecast_product_demand(spark, data_dir)
    weeks = [date(2025, 12, day) for day in (1, 8, 15, 22)]
    expected = [
        (*key, week, units[(*key, date(2025, 11, 24))])
        for key in series
        for week in weeks
    ]
    assert_rows_equal(result_df.drop("forecast_quantity"), expected)
    assert all(0 <= row[-1] < math.inf for row in collect_rows(result_df))


def test_forecast_beats_naive_last_week_baseline(spark, medium_dir):
    units = load_weekly_units(medium_dir)
    rows = collect_rows(queries.forecast_product_demand(spark, medium_dir))
    baseline_error, forecast_error = (
        sum((row[column] - units[row[:3]]) ** 2 for row in rows) for column in (3, 4)
    )
    assert forecast_error < 0.8 * baseline_error


def test_forecast_extrapolates_trend_and_requires_monday_cutoff(spark):
    sales = [
        {
            "country": "NL",
            "product_sold": "A",
            "quantity": "1",
            "sold_at": DECEMBER - timedelta(weeks=weeks_ago),
        }
        for weeks_ago in range(1, 21)
        for _ in range(int(500 * 1.01**-weeks_ago))
    ]
    sales_df = create_df(spark, sales, CALL_SALES)
    actual = [
        row[-1] for row in sorted(collect_rows(forecast(sales_df, DECEMBER.date())))
    ]
    assert actual == pytest.approx(
        [500 * 1.01**weeks_ahead for weeks_ahead in range(4)], rel=0.003
    )
    with pytest.raises(ValueError, match="Monday"):
        forecast(sales_df, date(2025, 12, 2))


@pytest.mark.parametrize("model", [recommend, repeat_probabilities, forecast])
def test_models_ignore_sales_after_cutoff(spark, small_dir, model):
    cutoff = date(2025, 9, 1)
    sales_df = Tables(spark, small_dir).call_sales
    assert_rows_equal(
        model(sales_df, cutoff),
        collect_rows(
            model(sales_df.filter(col("sold_at") < utc_day_start(cutoff)), cutoff)
        ),
    )
