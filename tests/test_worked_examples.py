"""Query tests with hand-calculated results for a small fictional dataset containing nulls, ties and duplicates."""

from datetime import date
from decimal import Decimal

import pytest

from calltally.buyers.loyalty import active_companies
from calltally.catalog import discover_queries
from calltally.exports.clean_sales import clean_sales
from calltally.insights.trends import department_trend, seller_leaderboard
from calltally.quality.deliveries import get_corrections
from calltally.quality.outliers import find_quantity_outliers
from calltally.sources.schemas import CALL_SALES, EMPLOYEE_CALLS
from tests.support import assert_rows_equal, at, create_df, collect_rows, write_tables

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))


def to_timestamp(day):
    return day and at(f"2025-{day}")


CALLS = [
    *[(1, "IT", "10", "8")] * 2,
    (2, "IT", "100", "60"),
    (3, None, "n/a", "5"),
    (None, "it ", "0", "1"),
]
PEOPLE = [
    (1, "Ann", "1234 AB, Oss", "90.00"),
    (2, "Ann", "Weg 1, 1299 zd, Ede", " 30.5"),
    (3, None, "74776 GDC", "-4"),
    (4, "Bo", None, "x"),
    (None, "Cy", "5555 EE, Urk", "7"),
]
SALES = [
    *[
        (
            1,
            1,
            "Acme",
            "NL",
            "Pen",
            "5",
            "30",
            to_timestamp("01-10"),
            to_timestamp("01-10"),
        )
    ]
    * 2,
    (
        2,
        2,
        "Acme",
        "NL",
        "Ink",
        "10",
        "39",
        to_timestamp("01-31T23:00"),
        to_timestamp("02-02"),
    ),
    (
        3,
        2,
        "Bolt",
        "NL",
        "Pen",
        "20",
        "45",
        to_timestamp("03-05"),
        to_timestamp("03-05"),
    ),
    (
        4,
        1,
        "Bolt",
        None,
        "Ink",
        "n/a",
        "-1",
        to_timestamp("03-06"),
        to_timestamp("03-04"),
    ),
    (5, 9, None, "nl", None, "2", None, None, to_timestamp("03-07")),
    (
        6,
        3,
        "Core",
        "NL",
        "Pen",
        "1",
        "50",
        to_timestamp("03-07"),
        to_timestamp("03-07"),
    ),
]
UPDATES = [
    (1, 2, "HR", "100", "60", False, to_timestamp("02-01")),
    *[(2, 1, None, None, None, True, to_timestamp("03-06"))] * 2,
]

EXPECTED = {
    "bonus_threshold_sweep": [
        *(("IT", threshold, 2, 1, 2, 1) for threshold in (50, 55)),
        *(("IT", threshold, 2, 0, 1, 0) for threshold in (60, 65, 70, 75)),
        *(("IT", threshold, 2, 0, 0, 0) for threshold in (80, 85, 90, 95)),
        *((None, threshold, 1, 0, 0, 0) for threshold in range(50, 100, 5)),
    ],
    "employee_scorecard": [
        (1, "IT", 0.8, 90, 3, 2, 10, "Pen"),
        (2, "IT", 0.6, Decimal("30.5"), 2, 2, 30, "Ink"),
        (3, None, None, -4, 1, 1, 1, "Pen"),
    ],
    "postcode_district_breakdown": [
        ("IT", "12", 1, 180, 0.8),
        ("IT", None, 1, Decimal("30.5"), 0.6),
        (None, "47", 1, -4, None),
    ],
    "average_age_callers_equal": [
        ("IT", 2, 143 / 5, (59 / 3 + 42) / 2),
        (None, 1, 50.0, 50.0),
    ],
    "sales_amount_by_country": [
        (True, "NL", 3, 60 + 30.5 - 4),
        (True, None, 1, 30.0),
        (False, None, 1, 7.0),
    ],
    "sales_subtotals": [
        (3, "IT", "NL", "Pen", 5, 2, 40),
        (3, "IT", "NL", "Ink", 1, 1, 10),
        (3, "IT", None, "Ink", 2, 1, None),
        (3, None, "NL", "Pen", 1, 1, 1),
        (2, "IT", "NL", None, 6, 2, 50),
        (2, "IT", None, None, 2, 1, None),
        (2, None, "NL", None, 1, 1, 1),
        (1, "IT", None, None, 8, 2, 50),
        (1, None, None, None, 1, 1, 1),
        (0, None, None, None, 9, 3, 51),
    ],
    "top_companies_per_country": [
        ("NL", "Acme", 20, 2, 20 / 41, 1),
        ("NL", "Bolt", 20, 1, 20 / 41, 2),
        ("NL", "Core", 1, 1, 1 / 41, 3),
        (None, "Bolt", 0, 1, None, 1),
    ],
    "top_products_per_age_band": [
        ("NL", 30, "Ink", 10, 1),
        ("NL", 30, "Pen", 10, 2),
        ("NL", 40, "Pen", 20, 1),
        ("NL", 50, "Pen", 1, 1),
        ("nl", None, None, 2, 1),
        (None, None, "Ink", None, 1),
    ],
    "products_bought_together": [("Ink", "Pen", 2, 2, 3, 1.0)],
    "monthly_department_trend": [
        ("IT", JANUARY, 2, 30, None, 30),
        ("IT", MARCH, 2, 20, None, 50),
        (None, MARCH, 1, 1, None, 1),
    ],
    "sales_by_department_at_sale_time": [
        ("initial", "IT", 3, 20),
        ("initial", None, 1, 1),
        ("update", "HR", 1, 20),
        ("left", None, 1, None),
        ("unknown", None, 1, 2),
    ],
    "profile_number_columns": [
        ("calls_made", 0, 4, 1, 0, 0, 100, 120),
        ("calls_successful", 0, 5, 0, 0, 1, 60, 82),
        ("sales_amount", 0, 4, 1, 1, -4, 90, Decimal("123.5")),
        ("quantity", 0, 6, 1, 0, 1, 20, 43),
        ("age", 1, 6, 0, 1, -1, 50, 193),
    ],
    "validate_employee_calls": [
        *[(*CALLS[0], "repeated_id")] * 2,
        *((*CALLS[3], rule) for rule in ("missing_area", "bad_count")),
        *(
            (*CALLS[4], rule)
            for rule in ("missing_id", "no_calls", "too_many_successes")
        ),
    ],
    "validate_employee_sales": [
        *((*PEOPLE[2], rule) for rule in ("missing_name", "no_postcode", "bad_amount")),
        *((*PEOPLE[3], rule) for rule in ("no_postcode", "bad_amount")),
        (*PEOPLE[4], "missing_id"),
    ],
    "validate_call_sales": [
        *(
            (*SALES[4], rule)
            for rule in (
                "missing_country",
                "bad_quantity",
                "implausible_age",
                "received_before_sold",
            )
        ),
        *((*SALES[5], rule) for rule in ("unknown_caller", "missing_product")),
    ],
    "employee_id_coverage": [
        (1, 2, 1, 3, "repeated"),
        (4, 0, 1, 0, "missing"),
        (9, 0, 0, 1, "missing"),
    ],
    "reconcile_country_quantities": [
        ("NL", 5, 41, 0, 10, 51),
        ("nl", 1, 2, 2, 0, 0),
        (None, 1, 0, 0, 0, 0),
    ],
    "namesakes_in_department": [("IT", "Ann", 2, 1, 2, 2)],
    "label_spelling_variants": [("area", "it ", "IT", 1), ("country", "nl", "NL", 1)],
    "delivery_delays": [("NL", 0, 3, 0.75), ("NL", 2, 1, 1.0), (None, 0, 1, 1.0)],
    "company_cohort_retention": [
        (JANUARY, 0, 1, 1, 1.0),
        (JANUARY, 1, 0, 1, 0.0),
        (JANUARY, 2, 0, 1, 0.0),
        (MARCH, 0, 2, 2, 1.0),
    ],
    "company_volume_classes": [
        ("NL", "Acme", 20, 20 / 41, "A"),
        ("NL", "Bolt", 20, 40 / 41, "A"),
        ("NL", "Core", 1, 1.0, "C"),
    ],
    "accounts_to_reassign": [("Acme", 3, 1, 2), ("Bolt", 2, 1, 2)],
    "best_salesperson_by_quantity": [
        ("NL", 2, "Ann", 2, 30),
        (None, 1, "Ann", 1, None),
    ],
    "top_products_per_department_and_country": [
        ("NL", "IT", "Pen", 40, 1),
        ("NL", "IT", "Ink", 10, 2),
        ("NL", None, "Pen", 1, 1),
        (None, "IT", "Ink", None, 1),
    ],
}


def sales(spark, column_names, rows):
    return create_df(
        spark,
        [dict(zip(column_names.split(), row, strict=True)) for row in rows],
        CALL_SALES,
    )


@pytest.fixture(scope="module")
def business(tmp_path_factory):
    tables = {
        "employee_calls": CALLS,
        "employee_sales": PEOPLE,
        "call_sales": SALES,
        "employee_updates": UPDATES,
    }
    return write_tables(tmp_path_factory.mktemp("business"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, business, name):
    assert_rows_equal(discover_queries()[name](spark, business), EXPECTED[name])


def test_totals_reconcile_on_edge_case_tables(spark, odd_dir):
    def run_query(name):
        return collect_rows(discover_queries()[name](spark, odd_dir))

    subtotals = run_query("sales_subtotals")
    assert (
        len({sum(row[4] for row in subtotals if row[0] == depth) for depth in range(4)})
        == 1
    )
    for *_, source_qty, dropped_qty, duplicated_qty, joined_qty in run_query(
        "reconcile_country_quantities"
    ):
        assert joined_qty == source_qty - dropped_qty + duplicated_qty
    (total_amount,) = [
        row[-1]
        for row in run_query("profile_number_columns")
        if row[0] == "sales_amount"
    ]
    assert sum(
        row[-1] for row in run_query("sales_amount_by_country")
    ) == pytest.approx(float(total_amount))
    netherlands_rows = {
        row[1:]
        for row in run_query("top_products_per_department_and_country")
        if row[0] == "Netherlands"
    }
    assert netherlands_rows == set(run_query("report_top_products_netherlands"))
    qualifying_counts = {row[:2]: row[3:] for row in run_query("bonus_threshold_sweep")}
    for (area, threshold), counts in qualifying_counts.items():
        assert all(
            count >= next_count
            for count, next_count in zip(
                counts, qualifying_counts.get((area, threshold + 5), ())
            )
        )


def test_leaderboard_previous_rank_covers_all_callers_in_prior_month(spread_out):
    january_sales = [(1, "9"), (2, "5"), (3, "5"), (4, "5"), (5, "n/a")]
    rows = [(*sale, to_timestamp("01-31T23:59")) for sale in january_sales]
    rows += [
        (4, "4", to_timestamp("02-01")),
        (4, "4", to_timestamp("02-01")),
        (6, "8", to_timestamp("02-02")),
        (4, "1", to_timestamp("04-01")),
    ]
    sales_df = sales(
        spread_out,
        "caller_id quantity sold_at",
        rows + [(None, "99", to_timestamp("02-02")), (1, "99", None)],
    )
    assert_rows_equal(
        seller_leaderboard(sales_df, n=2).drop("country"),
        [
            (JANUARY, 1, 9, 1, None),
            (JANUARY, 2, 5, 2, None),
            (FEBRUARY, 4, 8, 1, 4),
            (FEBRUARY, 6, 8, 2, None),
            (APRIL, 4, 1, 1, None),
        ],
    )
    trend_df = department_trend(
        create_df(spread_out, [(4, "IT", None, None)], EMPLOYEE_CALLS), sales_df
    )
    assert_rows_equal(
        trend_df.drop("area", "callers"),
        [(JANUARY, 5, None, 5), (FEBRUARY, 8, 3, 13), (APRIL, 1, None, 14)],
    )


def test_active_companies_includes_days_without_sales(spread_out):
    rows = [("NL", "a", to_timestamp("01-01"))] * 2 + [
        ("NL", "b", to_timestamp("01-02"))
    ]
    rows += [(None, "a", to_timestamp("01-05")), ("NL", None, to_timestamp("01-04"))]
    expected_counts = {
        "NL": [(1, 1), (1, 2), (0, 1), (0, 0), (0, 0)],
        None: [(0, 0)] * 4 + [(1, 1)],
    }
    assert_rows_equal(
        active_companies(sales(spread_out, "country company sold_at", rows), days=2),
        [
            (country, date(2025, 1, day), *pair)
            for country, pairs in expected_counts.items()
            for day, pair in enumerate(pairs, 1)
        ],
    )


def test_sale_month_change_is_reported_as_correction(spread_out):
    original = (1, "5", to_timestamp("01-31T23:05:09.5"), to_timestamp("02-01"))
    corrected = (1, None, to_timestamp("02-01"), to_timestamp("02-03"))
    rows = [
        original,
        original,
        (*original[:3], to_timestamp("02-02")),
        corrected,
        (2, "7", None, to_timestamp("02-01")),
    ]
    assert_rows_equal(
        get_corrections(
            sales(spread_out, "sale_id quantity sold_at received_at", rows)
        ),
        [
            (1, to_timestamp("02-03"), "quantity", "5", None),
            (
                1,
                to_timestamp("02-03"),
                "sold_at",
                "2025-01-31T23:05:09.500000Z",
                "2025-02-01T00:00:00.000000Z",
            ),
        ],
    )


def test_quantity_outliers_include_sales_with_null_product(spark):
    quantities = ["2", "2", "2", "3", "3", "4", "4", "16", "17", "0", "n/a"]
    sales_df = sales(
        spark,
        "product_sold quantity",
        [(product, qty) for product in ("Pen", None) for qty in quantities],
    )
    outliers_df = find_quantity_outliers(sales_df).select(
        "product_sold", "quantity", "usual_quantity", "upper_limit"
    )
    assert_rows_equal(outliers_df, [("Pen", 17, 3, 16), (None, 17, 3, 16)])


def test_clean_sales_expands_unambiguous_country_abbreviations(spark):
    cases = {
        "Netherlands": "Netherlands",
        "netherlands ": "Netherlands",
        "NET": "Netherlands",
        "net": "Netherlands",
    }
    cases |= {
        name: name
        for name in ("Austria", "Australia", "AUS", "Niger", "Nigeria", "UK", None)
    }
    rows = [
        (sale_id, country, " 7", to_timestamp("01-02"))
        for sale_id, country in enumerate(cases)
    ] + [(0, "Netherlands", "1", to_timestamp("01-01"))]
    cleaned_df = clean_sales(sales(spark, "sale_id country quantity received_at", rows))
    assert_rows_equal(
        cleaned_df.select("sale_id", "country", "quantity"),
        [(*case, 7) for case in enumerate(cases.values())],
    )
