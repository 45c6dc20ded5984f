"""Each streaming job must match the batch result given out-of-order input and a mid-batch failure."""

import itertools
import os
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from calltally.functions.numbers import as_count, integer_percentage
from calltally.incremental.queries import merge_employee_updates
from calltally.pairing import caller_departments
from calltally.reports.sales import top_products_per_department
from calltally.sources import Tables
from calltally.sources.schemas import CALL_SALES
from calltally.streaming import (
    DailyCountryTotals,
    DepartmentSuccessRate,
    LiveTopProducts,
    SalesLanding,
    SellingSessions,
)
from calltally.streaming.landing import get_arrival_days
from tests.made_up import make_edge_case_tables
from tests.support import (
    assert_rows_equal,
    at,
    parse_count,
    create_df,
    collect_rows,
    stop_at_record,
    sum_quantities,
    write_parquet,
)

SALES = [
    dict(zip(CALL_SALES.names, row)) for row in make_edge_case_tables()["call_sales"]
]


def run_with_restart(make_job, rows, tmp_path):
    """Stream the rows as four files, restarting once after a batch is written but before it is checkpointed."""
    job = make_job(str(tmp_path / "job"))
    input_dir = tmp_path / "arrivals"
    for part in (0, 1):
        write_parquet(input_dir / f"{part}.parquet", rows[part::3], job.input_schema)
    original_apply = job.apply

    def apply_then_fail(batch, batch_id):
        original_apply(batch, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(job, "apply", apply_then_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        job.catch_up(str(input_dir), files_per_batch=1)
    write_parquet(input_dir / "2.parquet", rows[2::3], job.input_schema)
    write_parquet(input_dir / "3.parquet", [], job.input_schema)
    restarted_job = make_job(str(tmp_path / "job"))
    restarted_job.batches_per_tidy = 2
    restarted_job.catch_up(str(input_dir), files_per_batch=1)
    return restarted_job


def test_landing_deduplicates_by_sale_id_and_received_at(spread_out, tmp_path):
    job = run_with_restart(
        lambda folder: SalesLanding(spread_out, folder), SALES, tmp_path
    )
    unique_sales = {(sale["sale_id"], sale["received_at"]): sale for sale in SALES}
    quarantined_keys = {
        key
        for key, sale in unique_sales.items()
        if None in (sale["caller_id"], parse_count(sale["quantity"]))
    }
    assert_rows_equal(
        job.read(),
        [
            (
                *key,
                *(
                    sale[name]
                    for name in ("caller_id", "company", "country", "product_sold")
                ),
            )
            + (parse_count(sale["quantity"]), parse_count(sale["age"]), sale["sold_at"])
            + ("quarantine" if key in quarantined_keys else "accepted",)
            for key, sale in unique_sales.items()
        ],
    )
    assert_rows_equal(
        job.tables().quarantine.select("sale_id", "raw_quantity", "raw_age"),
        [
            (key[0], unique_sales[key]["quantity"], unique_sales[key]["age"])
            for key in quarantined_keys
        ],
    )


def test_live_top_products_match_batch_report(spread_out, odd_dir, tmp_path):
    tables = Tables(spread_out, odd_dir)
    job = run_with_restart(
        lambda folder: LiveTopProducts(spread_out, folder, tables.employee_calls),
        SALES,
        tmp_path,
    )
    assert_rows_equal(
        job.read(),
        collect_rows(
            top_products_per_department(tables.employee_calls, tables.call_sales)
        ),
    )


def test_daily_totals_aggregate_late_rows_by_sale_date(spread_out, tmp_path):
    job = run_with_restart(
        lambda folder: DailyCountryTotals(spread_out, folder), SALES, tmp_path
    )
    sales_by_day_and_country = {}
    for sale in SALES:
        if sale["sold_at"]:
            sales_by_day_and_country.setdefault(
                (sale["sold_at"].date(), sale["country"]), []
            ).append(sale)
    assert_rows_equal(
        job.read(),
        [
            (
                day,
                country,
                len(sales),
                sum(sale["received_at"].date() > day for sale in sales),
                sum_quantities(sales),
            )
            for (day, country), sales in sales_by_day_and_country.items()
        ],
    )


def test_success_rate_reflects_transfers_and_departures(spread_out, odd_dir, tmp_path):
    calls_df = Tables(spread_out, odd_dir).employee_calls
    updates = make_edge_case_tables()["employee_updates"]
    job = run_with_restart(
        lambda folder: DepartmentSuccessRate(spread_out, folder, calls_df),
        updates,
        tmp_path,
    )
    calls_made = F.sum(as_count("calls_made"))
    calls_successful = F.sum(as_count("calls_successful"))
    aggregations = [
        count("*"),
        calls_made,
        calls_successful,
        integer_percentage(calls_successful, calls_made),
    ]
    assert_rows_equal(
        job.read(),
        collect_rows(
            merge_employee_updates(spread_out, odd_dir)
            .groupBy("area")
            .agg(*aggregations)
        ),
    )


def test_sessions_match_single_pass_reference_implementation(spread_out, tmp_path):
    job = run_with_restart(
        lambda folder: SellingSessions(spread_out, folder), SALES, tmp_path
    )
    valid_sales = [
        sale for sale in SALES if sale["caller_id"] is not None and sale["sold_at"]
    ]
    valid_sales.sort(key=lambda sale: (sale["caller_id"], sale["sold_at"]))
    sessions = [valid_sales[:1]]
    for previous, sale in itertools.pairwise(valid_sales):
        if sale["caller_id"] != previous["caller_id"] or sale["sold_at"] - previous[
            "sold_at"
        ] > timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append(sale)
    assert_rows_equal(
        job.read(),
        [
            (
                session[0]["caller_id"],
                session[0]["sold_at"],
                session[-1]["sold_at"],
                len(session),
                sum_quantities(session),
            )
            for session in sessions
        ],
    )


def test_late_sale_merges_sessions_across_months_without_rewriting_others(
    spark, tmp_path
):
    job = SellingSessions(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "arrivals"

    def write_sales(filename, *timestamps):
        write_parquet(
            input_dir / filename,
            [{"caller_id": 1, "sold_at": at(ts)} for ts in timestamps],
            CALL_SALES,
        )

    write_sales(
        "first.parquet", "2025-01-31T23:20", "2025-02-01T00:20", "2025-01-31T12:00"
    )
    assert job.catch_up(str(input_dir)).count() == 3
    write_sales("late.parquet", "2025-01-31T23:50")
    with stop_at_record("sessions/versions"):
        job.catch_up(str(input_dir))
    assert job.read().count() == 3

    assert job.catch_up(str(input_dir)).count() == 2
    _, rewritten_df = job.table.changes(job.table.version(1), job.table.version())
    assert_rows_equal(
        rewritten_df, [(1, at("2025-01-31T23:20"), at("2025-02-01T00:20"), 3, None)]
    )


def test_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    job = DailyCountryTotals(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "arrivals"
    sale = {
        "country": "France",
        "quantity": "2",
        "sold_at": at("2025-03-01"),
        "received_at": at("2025-03-01"),
    }
    write_parquet(input_dir / "fresh.parquet", [sale], CALL_SALES)
    job.catch_up(str(input_dir))
    write_parquet(input_dir / "restored.parquet", [sale], CALL_SALES)
    os.utime(input_dir / "restored.parquet", (0, 0))
    assert_rows_equal(
        job.catch_up(str(input_dir)).select("sale_rows", "total_quantity"), [(2, 4)]
    )


def test_duplicate_lookup_prunes_partitions_by_received_date(spark, tmp_path):
    job = SalesLanding(spark, str(tmp_path))

    def make_batch(day):
        sale = {
            "sale_id": day,
            "caller_id": 1,
            "quantity": "1",
            "received_at": at(f"2025-03-{day:02d}T12:00"),
        }
        return job.prepare(create_df(spark, [sale], CALL_SALES))

    for day in range(1, 9):
        job.apply(make_batch(day), day)
    (scanned_file,) = job.possible_originals(
        get_arrival_days(make_batch(9).union(make_batch(2)))
    ).inputFiles()
    assert "received_month=202503/received_days=2-2/" in scanned_file
    job.apply(make_batch(9).union(make_batch(2)), 9)
    assert_rows_equal(job.read().select("sale_id"), [(day,) for day in range(1, 10)])


def test_employees_are_aggregated_once_for_all_batches(spark, odd_dir, tmp_path):
    job = LiveTopProducts(spark, str(tmp_path), Tables(spark, odd_dir).employee_calls)
    with mock.patch(
        "calltally.streaming.top_products.caller_departments", wraps=caller_departments
    ) as departments_spy:
        job.catch_up(f"{odd_dir}/call_sales.parquet", files_per_batch=1)
    assert departments_spy.call_count == 1
