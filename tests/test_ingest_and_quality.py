"""Tests for the output of the load, validation and publish jobs. All malformed lines are synthetic."""

from collections import Counter

from pyspark.sql.functions import substring_index

from calltally.exports.queries import (
    export_employee_sales_csv,
    publish_sales_with_employees,
)
from calltally.ingest import feeds
from calltally.ingest.lines import read_lines
from calltally.ingest.loading import load_feed
from calltally.quality import validation
from calltally.sources import Tables
from calltally.sources.schemas import CSV_LINES
from tests.support import (
    assert_rows_equal,
    list_csv_files,
    create_df,
    collect_rows,
    settings,
)

FILES = {
    1: [
        'calls_successful,"area",id,calls_made,id',
        '3,"I,\\"T",04,n/a,9,surplus',
        "",
        '1,"open',
        "5",
    ],
    2: ["id,area", "1,IT"],
    3: ['id,ar"ea,calls_made,calls_successful'],
    4: [None, "1,IT,2,1"],
}


def test_load_feed_maps_columns_by_header_and_quarantines_invalid_lines(
    spark, tmp_path
):
    lines = [
        (file_id, line_no, "employee_calls", text)
        for file_id, file_lines in FILES.items()
        for line_no, text in enumerate(file_lines, start=1)
        if text is not None
    ]
    accepted_df, quarantine_df = load_feed(
        create_df(spark, lines, CSV_LINES), feeds.EMPLOYEE_CALLS, str(tmp_path)
    )
    assert_rows_equal(
        accepted_df, [(1, 2, 4, 'I,"T', None, 3, 1), (1, 5, None, None, None, 5, 0)]
    )
    assert_rows_equal(
        quarantine_df,
        [
            (1, 4, '1,"open', "broken_line"),
            (2, 1, "id,area", "missing_column"),
            (2, 2, "1,IT", "missing_column"),
            (3, 1, FILES[3][0], "broken_header"),
            (4, 2, "1,IT,2,1", "missing_header"),
        ],
    )

    accepted_df, quarantine_df = load_feed(
        create_df(spark, lines[:2], CSV_LINES), feeds.EMPLOYEE_CALLS, str(tmp_path)
    )
    assert (accepted_df.count(), quarantine_df.count()) == (1, 0)


def test_read_lines_preserves_line_numbers_across_file_splits(spread_out, tmp_path):
    lines_by_file = {
        "large.csv": ["id,area", "", *(f"{n},IT" for n in range(500))],
        "small.csv": ["area,id", "IT,1"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with settings(spread_out, {"spark.sql.files.maxPartitionBytes": 500}):
        lines_df = read_lines(spread_out, str(tmp_path), "employee_calls")
    assert lines_df.select("file_id").distinct().count() == 2
    assert_rows_equal(
        lines_df.select(substring_index("file_path", "/", -1), "line_no", "line_text"),
        [
            (name, line_no, line)
            for name, lines in lines_by_file.items()
            for line_no, line in enumerate(lines, start=1)
        ],
    )


def test_every_call_record_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    calls_df = Tables(spark, odd_dir).employee_calls
    valid_df, quarantine_df = validation.write_validated(
        validation.judge_employee_calls(calls_df), str(tmp_path)
    )
    rejected_rows = set(collect_rows(quarantine_df.drop("broken_rule")))
    assert rejected_rows and not valid_df.isEmpty()
    assert_rows_equal(
        valid_df, [row for row in collect_rows(calls_df) if row not in rejected_rows]
    )


def test_csv_export_supports_single_file_output(spark, odd_dir, tmp_path):
    multi_file_rows = collect_rows(
        export_employee_sales_csv(spark, odd_dir, str(tmp_path))
    )
    assert len(list_csv_files(tmp_path)) > 1
    assert_rows_equal(
        export_employee_sales_csv(spark, odd_dir, str(tmp_path), single_file=True),
        multi_file_rows,
    )
    assert len(list_csv_files(tmp_path)) == 1


def test_publish_sales_is_idempotent_and_supports_country_partition_pruning(
    spark, odd_dir, tmp_path
):
    first_run_counts = Counter(
        collect_rows(publish_sales_with_employees(spark, odd_dir, str(tmp_path)))
    )
    published_df = publish_sales_with_employees(spark, odd_dir, str(tmp_path))
    assert Counter(collect_rows(published_df)) == first_run_counts
    for path in tmp_path.glob("country=Netherlands/*.parquet"):
        path.write_text("unreadable")
    assert (
        len(collect_rows(published_df.filter("country = 'France'")))
        == sum(n for row, n in first_run_counts.items() if "France" in row)
        > 0
    )
