"""Tests for reports and validation on raw CSV lines. All personal data and malformed lines are synthetic."""

import pytest

from calltally.ingest import queries
from calltally.ingest.reporting import write_report_from_lines
from calltally.reports.standard import MARKETING_ADDRESSES, STANDARD_REPORTS
from calltally.sources import Tables
from tests.support import assert_rows_equal, list_csv_files, csv_records, write_tables

CALLS_HEADER = "id,area,calls_made,calls_successful"
FILES = [
    (
        "employee_calls",
        [CALLS_HEADER, "E-4,Marketing,90,80", "E-4,Marketing,9,8,x", "04,IT,9,9"],
    ),
    ("employee_calls", [CALLS_HEADER.replace(",", ";"), "4;IT;1;1"]),
    (
        "employee_sales",
        [
            "sales_amount,address,name,id",
            '5,"1234 AB, Oss","A \\"B\\"",E-4',
            "6,,Cy,04",
            "7,,Di,4",
        ],
    ),
    (
        "call_sales",
        [
            "caller_id,country,product_sold,quantity,age",
            *[
                "E-4,Netherlands,Pen,2,30",
                "E-4,Netherlands,Ink,2",
                "E-4,Netherlands,,n/a,40",
            ],
            *["4,Netherlands,Pen,9,30", "", '04,"Netherlands,Pen,9,30'],
        ],
    ),
    ("employee_sales", ["id,name,address,sales_amount", 'E-4,st"ray,,1']),
]


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    rows = [
        (n, line_no, feed, text)
        for n, (feed, lines) in enumerate(FILES)
        for line_no, text in enumerate(lines, 1)
    ]
    return write_tables(tmp_path_factory.mktemp("delivered"), csv_lines=rows)


def test_lines_are_counted_by_first_validation_error(spark, delivered):
    assert_rows_equal(
        queries.check_csv_files(spark, delivered),
        [
            ("employee_calls", 0, True, 3, 0, 0, 0, 1, 2),
            ("employee_calls", 1, False, 1, None, None, None, None, None),
            ("employee_sales", 2, True, 3, 0, 0, 0, 0, 3),
            ("call_sales", 3, True, 6, 1, 1, 1, 0, 3),
            ("employee_sales", 4, True, 1, 0, 1, 0, 0, 0),
        ],
    )


def test_product_report_joins_on_string_ids(spark, delivered):
    expected = [
        ("Marketing", "Ink", 4, 1),
        ("Marketing", "Pen", 4, 2),
        ("Marketing", None, None, 3),
    ]
    assert_rows_equal(queries.top_products_from_csv(spark, delivered), expected)


def test_single_report_counts_malformed_lines_and_rejected_files(
    spark, delivered, tmp_path
):
    result = write_report_from_lines(
        Tables(spark, delivered).csv_lines, MARKETING_ADDRESSES, str(tmp_path)
    )
    assert_rows_equal(
        result.rows, [("E-4", "Marketing", 'A "B"', "1234 AB, Oss", "1234 AB")] * 2
    )
    assert (result.broken_lines, result.refused_files) == (1, 1)


@pytest.mark.parametrize("report", STANDARD_REPORTS, ids=lambda report: report.folder)
def test_each_report_runs_independently_and_writes_only_its_own_file(
    spark, delivered, tmp_path, report
):
    report_df = queries.single_report_with_text_ids(
        spark, delivered, str(tmp_path), report
    )
    assert [path.name for path in tmp_path.iterdir()] == [report.folder]
    (output_file,) = list_csv_files(tmp_path / report.folder)
    header, *records = csv_records(output_file)
    assert header == report_df.columns and len(records) == report_df.count() > 0
