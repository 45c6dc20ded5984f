"""Report tests on small datasets with hand-calculated results. Names and addresses are fictional."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error

from calltally.plans import ReportRunError, run_reports
from calltally.reports import employees, queries, sales
from calltally.reports.standard import AVERAGE_AGE, STANDARD_REPORTS
from calltally.sources import read_csv
from tests.support import assert_rows_equal, list_csv_files, csv_records, collect_rows

CALLS = """id,area,calls_made,calls_successful
1,IT,100,80
2,IT,200,76
3,IT,10,9
04,Marketing,0,0
"""
PEOPLE = """sales_amount,name,address,id
9100.50,Ann,"1234 AB, Oss",1
85000,Bo,"Weg 1, 4321ZZ, Ede",2
950.5,Cy,,3
n/a,Di,"Laan 2, 1111 AA, Urk",4
"""
SALES = """sale_id,caller_id,company,country,product_sold,quantity,age
1,1,A,Netherlands,Headset,5,41
2,1,A,Netherlands,Router,7,42
3,2,B,France,Headset,1,42
4,4,B,Netherlands,Poster,n/a,
5,9,C,France,Poster,2,30
"""
EXPECTED = {
    "it_data": """id,area,calls_made,calls_successful,name,address,sales_amount
3,IT,10,9,Cy,,950.5
1,IT,100,80,Ann,"1234 AB, Oss",9100.50
2,IT,200,76,Bo,"Weg 1, 4321ZZ, Ede",85000
""",
    "marketing_address_info": """id,area,name,address,postcode
4,Marketing,Di,"Laan 2, 1111 AA, Urk",1111 AA
""",
    "department_breakdown": """area,total_sales_amount,total_calls_made,total_calls_successful,success_calls_perc
IT,"95,051",310,165,53
Marketing,,0,0,
""",
    "top_3": """area,name,total_sales_amount,total_calls_made,total_calls_successful,success_calls_perc,rank
IT,Ann,"9,100",100,80,80,1
IT,Bo,"85,000",200,76,38,2
""",
    "top_3_most_sold_per_department_netherlands": """area,product_sold,total_quantity,rank
IT,Router,7,1
IT,Headset,5,2
Marketing,Poster,,1
""",
    "best_salesperson": """caller_id,name,country,total_sales_amount,rank
2,Bo,France,85000,1
1,Ann,Netherlands,18201,1
""",
    "extra_insight_one": """country,product_sold,total_quantity,rank
France,Poster,2,1
Netherlands,Router,7,1
""",
    "extra_insight_two": """area,avg_age
IT,41
Marketing,
""",
}


@pytest.fixture
def inputs(tmp_path):
    csv_contents = {
        "employee_calls": CALLS,
        "employee_sales": PEOPLE,
        "call_sales": SALES,
    }
    for name, content in csv_contents.items():
        (tmp_path / f"{name}.csv").write_text(content)
    return {name: str(tmp_path / f"{name}.csv") for name in csv_contents}


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, inputs, out):
    return lambda **options: run_reports(
        spark, **{**inputs, **options}, output_dir=str(out)
    )


def read_outputs(out):
    return {
        folder: [path.read_text() for path in list_csv_files(out / folder)]
        for folder in EXPECTED
    }


def assert_expected_outputs(out):
    assert read_outputs(out) == {folder: [text] for folder, text in EXPECTED.items()}


def test_run_writes_one_file_per_report_and_rerun_removes_stale_files(run, out, caplog):
    with caplog.at_level("INFO", "calltally"):
        outcomes = run()
    assert_expected_outputs(out)
    row_counts = {outcome.folder: outcome.row_count for outcome in outcomes}
    assert row_counts == {
        folder: text.count("\n") - 1 for folder, text in EXPECTED.items()
    }
    assert all(f"Report {folder} is complete" in caplog.text for folder in EXPECTED)

    (out / "top_3" / "stale.csv").write_text("old")
    assert [outcome.written_by_run for outcome in run()] == [2] * 8
    assert_expected_outputs(out)


def test_empty_inputs_produce_header_only_files(run, tmp_path, out):
    for path in list_csv_files(tmp_path):
        path.write_text(path.read_text().splitlines()[0])
    run()
    assert read_outputs(out) == {
        folder: text.splitlines(keepends=True)[:1] for folder, text in EXPECTED.items()
    }


def test_ids_can_be_compared_as_strings(run):
    row_counts = {outcome.folder: outcome.row_count for outcome in run(text_ids=True)}
    assert (row_counts["it_data"], row_counts["marketing_address_info"]) == (3, 0)


def test_invalid_inputs_are_rejected_before_writing(run, inputs, tmp_path, out):
    with pytest.raises(ValueError, match="does not exist"):
        run(call_sales=str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="lacks the column"):
        run(call_sales=inputs["employee_calls"])
    assert not out.exists()


def test_failed_report_fails_run_and_resume_retries_only_that_report(run, out):
    failing_report = replace(
        AVERAGE_AGE,
        build=lambda call_sales, **_: call_sales.select(
            raise_error("no").alias("area")
        ),
    )
    with pytest.raises(ReportRunError) as exc_info:
        run(reports=[failing_report, *STANDARD_REPORTS[:7]])
    assert list(exc_info.value.failures) == ["extra_insight_two"]
    assert (
        json.loads(
            next(out.glob("_runs/*/reports/extra_insight_two.json")).read_text()
        )["state"]
        == "failed"
    )

    original_mtimes = {path: path.stat().st_mtime_ns for path in out.glob("*/*.csv")}
    assert [outcome.written_by_run for outcome in run(resume=True)] == [1] * 7 + [2]
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }
    assert_expected_outputs(out)


def test_resume_rebuilds_incomplete_and_stale_outputs(run, tmp_path, out):
    run()
    (out / "it_data" / "_temporary").mkdir()
    list_csv_files(out / "top_3")[0].write_text("area,na")
    assert [outcome.written_by_run for outcome in run(resume=True)] == [
        2,
        1,
        1,
        2,
        1,
        1,
        1,
        1,
    ]
    assert_expected_outputs(out)

    (tmp_path / "call_sales.csv").write_text(SALES + "6,1,A,Ireland,Router,1,20\n")
    assert [outcome.written_by_run for outcome in run(resume=True)] == [
        2,
        1,
        1,
        2,
        3,
        3,
        3,
        3,
    ]
    assert "Ireland" in read_outputs(out)["extra_insight_one"][0]


def test_single_report_accepts_dataframes_and_csv_and_requires_only_used_columns(
    spark, inputs, out
):
    departments_df = read_csv(spark, inputs["employee_calls"]).select("area", "id")
    result_df = AVERAGE_AGE.run(
        spark, str(out), employee_calls=departments_df, call_sales=inputs["call_sales"]
    )
    assert collect_rows(result_df) == [("IT", 41), ("Marketing", None)]
    with pytest.raises(ValueError, match="needs the input"):
        AVERAGE_AGE.run(spark, str(out), employee_calls=departments_df)
    with pytest.raises(ValueError, match="lacks the column"):
        AVERAGE_AGE.run(
            spark,
            str(out),
            employee_calls=departments_df.drop("area"),
            call_sales=inputs["call_sales"],
        )


def test_strict_variants_compare_numeric_values_and_success_rates(
    spark, inputs, tmp_path, out
):
    def run_and_read_names(query):
        query(spark, str(tmp_path), str(out))
        ((header, *records),) = map(csv_records, list_csv_files(out))
        return [record[header.index("name")] for record in records]

    assert run_and_read_names(queries.it_top_sellers_by_value) == ["Bo", "Ann", "Cy"]
    assert run_and_read_names(queries.top_performers_by_value) == ["Bo", "Ann"]
    assert run_and_read_names(queries.top_performers_by_success_rate) == ["Ann", "Cy"]


def test_departments_countries_and_thresholds_are_configurable(spark, inputs):
    calls_df, employee_sales_df, call_sales_df = (
        read_csv(spark, path) for path in inputs.values()
    )
    assert_rows_equal(
        employees.top_sellers(
            calls_df, employee_sales_df, ["IT", "Travel"], n=1
        ).select("name"),
        [("Cy",)],
    )
    assert_rows_equal(
        employees.top_performers(calls_df, employee_sales_df, threshold=5, n=1).select(
            "name"
        ),
        [("Cy",)],
    )
    assert_rows_equal(
        sales.top_products_per_department(
            calls_df, call_sales_df, ["Netherlands", "France"], n=2
        ),
        [("IT", "Router", 7, 1), ("IT", "Headset", 6, 2)],
    )
