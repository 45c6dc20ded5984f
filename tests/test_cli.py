"""End-to-end CLI tests. All names and addresses in the input files are synthetic."""

import pytest

from calltally.catalog import discover_queries
from calltally.cli import main
from calltally.session import MULTILINE_CSV, TEXT_IDS
from calltally.sources.schemas import CALL_SALES
from calltally.streaming import LiveTopProducts
from tests.support import (
    assert_rows_equal,
    list_csv_files,
    csv_records,
    settings,
    write_parquet,
)

INPUTS = {
    "employee_calls": "id,area,calls_made,calls_successful\n1,IT,100,80\n",
    "employee_sales": 'id,name,address,sales_amount\n1,Ann,"1234 AB, Oss",9100.50\n',
    "call_sales": "caller_id,country,product_sold,quantity,age\n1,Netherlands,Headset,5,41\n",
}
MALFORMED_SALES = INPUTS["call_sales"] + '9,"open,Router,1,30\n'


@pytest.fixture
def inputs(spark, tmp_path):
    for name, content in INPUTS.items():
        (tmp_path / f"{name}.csv").write_text(content)
    return {name: str(tmp_path / f"{name}.csv") for name in INPUTS}


def test_reports_command_writes_reports_and_fails_on_missing_or_malformed_input(
    inputs, tmp_path
):
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "reports",
                *{**inputs, "call_sales": str(tmp_path / "absent")}.values(),
                str(output_dir),
            ]
        )
        == 1
    )
    assert not output_dir.exists()
    assert main(["reports", *inputs.values(), str(output_dir)]) == 0
    assert len(list(output_dir.glob("*/*.csv"))) == 8
    (tmp_path / "call_sales.csv").write_text(MALFORMED_SALES)
    assert main(["reports", *inputs.values(), str(output_dir)]) == 1


def test_report_command_writes_single_report_and_skips_malformed_lines(
    inputs, tmp_path, caplog
):
    (tmp_path / "call_sales.csv").write_text(MALFORMED_SALES)
    command = ["report", "extra_insight_one", str(tmp_path / "out")]
    assert main(command) == 1
    assert main([*command, "--call-sales", inputs["call_sales"]]) == 0
    assert [path.parent.name for path in tmp_path.glob("out/*/*.csv")] == [
        "extra_insight_one"
    ]
    assert "skips 1 broken lines and 0 refused files" in caplog.text


def test_query_command_supports_text_ids_and_multiline_flags(spark, tmp_path):
    (tmp_path / "employee_calls.csv").write_text("id,area\nE-4,Marketing\n")
    (tmp_path / "employee_sales.csv").write_text(
        'id,name,address\nE-4,Ann,"Weg 1,\n1234 AB"\n'
    )
    command = [
        "query",
        "report_marketing_addresses",
        str(tmp_path),
        str(tmp_path / "out"),
    ]
    with settings(spark, {TEXT_IDS: "false", MULTILINE_CSV: "false"}):
        assert main(command) == 1
        assert main([*command, "--text-ids", "--multiline"]) == 0
    (output_file,) = tmp_path.glob("out/*/*/*.csv")
    assert csv_records(output_file)[1:] == [
        ["E-4", "Marketing", "Ann", "Weg 1,\n1234 AB", "1234 AB"]
    ]


def test_tidy_command_lists_orphaned_directories_without_deleting_them(
    spark, odd_dir, tmp_path, capsys
):
    assert main(["query", "upsert_latest_sales", odd_dir, str(tmp_path)]) == 0
    orphan_dir = tmp_path / "upsert_latest_sales" / "data" / "9-stopped"
    orphan_dir.mkdir()
    assert main(["tidy", "employees", str(tmp_path / "upsert_latest_sales")]) == 1
    assert (
        main(
            [
                "tidy",
                "sales",
                str(tmp_path / "upsert_latest_sales"),
                "--keep-versions",
                "1",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.split() == [str(orphan_dir)] and orphan_dir.exists()


def test_load_command_ingests_csv_and_quarantines_malformed_lines(
    spark, inputs, tmp_path
):
    (tmp_path / "call_sales.csv").write_text(MALFORMED_SALES)
    assert (
        main(["load", "call_sales", inputs["call_sales"], str(tmp_path / "out")]) == 0
    )
    loaded_df = spark.read.parquet(str(tmp_path / "out" / "call_sales"))
    assert_rows_equal(
        loaded_df.select("line_no", "quantity", "destination"),
        [(2, 5, "accepted"), (3, None, "quarantine")],
    )


def test_query_command_defaults_to_parquet_and_preserves_unrelated_files(
    spark, inputs, tmp_path
):
    for name in [
        "it_top_sellers_by_value",
        "bonus_threshold_sweep",
        "bonus_threshold_sweep",
    ]:
        assert main(["query", name, str(tmp_path), str(tmp_path)]) == 0
    assert len(list_csv_files(tmp_path / "it_top_sellers_by_value")) == 1
    assert spark.read.parquet(str(tmp_path / "bonus_threshold_sweep")).count() == 10
    assert {path.stem: path.read_text() for path in list_csv_files(tmp_path)} == INPUTS


def test_stream_command_processes_available_data_and_exits(spark, inputs, tmp_path):
    sale = {
        "caller_id": 1,
        "country": "Netherlands",
        "product_sold": "Headset",
        "quantity": "5",
    }
    write_parquet(tmp_path / "arrivals" / "first.parquet", [sale], CALL_SALES)
    command = [
        "stream",
        "top-products",
        str(tmp_path / "arrivals"),
        str(tmp_path / "job"),
    ]
    assert main(command) == 1
    assert main([*command, "--employee-calls", inputs["employee_calls"]]) == 0
    assert_rows_equal(
        LiveTopProducts(spark, str(tmp_path / "job"), None).read(),
        [("IT", "Headset", 5, 1)],
    )


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__.splitlines()[0]}" in help_text
        for name, query in discover_queries().items()
    )
