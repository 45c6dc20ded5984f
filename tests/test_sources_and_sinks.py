import random
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, desc

from calltally.files import FileSystemClient
from calltally.reports.standard import MARKETING_ADDRESSES
from calltally.sinks import VersionedTable, write_csv, write_csv_per_value
from calltally.sources import CsvFormat, Tables, read_csv, read_input
from calltally.sources.csv_files import LOSSLESS
from calltally.sources.schemas import EMPLOYEE_CALLS, select_fields
from calltally.workspace import materialize, materialize_job, release, shared_folder
from tests.support import (
    assert_rows_equal,
    list_csv_files,
    csv_records,
    create_df,
    collect_rows,
    settings,
    stop_at_record,
)

DEPARTMENTS_SCHEMA = select_fields(EMPLOYEE_CALLS, ["id", "area"])


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "calls.csv"
    path.write_text(
        'branch,area,id\r\nnorth,"I\\"T, x",04\r\nsouth,, \r\nwest\r\n',
        encoding="utf-8-sig",
    )
    assert collect_rows(read_input(spark, str(path), DEPARTMENTS_SCHEMA)) == [
        (4, 'I"T, x'),
        (None, None),
        (None, None),
    ]
    assert read_csv(spark, str(path)).dtypes == [
        ("branch", "string"),
        ("area", "string"),
        ("id", "string"),
    ]


def test_dataframes_and_partitioned_parquet_are_cast_to_schema(spark, tmp_path):
    df = create_df(
        spark,
        [(7, "IT", 4, 3)],
        "calls_made int, area string, id int, calls_successful bigint",
    )
    df.write.partitionBy("area").parquet(str(tmp_path / "stored"))
    for source in (df, str(tmp_path / "stored")):
        assert collect_rows(read_input(spark, source, EMPLOYEE_CALLS)) == [
            (4, "IT", "7", "3")
        ]


def test_tables_directory_supports_csv(spark, tmp_path):
    (tmp_path / "employee_calls.csv").write_text(
        "id,area,calls_made,calls_successful\n1,IT,2,1\n"
    )
    assert collect_rows(Tables(spark, str(tmp_path)).employee_calls) == [
        (1, "IT", "2", "1")
    ]
    with pytest.raises(ValueError, match="does not exist"):
        Tables(spark, str(tmp_path)).read("call_sales")


@pytest.mark.parametrize("content", ["id,calls_made\n1,2\n", "id;area\n1;IT\n", ""])
def test_missing_column_raises(spark, tmp_path, content):
    (tmp_path / "calls.csv").write_text(content)
    with pytest.raises(ValueError, match="lacks the column"):
        read_input(spark, str(tmp_path / "calls.csv"), DEPARTMENTS_SCHEMA)


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,area\n1,IT\n")
    (tmp_path / "b.csv").write_text("area,id\nIT,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_input(spark, str(tmp_path), DEPARTMENTS_SCHEMA).collect()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(6)

    def random_string():
        if rng.random() < 0.1:
            return None
        return "".join(rng.choices("a,\"\\\n\r\t é#'\xa0😀", k=rng.randint(0, 5)))

    rows = [(n, random_string(), random_string()) for n in range(3000)] + [
        (None, None, None),
        (1, "x" * 50_000, ""),
    ]
    df = create_df(spark, rows, "id bigint, a string, b string").repartition(3)
    write_csv(df, str(tmp_path))
    assert [csv_records(path)[0] for path in list_csv_files(tmp_path)] == [
        ["id", "a", "b"]
    ] * 3
    assert_rows_equal(read_csv(spark, str(tmp_path), df.schema, LOSSLESS), rows)

    write_csv(df.filter("false"), str(tmp_path), single_file=True)
    assert [csv_records(path) for path in list_csv_files(tmp_path)] == [
        [["id", "a", "b"]]
    ]


def test_quotes_can_be_doubled_instead_of_escaped(spark, tmp_path):
    df = create_df(spark, [(1, 'Shelf 19", \\')], "id bigint, name string")
    write_csv(df, str(tmp_path), single_file=True, escape='"')
    assert list_csv_files(tmp_path)[0].read_text() == 'id,name\n1,"Shelf 19"", \\"\n'
    assert collect_rows(
        read_csv(spark, str(tmp_path), df.schema, CsvFormat(escape='"'))
    ) == collect_rows(df)


def test_write_csv_per_value_overwrites_all_existing_partitions(spread_out, tmp_path):
    df = spread_out.range(30).selectExpr(
        "id", "array('A', 'B', 'C')[int(id / 10)] AS country"
    )
    with settings(spread_out, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_csv_per_value(df, str(tmp_path), "country")
        write_csv_per_value(
            df.filter("country != 'C'"), str(tmp_path), "country", [desc("id")]
        )
    assert sorted(path.parent.name for path in tmp_path.glob("*/*.csv")) == [
        "country=A",
        "country=B",
    ]
    assert csv_records(list_csv_files(tmp_path / "country=A")[0]) == [
        ["id"],
        *([str(n)] for n in range(9, -1, -1)),
    ]


def test_address_report_writes_one_file_without_single_partition_sort(spark, tmp_path):
    employees_df = spark.range(50_000, 0, -1, 4).selectExpr(
        "id", "'Marketing' AS area", "'n' AS name", "'a' AS address"
    )
    tables = {
        "employee_calls": employees_df.select("id", "area"),
        "employee_sales": employees_df.drop("area"),
    }
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 100}):
        row_count = MARKETING_ADDRESSES.write_counted(tables, str(tmp_path))
    (path,) = list_csv_files(tmp_path / MARKETING_ADDRESSES.folder)
    assert row_count == len(csv_records(path)) - 1 == 50_000
    assert not MARKETING_ADDRESSES.order


def test_non_numeric_id_is_rejected_unless_text_ids_is_enabled(spark, tmp_path):
    (tmp_path / "employee_calls.csv").write_text(
        "id,area,calls_made,calls_successful\nE-4,IT,2,1\n04,HR,2,1\n"
    )
    with pytest.raises(Exception, match="The id 'E-4' is no number"):
        Tables(spark, str(tmp_path)).employee_calls.collect()
    assert_rows_equal(
        Tables(spark, str(tmp_path), text_ids=True).employee_calls.select("id"),
        [("E-4",), ("04",)],
    )


@pytest.mark.parametrize("escape", ["\\", '"'])
def test_multiline_record_is_rejected_unless_multiline_is_enabled(
    spark, tmp_path, escape
):
    path = tmp_path / "calls.csv"
    valid_csv = f'id,area\n1,"a{escape}",b"\n2,19" rack\n3,""\n'
    path.write_text(valid_csv)
    assert (
        read_input(spark, str(path), DEPARTMENTS_SCHEMA, CsvFormat(escape)).count() == 3
    )
    path.write_text(f'{valid_csv}4,"Weg 1{escape}",\nOss"\n')
    with pytest.raises(ValueError, match="ends inside a quoted field"):
        read_input(spark, str(path), DEPARTMENTS_SCHEMA, CsvFormat(escape))
    rows = collect_rows(
        read_input(
            spark, str(path), DEPARTMENTS_SCHEMA, CsvFormat(escape, multiline=True)
        )
    )
    assert rows[-1] == (4, 'Weg 1",\nOss')


def test_versioned_table_replaces_partitions_atomically(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "key int, value string")

    def commit(rows, replaced_partitions, batch_id):
        table.replace_partitions(
            create_df(spark, rows, table.schema),
            col("key"),
            replaced_partitions,
            batch_id,
        )

    assert collect_rows(table.read()) == []
    commit([(1, "a"), (2, "b"), (3, "c")], [], "first")
    with stop_at_record("versions"):
        commit([(2, "lost")], [2, 3], "second")
    assert_rows_equal(table.read(), [(1, "a"), (2, "b"), (3, "c")])
    assert not table.has_batch("second")

    commit([(2, "B")], [2, 3], "second")
    assert_rows_equal(table.read(), [(1, "a"), (2, "B")])
    assert_rows_equal(table.read([2, 9]), [(2, "B")])
    assert table.partitions() == [1, 2]
    old_df, new_df = table.changes(table.version(1), table.version())
    assert_rows_equal(old_df, [(2, "b"), (3, "c")])
    assert_rows_equal(new_df, [(2, "B")])
    assert table.remove_unused() == []
    assert_rows_equal(table.read_storage(), [(1, "a"), (2, "b"), (3, "c"), (2, "B")])
    assert table.remove_unused(keep_versions=1) == []
    assert_rows_equal(table.read_storage(), [(1, "a"), (2, "B")])


def test_versioned_table_tracks_all_committed_batch_ids(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for batch_id in ("by name", 0, 5_000):
        table.replace(spark.range(1), batch_id)
    assert [
        table.has_batch(batch_id) for batch_id in ("by name", 0, 5_000, 5_001, "0")
    ] == [True, True, True, False, False]


def test_reader_sees_commits_since_last_read(spark, tmp_path):
    writer, reader = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    for row_count in (1, 2, 3):
        writer.replace(spark.range(row_count), f"{row_count} rows")
        if row_count != 2:
            assert reader.read().count() == row_count


def test_create_record_does_not_overwrite_existing_file(spark, tmp_path):
    fs = FileSystemClient(spark)
    path = str(tmp_path / "record.json")
    fs.create_record(path, {"writer": "first, é"})
    with pytest.raises(FileExistsError):
        fs.create_record(path, {"writer": "second"})
    assert fs.read_record(path) == {"writer": "first, é"}


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_cleanup_removes_only_managed_folders(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    managed_df = materialize(spark.range(3))
    managed_file = Path(urlparse(managed_df.inputFiles()[0]).path)
    release(external_df, managed_df)
    assert not managed_file.exists()
    traversal_path = (
        f"{FileSystemClient(spark).new_folder(str(tmp_path), 'own')}/../theirs"
    )
    assert not FileSystemClient(spark).remove_own(
        str(tmp_path / "theirs")
    ) and not FileSystemClient(spark).remove_own(traversal_path)
    assert external_df.count() == 3


def test_materialize_job_cleans_up_intermediates_on_success_and_failure(
    spark, tmp_path
):
    def double_ids(df):
        return materialize(df.selectExpr("2 * id as id"))

    def quadruple_ids(df):
        return double_ids(materialize_job(double_ids, df))

    def materialize_then_fail(df):
        double_ids(df)
        raise InterruptedError

    with mock.patch("calltally.workspace.shared_folder", return_value=str(tmp_path)):
        input_df = materialize(spark.range(3))
        result_df = materialize_job(quadruple_ids, input_df)
        with pytest.raises(InterruptedError):
            materialize_job(materialize_then_fail, input_df)
    assert len(list(tmp_path.iterdir())) == 2
    assert_rows_equal(input_df.union(result_df), [(0,), (1,), (2,), (0,), (4,), (8,)])


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    def make_mock_session(master, conf):
        context = mock.Mock(
            master=master,
            getCheckpointDir=lambda: None,
            _jvm=spark._jvm,
            _jsc=spark._jsc,
        )
        return mock.Mock(conf=conf, sparkContext=context)

    assert (
        shared_folder(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared/calltally"
    )
    assert (
        shared_folder(make_mock_session("local[2]", {}))
        == f"{FileSystemClient(spark).default_scratch_folder()}/calltally"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session("yarn", {}))
