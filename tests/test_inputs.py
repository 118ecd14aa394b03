"""Test reading tables from Parquet and raw files. The malformed files are synthetic test data."""

import gzip

import pytest

from lectern.logs.months import LOG_SCHEMA
from lectern.plans.settings import settings
from lectern.sources.inputs import (
    Inputs,
    MissingColumnError,
    MissingInputError,
    read_with_empty_as_null,
    read_table,
)
from lectern.sources.raw_files import write_csv
from lectern.sources.schemas import INT, validate_schema, build_schema
from tests.support import assert_rows_equal, create_df, collect_tuples


def test_csv_reader_maps_columns_by_header_and_handles_ragged_rows(spark, tmp_path):
    lines = [
        "year,room,subject",
        "2007,a,Art",
        "",
        ' 98,b,"x, ""y"""',
        '"",c',
        "1,d,e\\,surplus",
    ]
    (tmp_path / "exam_results.csv").write_bytes("\r\n".join(lines).encode())
    df = read_table(
        spark, str(tmp_path), "exam_results", "result_id", "subject", "year"
    )
    assert_rows_equal(
        df, [(1, "Art", "2007"), (2, 'x, "y"', " 98"), (3, None, None), (4, "e\\", "1")]
    )


def test_csv_files_with_different_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("level,datetime\nWARN,x\n")
    (tmp_path / "b.csv").write_text("datetime,level\nx,WARN\n")
    inputs = Inputs(files={"log_records": str(tmp_path)})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, inputs, "log_records", "level", "datetime").collect()


@pytest.mark.parametrize(
    "table", ["exam_results", "log_records", "documents", "measurements"]
)
def test_edge_case_rows_round_trip_through_csv(spark, odd, tmp_path, table):
    write_csv(read_table(spark, odd, table), str(tmp_path / f"{table}.csv"))
    actual_df = read_table(spark, Inputs(str(tmp_path), multiline_csv=True), table)
    assert_rows_equal(
        actual_df, collect_tuples(read_with_empty_as_null(spark, odd, table))
    )


def test_text_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 3001)]
    for course_id in (4, 5):
        (tmp_path / f"course_id={course_id}").mkdir()
    (tmp_path / "course_id=4" / "a.srt").write_text("\n".join(lines))
    (tmp_path / "course_id=5" / "b.srt.gz").write_bytes(
        gzip.compress(b"one\r\ntwo\rthree\n")
    )
    expected = [(1, n, 4, line) for n, line in enumerate(lines, start=1)]
    expected += [(2, 1, 5, "one"), (2, 2, 5, "two"), (2, 3, 5, "three")]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_table(
            spark, Inputs(files={"subtitle_lines": str(tmp_path)}), "subtitle_lines"
        )
        assert_rows_equal(df, expected)


def test_unpartitioned_subtitle_files_have_null_course_id(spark, tmp_path):
    (tmp_path / "subtitle_lines.txt").write_text("hello\n")
    df = read_table(spark, str(tmp_path), "subtitle_lines", "course_id", "line")
    assert_rows_equal(df, [(None, "hello")])


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="site_users"):
        read_table(spark, str(tmp_path), "site_users")
    with pytest.raises(MissingInputError, match="site_users"):
        read_table(spark, Inputs(), "site_users")
    (tmp_path / "site_users.csv").write_text("user_id\n1\n")
    with pytest.raises(MissingColumnError, match="lacks: name"):
        read_table(spark, str(tmp_path), "site_users")


def test_validate_schema_flags_nulls_in_non_nullable_columns(spark):
    df = create_df(
        spark, "level string, datetime string", [("", ""), (None, "x"), ("WARN", None)]
    )
    expected = [("", "", False), (None, "x", True), ("WARN", None, True)]
    assert_rows_equal(validate_schema(df, LOG_SCHEMA), expected)


def test_validate_schema_flags_type_mismatches(spark):
    df = create_df(spark, "n string", [("1",), ("one",), (None,)])
    assert_rows_equal(
        validate_schema(df, build_schema(n=INT)),
        [(1, False), (None, True), (None, False)],
    )
