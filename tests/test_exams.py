"""Test exam job parameters, SQL registration, stored tables and cases the reference SQL omits."""

import logging
import re

import pyarrow.parquet as pq
import pytest

from lectern.exams import correlations, duckdb_sql, jobs, summaries
from lectern.exams.uploads import CurrentResults, parse_uploads
from lectern.operators.pivots import TooManyValuesError
from lectern.plans.inspection import get_explain_string
from lectern.plans.settings import settings
from lectern.plans.sizes import materialize_with_stats
from lectern.sources import filesystem
from lectern.sources.inputs import read_with_empty_as_null, read_table
from lectern.sources.stored import SnapshotTable, TableSet, VersionStore
from tests.odd_tables import EXAM_RESULTS
from tests.support import (
    CLUSTER_LIKE_CONF,
    NO_COALESCING,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def exam_file(tmp_path):
    years = ["2005", "2007", "tbc", "98", " 2009"]
    lines = [f"{n},Modern Art,{year},{n}0,B" for n, year in enumerate(years, start=1)]
    lines = [
        "student_id,subject,year,score,grade",
        *lines,
        "6,Latin,2001,A+,A",
        "7,,2010,,A+",
    ]
    (tmp_path / "exam_results.csv").write_text("\n".join(lines))
    return str(tmp_path)


def collect_result_ids(rows):
    return sorted(row[0] for row in collect_tuples(rows.select("result_id")))


def test_string_and_numeric_year_comparisons_differ(spark, exam_file):
    assert collect_result_ids(jobs.exam_filter_text_year(spark, exam_file)) == [2, 3, 4]
    assert collect_result_ids(jobs.exam_filter_numeric_year(spark, exam_file)) == [2, 5]


def test_filters_accept_parameters(spark, exam_file):
    assert collect_result_ids(
        jobs.exam_filter_text_year(spark, exam_file, "subject IS NULL")
    ) == [7]
    assert collect_result_ids(
        jobs.exam_filter_numeric_year(spark, exam_file, "Latin", 2000)
    ) == [6]
    assert_rows_equal(jobs.exam_french_scores_sql(spark, exam_file, "Latin"), [("A+",)])
    assert_rows_equal(
        jobs.exam_french_scores_sql(spark, exam_file, "x' OR 'a' = 'a"), []
    )


def test_pass_flag_registers_sql_function_and_view(spark, exam_file):
    assert collect_result_ids(jobs.exam_pass_flag(spark, exam_file).filter("pass")) == [
        6
    ]
    assert collect_result_ids(
        spark.sql("SELECT * FROM students WHERE NOT passed(score)")
    ) == [1, 2, 3, 4, 5, 7]


def test_column_profile_logs_schema(spark, odd, caplog):
    with caplog.at_level(logging.INFO, "lectern"):
        jobs.exam_column_profile(spark, odd)
    assert "student_id BIGINT,subject STRING" in caplog.text


def test_raw_fields_are_profiled_validated_and_stored_unchanged(
    spark, tmp_path, caplog
):
    lines = [
        "result_id,student_id,subject,year,score,grade,room",
        "8,S-17,Art,2007,absent,,a",
    ]
    lines += [
        "10,017,Art,2007,50,C,a",
        "9,017,Art,2007,50,C,b",
        "11,17,Art,2007,50,C,a",
    ]
    (tmp_path / "exam_results.csv").write_text(
        "\n".join([*lines, "12,S-17,Art,2007,50,C,a"])
    )
    with caplog.at_level(logging.INFO, "lectern"):
        jobs.exam_column_profile(spark, str(tmp_path))
    assert "student_id STRING" in caplog.text and "room STRING" in caplog.text

    validation_df = jobs.exam_validate(spark, str(tmp_path), str(tmp_path / "checked"))
    assert_rows_equal(
        validation_df,
        [(8, "bad_score"), (9, "ok"), (10, "repeat"), (11, "ok"), (12, "ok")],
    )
    tables = TableSet(spark, str(tmp_path / "checked"))
    assert_rows_equal(
        tables.read("valid").select("student_id"), [("017",), ("17",), ("S-17",)]
    )
    quarantined_row = ("8", "S-17", "Art", "2007", "absent", None, "bad_score")
    assert (
        quarantined_row in collect_tuples(tables.read("quarantine"))
        and len(tables.versions.committed()) == 1
    )


def test_mean_rounds_half_away_from_zero(spark):
    scores = [("up", "1.00"), ("up", "1.01"), ("down", "-0.1"), ("down", "-0.15")]
    df = create_df(
        spark,
        "year string, subject string, score string",
        [("2004", *s) for s in scores],
    )
    assert_rows_equal(
        summaries.year_pivot(df, [2004]), [("up", 1.01, 0.01), ("down", -0.13, 0.04)]
    )


def test_dynamic_pivot_writes_wide_table_with_years_ascending(
    spark, exam_file, tmp_path
):
    jobs.exam_year_pivot_discovered(spark, exam_file, str(tmp_path / "wide"))
    wide_df = SnapshotTable(spark, str(tmp_path / "wide")).read()
    years = (98, 2001, 2005, 2007, 2009, 2010)
    assert wide_df.columns == [
        "subject",
        *[f"{m}_{y}" for y in years for m in ("average", "std")],
    ]
    assert wide_df.count() == 3


def test_dynamic_pivot_rejects_over_ten_thousand_distinct_years(spark, tmp_path):
    df = spark.range(10_001).selectExpr(
        "'Art' AS subject", "string(id) AS year", "'1' AS score"
    )
    with pytest.raises(TooManyValuesError):
        summaries.publish_year_pivot(df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_correlations_are_independent_of_tile_size(spark, sample):
    results_df = read_table(spark, sample, "exam_results")
    actual_df = correlations.subject_correlations(
        results_df, min_students=10, tile_subjects=5
    )
    assert_matches_sql(actual_df, duckdb_sql.SUBJECT_CORRELATIONS, sample)


def test_validation_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        jobs.exam_validate(spark, odd, str(tmp_path))
    valid_df = TableSet(spark, str(tmp_path)).read("valid")
    quarantine_df = TableSet(spark, str(tmp_path)).read("quarantine")
    assert sorted(
        collect_result_ids(valid_df) + collect_result_ids(quarantine_df)
    ) == sorted(row[0] for row in EXAM_RESULTS)
    assert {("year", "int"), ("score", "int")} <= set(valid_df.dtypes)
    source_rows = set(
        collect_tuples(read_with_empty_as_null(spark, odd, "exam_results"))
    )
    assert {row[:-1] for row in collect_tuples(quarantine_df)} <= source_rows


def test_parse_uploads_ignores_any_number_of_extra_fields(spark):
    # Both lines are synthetic and intentionally oversized.
    long_subject = "x," * 20_000
    lines = [
        (1, 2, '7,"a, b",2007,50,C' + ",surplus" * 30_000),
        (1, 3, f'8,"{long_subject}",2008'),
    ]
    expected = [
        (1, 2, "7", "a, b", "2007", "50", "C"),
        (1, 3, "8", long_subject, "2008", None, None),
    ]
    assert_rows_equal(parse_uploads(create_df(spark, "exam_uploads", lines)), expected)


def test_grade_mismatch_requires_clear_majority(spark, tmp_path):
    grades = [
        ("70", "B"),
        (" 70", "B"),
        ("70", "F"),
        ("70", ""),
        ("50", "C"),
        ("50", "D"),
    ]
    rows = [
        (n, n, "Art", "2004", score, grade) for n, (score, grade) in enumerate(grades)
    ]
    actual_df = jobs.exam_grade_mismatches(
        spark, write_tables(tmp_path, exam_results=rows)
    )
    assert_rows_equal(actual_df, [(2, "Art", 70, "F", "B", 2 / 3)])


def test_upload_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    table = CurrentResults(spark, str(tmp_path))
    table.load(read_with_empty_as_null(spark, odd, "exam_results"))
    uploads_df = read_table(spark, odd, "exam_uploads")
    for predicate in ("file_id > 1", "file_id = 1"):
        table.merge(uploads_df.filter(predicate))
    assert_matches_sql(table.read(), duckdb_sql.MERGED_RESULTS, odd)

    rerun_df = jobs.exam_upload_merge(spark, odd, str(tmp_path))
    assert_matches_sql(rerun_df, duckdb_sql.MERGED_RESULTS, odd)
    rejected_df = table.rejected_uploads.read().select("file_id", "line_no")
    assert_rows_equal(rejected_df, [(1, 6), (2, 5), (3, 3)])
    missing_key_ids = sorted(row[0] for row in EXAM_RESULTS if not all(row[1:4]))
    assert collect_result_ids(table.rejected_results.read()) == missing_key_ids


def test_small_merge_skips_files_and_writes_only_changed_rows(spark, tmp_path):
    exprs = ["id AS student_id", "'Art' AS subject", "'2007' AS year", "'50' AS score"]
    table = CurrentResults(spark, str(tmp_path))
    with settings(spark, NO_COALESCING):
        table.load(
            spark.range(50_000).selectExpr("id AS result_id", *exprs, "'C' AS grade")
        )
    for _ in range(2):
        table.merge(create_df(spark, "exam_uploads", [(1, 2, "777,Art,2007,90,A")]))
    merge_paths = sorted(tmp_path.glob("current/*-merged"))
    assert [spark.read.parquet(str(path)).count() for path in merge_paths] == [1, 0]

    key_df = create_df(
        spark,
        "student_id string, subject string, year string",
        [("777", "Art", "2007")],
    )
    stored_df = table.stored_for(materialize_with_stats(key_df))
    assert "EqualTo(student_id,777)" in get_explain_string(stored_df)
    assert_rows_equal(stored_df.select("score", "status"), [("90", "updated")])
    files = tmp_path.glob("current/*-compacted/*.parquet")
    column_stats = [
        pq.read_metadata(file).row_group(0).column(2).statistics for file in files
    ]
    assert sorted(stats.min <= "777" <= stats.max for stats in column_stats) == [
        False
    ] * 7 + [True]


def test_load_shuffles_results_once(spark, odd, tmp_path, monkeypatch):
    plans, original_write = {}, VersionStore.write

    def capture_plan_and_write(store, rows, label, *args):
        plans[label] = get_explain_string(rows, "simple")
        return original_write(store, rows, label, *args)

    monkeypatch.setattr(VersionStore, "write", capture_plan_and_write)
    jobs.exam_upload_merge(spark, odd, str(tmp_path))
    assert re.findall(r"Exchange (\w+)", plans["compacted"]) == ["rangepartitioning"]


def test_load_deduplicates_hot_key_and_handles_edge_cases(spark, tmp_path, monkeypatch):
    hot_key_rows = [(str(n), "7", "Art", "2007", str(n), "C") for n in range(5000)]
    rows = [("1", "10", "Art", "2007", "50", "C")] * 2 + [
        ("1", "10", "Art", "2007", "60", None)
    ]
    rows += [
        (None, "9", "Art", "2007", "99", "A"),
        ("2", "9", "Art", "2007", None, None),
    ]
    rows += [
        ("x", "09", "Art", "2007", "1", "F"),
        ("3", None, "Art", "2007", "50", "C"),
    ]
    columns = ("result_id", "student_id", "subject", "year", "score", "grade")
    results_df = create_df(
        spark, ", ".join(f"{name} string" for name in columns), hot_key_rows + rows
    )
    hot_key_counts = []
    original_repartition = type(results_df).repartitionByRange

    def count_and_repartition(df, *keys):
        hot_key_counts.append(df.filter("student_id = '7'").count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(results_df), "repartitionByRange", count_and_repartition)
    table = CurrentResults(spark, str(tmp_path))
    with settings(spark, CLUSTER_LIKE_CONF):
        table.load(results_df)
    assert hot_key_counts == [1]
    expected = [
        ("7", "4999", "C"),
        ("10", "60", None),
        ("9", None, None),
        ("09", "1", "F"),
    ]
    assert_rows_equal(table.read().select("student_id", "score", "grade"), expected)
    assert_rows_equal(table.rejected_results.read(), rows[-1:])


def test_merge_failure_before_commit_leaves_table_unchanged(
    spark, odd, tmp_path, monkeypatch
):
    original_touch = filesystem.touch

    def fail_on_merge_commit(session, path):
        if "-merged/" in path:
            raise OSError("stopped")
        original_touch(session, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "touch", fail_on_merge_commit)
        jobs.exam_upload_merge(spark, odd, str(tmp_path))
    statuses_df = (
        CurrentResults(spark, str(tmp_path)).read().select("status").distinct()
    )
    assert_rows_equal(statuses_df, [("kept",)])
    rerun_df = jobs.exam_upload_merge(spark, odd, str(tmp_path))
    assert_matches_sql(rerun_df, duckdb_sql.MERGED_RESULTS, odd)
