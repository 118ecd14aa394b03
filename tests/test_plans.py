"""Tests for report query plans: pushdown, shuffle counts and disallowed operators."""

import re

import pytest

from lectern.exams import jobs as exams
from lectern.logs import jobs as logs
from lectern.logs import months
from lectern.logs.loading import iter_yearly_batches
from lectern.measurements import jobs as measurements
from lectern.plans.inspection import get_explain_string
from lectern.sources.inputs import read_table
from lectern.sources.inputs import read_table
from lectern.sources.schemas import validate_schema
from lectern.subtitles import jobs as subtitles
from lectern.visits import jobs as visits

EXPECTED_SHUFFLES_BY_JOB = {
    subtitles.subtitle_clean_lines: 0,
    subtitles.subtitle_top_words: 1,
    subtitles.subtitle_keywords: 1,
    subtitles.boring_word_hits: 1,
    subtitles.subtitle_cues: 1,
    subtitles.course_top_keywords: 2,
    subtitles.subtitle_key_phrases: 2,
    logs.log_month_labels: 0,
    logs.message_words: 0,
    logs.message_level_counts: 1,
    exams.exam_filter_text_year: 0,
    exams.exam_filter_numeric_year: 0,
    exams.exam_pass_flag: 0,
    exams.exam_preview: 0,
    exams.exam_csv_read: 0,
    exams.exam_score_range: 1,
    exams.exam_score_quartiles: 2,
    visits.visits_users_left: 0,
    visits.visits_users_full: 2,
    visits.visits_users_audit: 2,
    measurements.measurement_roots: 0,
    measurements.measurement_totals: 1,
}


def extract_plan_details(plan, label):
    return re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE)


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES_BY_JOB, ids=lambda job: job.__name__)
def test_reports_have_expected_shuffles_and_no_disallowed_operators(spark, sample, job):
    plan = get_explain_string(job(spark, sample))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLES_BY_JOB[job]
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_top_words_prunes_columns_and_avoids_global_sort(spark, sample):
    plan = get_explain_string(subtitles.subtitle_top_words(spark, sample))
    assert extract_plan_details(plan, "ReadSchema") == ["struct<line:string>"]
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, sample):
    assert "10, Partial" in get_explain_string(
        subtitles.course_top_keywords(spark, sample)
    )


@pytest.mark.parametrize("job", [exams.exam_filter_numeric_year, exams.exam_preview])
def test_subject_filter_is_pushed_down_to_parquet_scan(spark, sample, job):
    (pushed_filters,) = extract_plan_details(
        get_explain_string(job(spark, sample)), "PushedFilters"
    )
    assert "EqualTo(subject,Modern Art)" in pushed_filters


def test_sql_predicate_is_pushed_down_to_csv_scan(spark, tmp_path):
    (tmp_path / "exam_results.csv").write_text(
        "result_id,student_id,subject,year,score,grade\n"
    )
    plan = get_explain_string(exams.exam_filter_text_year(spark, str(tmp_path)))
    (pushed_filters,) = extract_plan_details(plan, "PushedFilters")
    assert (
        "EqualTo(subject,Modern Art)" in pushed_filters
        and "GreaterThanOrEqual(year,2007)" in pushed_filters
    )


def test_yearly_batch_pushes_down_id_range_filter(spark, sample):
    _, batch_df = next(iter_yearly_batches(read_table(spark, sample, "log_records")))
    (pushed_filters,) = extract_plan_details(
        get_explain_string(batch_df), "PushedFilters"
    )
    assert (
        "GreaterThanOrEqual(record_id" in pushed_filters
        and "LessThanOrEqual(record_id" in pushed_filters
    )


def test_log_validation_and_count_use_one_scan_and_one_shuffle(spark, sample):
    validated_logs = validate_schema(
        read_table(spark, sample, "log_records"), months.LOG_SCHEMA
    )
    plan = get_explain_string(months.count_by_month_sql(validated_logs))
    assert re.findall(r"^\(\d+\) (Scan|Exchange)", plan, re.MULTILINE) == [
        "Scan",
        "Exchange",
    ]
