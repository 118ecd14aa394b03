"""Tests for reports on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from lectern.exams import jobs as exams
from lectern.logs import jobs as logs
from lectern.sources.stored import TableSet
from lectern.subtitles import jobs as subtitles
from lectern.visits import jobs as visits
from tests.support import assert_rows_equal, write_tables

NOON = datetime(2022, 3, 7, 12)
HOUR, DAY = 3600, 86_400


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


@pytest.fixture
def log(tmp_path):
    """Return a writer that numbers (source, level, second[, delay]) rows from 1 and duplicates each."""

    def write(*entries):
        records = [
            (
                record_id,
                source,
                level,
                str(timestamp_at(second)),
                timestamp_at(second + sum(delay)),
            )
            for record_id, (source, level, second, *delay) in enumerate(entries, 1)
        ]
        invalid_date_record = (0, "api", "FATAL", "2022-2-30 12:00:00", NOON)
        return write_tables(
            tmp_path, log_records=[invalid_date_record, *records, *records]
        )

    return write


@pytest.fixture
def results(tmp_path):
    """Return a writer that numbers (student, subject, year, score[, grade]) rows from 1."""

    def write(*entries):
        rows = [
            (result_id, *entry, None)[:6] for result_id, entry in enumerate(entries, 1)
        ]
        return write_tables(tmp_path, exam_results=rows)

    return write


@pytest.fixture
def lessons(tmp_path):
    srt_lines = [
        "1",
        "00:00:01,000 --> 00:00:03,000",
        "Spark joins,",
        "<i>with</i> spark",
        " \t",
    ]
    srt_lines += ["lost words", "00:01:00,000 --> 00:00:59,000", "joins"]
    srt_lines += ["01:00:00,000 --> 01:00:00,500", "0:00:04,000 --> x"]
    lines = [(7, 10 * number, 3, line) for number, line in enumerate(srt_lines, 1)] * 2
    lines += [(8, 1, None, "00:00:00,000 --> 99:99:99,999")]
    return write_tables(
        tmp_path, subtitle_lines=lines, boring_words=[("iwithi",), ("Spark",)]
    )


def test_fatal_context_at_ten_minute_window_boundaries(spark, log):
    data = log(
        ("api", "FATAL", 0),
        *[("api", "WARN", second) for second in (-40 * DAY, -40 * DAY, -41 * DAY, 0)],
        *[("api", "ERROR", second) for second in (-601, -600, -1, -1, 0)],
        ("API", "FATAL", 0),
        (None, "FATAL", 0),
        ("api", "FATAL", 1),
    )
    expected = [
        (1, "api", timestamp_at(0), 3, 40 * DAY, 3),
        (11, "API", timestamp_at(0), None, None, 0),
        (13, "api", timestamp_at(1), 5, 1, 3),
    ]
    assert_rows_equal(logs.log_fatal_context(spark, data), expected)


def test_error_spike_baseline_is_limited_to_168_hours(spark, log):
    counts = {0: 168, 168: 5, 169: 5, 400: 4}
    errors = [
        (None, "ERROR", hour * HOUR + n) for hour in counts for n in range(counts[hour])
    ]
    data = log(*errors, ("api", "error", 400 * HOUR), ("api", "FATAL", 170 * HOUR - 1))
    assert_rows_equal(
        logs.log_error_spikes(spark, data),
        [(timestamp_at(0), 168, 0), (timestamp_at(169 * HOUR), 6, 5)],
    )


def test_arrival_delay_at_late_and_early_thresholds(spark, log):
    delays = [(100, 60), (100, 60.5), (99, 0), (101, -0.25), (100, 1)]
    data = log(*[("api", None, *delay) for delay in delays], (None, "INFO", 0, -5))
    expected = [("api", 5, 1, 1, 60.5, 2), (None, 1, 0, 1, -5.0, 0)]
    assert_rows_equal(logs.log_arrival_delay(spark, data), expected)


def test_rolling_error_rate_window_includes_days_without_records(spark, log):
    levels = [
        (0, "ERROR"),
        (0, None),
        (6, "FATAL"),
        (7, "INFO"),
        (7, " ERROR"),
        (7, "WARN"),
    ]
    data = log(*[("api", level, day * DAY) for day, level in levels])
    expected = [
        (date(2022, 3, 7), 2, 1, 0.5, 0.5),
        (date(2022, 3, 13), 1, 1, 1.0, 2 / 3),
        (date(2022, 3, 14), 3, 0, 0.0, 0.25),
    ]
    assert_rows_equal(logs.log_daily_error_rate(spark, data), expected)


def test_cue_ends_at_blank_line_timing_line_or_end_of_file(spark, lessons):
    expected = [
        (7, 20, 3, 1000, 3000, "Spark joins, <i>with</i> spark"),
        (7, 70, 3, 60_000, 59_000, "joins"),
        (7, 90, 3, 3_600_000, 3_600_500, "0:00:04,000 --> x"),
        (8, 1, None, 0, 362_439_999, ""),
    ]
    assert_rows_equal(subtitles.subtitle_cues(spark, lessons), expected)


def test_keyword_timestamps_use_cue_start_time(spark, lessons):
    expected = [("spark", 7, 2, 1000, 1000), ("joins", 7, 2, 1000, 60_000)]
    assert_rows_equal(subtitles.keyword_moments(spark, lessons), expected)


def test_pacing_excludes_mistimed_cues_from_speed(spark, lessons):
    expected = [(7, 3, 1, 1, 2500, (30 + 17) / 2.5), (8, 1, 0, 0, 362_439_999, 0.0)]
    assert_rows_equal(subtitles.lesson_pacing(spark, lessons), expected)


def test_phrases_overlap_and_break_at_short_words_and_stop_words(spark, tmp_path):
    course_texts = [
        (1, "Data   frame!"),
        (2, "data 42 frame"),
        (None, "data frame data"),
    ]
    course_texts += [
        (3, "data of frame, data with frame"),
        (None, "very very very very"),
    ]
    lines = [(1, line_no, *line) for line_no, line in enumerate(course_texts)]
    data = write_tables(tmp_path, subtitle_lines=lines, boring_words=[("with",)])
    expected = [("data", "frame", 3, 2), ("very", "very", 3, 0)]
    assert_rows_equal(subtitles.subtitle_key_phrases(spark, data), expected)


def test_derived_keywords_exclude_words_common_to_all_courses(spark, tmp_path):
    course_texts = [
        (1, "Hello spark, spark"),
        (2, "hello spark and java"),
        (3, "HELLO"),
    ]
    lines = [(course, 1, course, line) for course, line in course_texts]
    result_df = subtitles.subtitle_keywords_derived(
        spark, write_tables(tmp_path, subtitle_lines=lines)
    )
    assert_rows_equal(
        result_df.select("word", "total", "courses"), [("spark", 3, 2), ("java", 1, 1)]
    )


def test_quartiles_use_linear_interpolation(spark, results):
    scores = [
        ("2007", "10"),
        (" 2007", "+20"),
        ("02007", "20"),
        ("2007", "999"),
        ("2007", "7.5"),
    ]
    data = results(*[(1, "Art", *score) for score in scores], (None, "art", "98", "-1"))
    expected = [("Art", 2007, 4, 17.5, 20.0, 264.75), ("art", 98, 1, -1.0, -1.0, -1.0)]
    assert_rows_equal(exams.exam_score_quartiles(spark, data), expected)


def test_tied_students_share_a_rank_and_following_ranks_are_skipped(spark, results):
    scores = [
        (1, "90"),
        (1, "85"),
        (2, "80"),
        (3, "80"),
        (4, "80"),
        (5, "79"),
        (None, "100"),
    ]
    data = results(*[(student, "Art", "2007", score) for student, score in scores])
    rankings = [(1, 90, 1), (2, 80, 2), (3, 80, 2), (4, 80, 2)]
    assert_rows_equal(
        exams.exam_top_students(spark, data), [("Art", 2007, *row) for row in rankings]
    )


def test_grade_groups_report_first_year_even_if_null(spark, results):
    rows = [
        ("art", "2001", "A"),
        ("Zoo", "", "B"),
        ("Zoo", "2003", "B"),
        ("Zoo", "tbc", ""),
    ]
    rows += [("Zoo", "2005", None), ("Zoo", "2006", "C"), ("", "2007", "A")]
    data = results(*[(1, subject, year, "50", grade) for subject, year, grade in rows])
    expected = [(1, 1, None, "2007"), (2, 1, "Zoo", "2006"), (3, 2, "Zoo", None)]
    expected += [(4, 2, "Zoo", "tbc"), (5, 1, "art", "2001")]
    assert_rows_equal(exams.exam_grade_groups(spark, data), expected, ordered=True)


def test_transcript_uses_latest_attempt_per_subject(spark, results):
    attempts = [("art", "2008", "99"), ("art", "2008", "70"), ("art", "2004", "100")]
    attempts += [
        ("Zoo", "2006", "70"),
        ("Law", "2005", "41"),
        ("Law", "2011", "absent"),
    ]
    data = results(*[(1, *attempt) for attempt in attempts], (None, "Law", "2005", "1"))
    expected = [(1, 5, ["Law", "Zoo", "art"], 181 / 3, "Zoo", 2004, 2008)]
    assert_rows_equal(exams.student_transcripts(spark, data), expected)


def test_resit_gain_compares_best_scores_of_first_and_last_year(spark, results):
    attempts = [
        (1, "2004", "30"),
        (1, "2004", "40"),
        (1, "2005", "99"),
        (1, "2006", "65"),
    ]
    attempts += [
        (2, "2004", "50"),
        (2, "2005", "45"),
        (3, "2004", "10"),
        (3, "2005", "999"),
    ]
    data = results(*[(student, "Art", *attempt) for student, *attempt in attempts])
    assert_rows_equal(exams.exam_resit_gains(spark, data), [("Art", 3, 2, 1, 10.0)])


def test_retention_counts_non_null_users_with_positive_visits_once_per_month(
    spark, tmp_path
):
    visit_counts = [
        (1, 2, 1),
        (1, 1, 3),
        (1, 5, 3),
        (2, 1, 1),
        (2, 0, 2),
        (3, -1, 1),
        (3, 1, 2),
    ]
    rows = [
        (user, count, datetime(2023, month, 28)) for user, count, month in visit_counts
    ]
    data = write_tables(tmp_path, site_visits=[*rows, (None, 9, NOON), (4, 1, None)])
    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    expected = [(january, 0, 2, 1.0), (january, 2, 1, 0.5), (february, 0, 1, 1.0)]
    assert_rows_equal(visits.visitor_retention(spark, data), expected)


def test_reverting_to_an_earlier_score_creates_a_new_version(spark, tmp_path, results):
    data = results(
        (17, "Art", "2007", "50"), (17, "Art", "2007", "50"), (17, "", "2007", "1")
    )
    lines = [
        (4, 2, "17,Art,2007,50,"),
        (4, 3, "17,Art,2007,60,C"),
        (9, 2, "17,Art,2007,50"),
    ]
    write_tables(
        tmp_path, exam_uploads=[*lines, (4, 4, "017,Art,2007"), (4, 5, "S-17,Art")]
    )
    for _ in range(2):
        history_df = exams.exam_result_history(spark, data, str(tmp_path / "trail"))
    expected = [
        ("17", "Art", "2007", 1, "50", None, 3, None, False),
        ("17", "Art", "2007", 2, "60", "C", 1, 4, False),
        ("17", "Art", "2007", 3, "50", None, 1, 9, True),
        ("017", "Art", "2007", 1, None, None, 1, 4, True),
    ]
    assert_rows_equal(history_df, expected)
    quarantine_df = TableSet(spark, str(tmp_path / "trail")).read("quarantine")
    lineage_df = quarantine_df.select("student_id", "result_id", "file_id", "line_no")
    assert_rows_equal(lineage_df, [("17", 3, None, None), ("S-17", None, 4, 5)])


def test_upload_schema_is_inferred_from_file_contents(spark, tmp_path):
    lines = enumerate(
        ['id,"a, b",id', " +1 ,2.50,3.", "  ", '"2",7,4,""', "3"], start=1
    )
    data = write_tables(tmp_path, exam_uploads=[(5, *line) for line in lines])
    expected = [(5, 1, "id", 3, 3, 3, "integer"), (5, 2, "a, b", 3, 2, 2, "decimal")]
    expected += [(5, 3, "id", 3, 2, 1, "text"), (5, 4, None, 3, 0, 0, "empty")]
    assert_rows_equal(exams.exam_upload_schemas(spark, data), expected)


def test_subject_combinations_require_minimum_support_of_ten_students(spark, results):
    students = {
        "art": range(20),
        "Zoo": range(11),
        "Law": range(1, 11),
        "Gym": range(9),
    }
    data = results(
        *[(n, subject, None, None) for subject in students for n in students[subject]]
        * 2
    )
    expected = [(["Zoo", "art"], 2, 11, 0.55), (["Law", "Zoo", "art"], 3, 10, 0.5)]
    expected += [(["Law", "Zoo"], 2, 10, 0.5), (["Law", "art"], 2, 10, 0.5)]
    assert_rows_equal(exams.subject_combinations(spark, data), expected)


def test_misspelling_is_one_edit_from_a_word_twenty_times_as_frequent(spark, tmp_path):
    text = "spark shark " * 20 + "stark park sparks sprak spork spork"
    data = write_tables(tmp_path, subtitle_lines=[(1, 1, 1, text)])
    expected = [("stark", 1, 2, "shark", 20), ("park", 1, 1, "spark", 20)]
    expected += [("sparks", 1, 1, "spark", 20)]
    assert_rows_equal(subtitles.subtitle_misspellings(spark, data), expected)
