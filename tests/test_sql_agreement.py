"""Tests that every job with an exact result matches the columns and rows of its reference SQL."""

import pytest

from lectern.exams import duckdb_sql as exam_sql
from lectern.exams import jobs as exams
from lectern.logs import duckdb_sql as log_sql
from lectern.logs import jobs as logs
from lectern.measurements import duckdb_sql as measurement_sql
from lectern.measurements import jobs as measurements
from lectern.plans.settings import settings
from lectern.streaming import duckdb_sql as stream_sql
from lectern.streaming import jobs as streams
from lectern.subtitles import duckdb_sql as subtitle_sql
from lectern.subtitles import jobs as subtitles
from lectern.visits import duckdb_sql as visit_sql
from lectern.visits import jobs as visits
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql

SQL_BY_JOB = {
    subtitles.subtitle_top_words: subtitle_sql.TOP_WORDS,
    subtitles.subtitle_clean_lines: subtitle_sql.CLEAN_LINES,
    subtitles.subtitle_vocabulary_sorted: subtitle_sql.SORTED_VOCABULARY,
    subtitles.subtitle_keywords: subtitle_sql.KEYWORDS,
    subtitles.boring_word_hits: subtitle_sql.BORING_HITS,
    subtitles.boring_words_derive: subtitle_sql.UNIVERSAL_WORDS,
    subtitles.subtitle_keywords_derived: subtitle_sql.SPECIFIC_WORDS,
    subtitles.boring_list_refresh: subtitle_sql.REFRESH_VERDICTS,
    subtitles.course_top_keywords: subtitle_sql.COURSE_TOP_KEYWORDS,
    subtitles.course_distinctive_words: subtitle_sql.DISTINCTIVE_WORDS,
    subtitles.course_text_profile: subtitle_sql.TEXT_PROFILE,
    subtitles.document_source_keywords: subtitle_sql.SOURCE_KEYWORDS,
    subtitles.keyword_index: subtitle_sql.SEARCH_INDEX,
    subtitles.subtitle_misspellings: subtitle_sql.MISSPELLINGS,
    subtitles.subtitle_key_phrases: subtitle_sql.KEY_PHRASES,
    subtitles.subtitle_cues: subtitle_sql.CUES,
    subtitles.keyword_moments: subtitle_sql.KEYWORD_MOMENTS,
    subtitles.lesson_pacing: subtitle_sql.LESSON_PACING,
    subtitles.related_courses: subtitle_sql.RELATED_COURSES,
    subtitles.course_families: subtitle_sql.COURSE_FAMILIES,
    logs.log_month_report: log_sql.MONTH_REPORT,
    logs.log_month_pivot: log_sql.MONTH_PIVOT,
    logs.log_month_totals_sql: log_sql.MONTH_TOTALS,
    logs.log_level_counts_sql: log_sql.LEVEL_COUNTS,
    logs.log_month_labels: log_sql.MONTH_LABELS,
    logs.log_calendar_rollup: log_sql.CALENDAR_ROLLUP,
    logs.log_load_by_month: log_sql.LOAD_SUMMARY,
    logs.log_month_counts_merge: log_sql.MERGED_MONTH_COUNTS,
    logs.log_daily_error_rate: log_sql.DAILY_ERROR_RATE,
    logs.log_error_bursts: log_sql.ERROR_BURSTS,
    logs.log_error_spikes: log_sql.ERROR_SPIKES,
    logs.log_fatal_context: log_sql.FATAL_CONTEXT,
    logs.log_arrival_delay: log_sql.ARRIVAL_DELAY,
    logs.log_source_silences: log_sql.SOURCE_SILENCES,
    logs.message_level_counts: log_sql.MESSAGE_LEVEL_COUNTS,
    logs.message_words: log_sql.MESSAGE_WORDS,
    logs.message_weekday_hours: log_sql.MESSAGE_WEEKDAY_HOURS,
    logs.message_top_patterns: log_sql.MESSAGE_TOP_PATTERNS,
    exams.exam_filter_text_year: exam_sql.TEXT_YEAR_FILTER,
    exams.exam_filter_numeric_year: exam_sql.NUMERIC_YEAR_FILTER,
    exams.exam_preview: exam_sql.PREVIEW,
    exams.exam_pass_flag: exam_sql.PASS_FLAG,
    exams.exam_french_scores_sql: exam_sql.FRENCH_SCORES,
    exams.exam_column_profile: exam_sql.COLUMN_PROFILE,
    exams.exam_year_pivot: exam_sql.YEAR_PIVOT,
    exams.exam_year_pivot_discovered: exam_sql.DISCOVERED_YEAR_CELLS,
    exams.exam_score_range: exam_sql.SCORE_RANGE,
    exams.exam_grade_groups: exam_sql.GRADE_GROUPS,
    exams.exam_subject_trends: exam_sql.SUBJECT_TRENDS,
    exams.exam_score_quartiles: exam_sql.SCORE_QUARTILES,
    exams.exam_score_standing: exam_sql.SCORE_RANKS,
    exams.exam_top_students: exam_sql.TOP_STUDENTS,
    exams.student_transcripts: exam_sql.TRANSCRIPTS,
    exams.exam_resit_gains: exam_sql.RESIT_GAINS,
    exams.exam_grade_mismatches: exam_sql.GRADE_MISMATCHES,
    exams.subject_correlations: exam_sql.SUBJECT_CORRELATIONS,
    exams.exam_validate: exam_sql.VALIDATION_OUTCOMES,
    exams.subject_combinations: exam_sql.SUBJECT_COMBINATIONS,
    exams.exam_upload_schemas: exam_sql.UPLOAD_SCHEMAS,
    exams.exam_result_history: exam_sql.RESULT_HISTORY,
    exams.exam_csv_read: exam_sql.UPLOADED_ROWS,
    exams.exam_upload_merge: exam_sql.MERGED_RESULTS,
    visits.visits_users_inner: visit_sql.INNER_JOIN,
    visits.visits_users_left: visit_sql.LEFT_JOIN,
    visits.visits_users_right: visit_sql.RIGHT_JOIN,
    visits.visits_users_full: visit_sql.FULL_JOIN,
    visits.visits_users_audit: visit_sql.JOIN_AUDIT,
    visits.user_month_grid: visit_sql.MONTH_GRID,
    visits.user_visit_ranking: visit_sql.VISIT_RANKING,
    visits.visitor_retention: visit_sql.RETENTION,
    measurements.measurement_totals: measurement_sql.TOTALS,
    measurements.measurement_roots: measurement_sql.ROOTS,
    streams.stream_message_level_counts: stream_sql.MESSAGE_LEVEL_COUNTS,
    streams.stream_log_hourly_counts: stream_sql.HOURLY_COUNTS,
    streams.stream_log_first_delivery: stream_sql.FIRST_DELIVERIES,
    streams.stream_error_bursts: stream_sql.ERROR_BURSTS,
    streams.stream_subtitle_keywords: stream_sql.TOP_KEYWORDS,
    streams.stream_exam_upload_stats: stream_sql.UPLOAD_STATISTICS,
    streams.stream_visit_totals: stream_sql.VISIT_TOTALS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample, job):
    assert_matches_sql(job(spark, sample), SQL_BY_JOB[job], sample)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_cluster_like_conf(spark, odd, job):
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_matches_sql(job(spark, odd), SQL_BY_JOB[job], odd)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql(job(spark, empty), SQL_BY_JOB[job], empty)
