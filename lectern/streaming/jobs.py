"""Streaming jobs. Each processes all currently available files and returns its output table.

When rerun with the same ``output``, a job resumes from its checkpoint. For a long-running stream,
call ``start`` on the job's underlying ``LiveTable``.
"""

from pyspark.sql import DataFrame, SparkSession

from lectern.logs.errors import BURST_GAP_SECONDS, MIN_BURST_ERRORS
from lectern.plans.lineage import create_scratch_dir
from lectern.sources.inputs import InputSource, read_table
from lectern.streaming import bursts, deliveries, totals
from lectern.streaming.runner import read_stream


def stream_message_level_counts(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Maintain running counts per level from a stream of plain-text log messages."""
    messages_df = read_stream(spark, data, "log_messages", "message")
    return totals.live_level_counts(
        messages_df, output or create_scratch_dir(spark)
    ).catch_up()


def stream_log_hourly_counts(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Count log records per level and hour, updating the counts when late records arrive."""
    records_df = read_stream(spark, data, "log_records", "level", "datetime")
    return totals.live_hourly_counts(
        records_df, output or create_scratch_dir(spark)
    ).catch_up()


def stream_log_first_delivery(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Append each incoming log record to a typed table exactly once."""
    records_df = read_stream(spark, data, "log_records")
    return deliveries.live_deduplicated_records(
        records_df, output or create_scratch_dir(spark)
    ).catch_up()


def stream_error_bursts(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    gap_seconds: int = BURST_GAP_SECONDS,
    min_errors: int = MIN_BURST_ERRORS,
) -> DataFrame:
    """Maintain error bursts per source, which late-arriving records can extend or merge."""
    records_df = read_stream(
        spark, data, "log_records", "record_id", "source", "level", "datetime"
    )
    output_dir = output or create_scratch_dir(spark)
    return bursts.live_error_bursts(
        records_df, output_dir, gap_seconds, min_errors
    ).catch_up()


def stream_subtitle_keywords(
    spark: SparkSession, data: InputSource, output: str | None = None, limit: int = 50
) -> DataFrame:
    """Maintain a ranking of the top keywords from a stream of subtitle files."""
    lines_df = read_stream(spark, data, "subtitle_lines", "line")
    stop_words_df = read_table(spark, data, "boring_words")
    output_dir = output or create_scratch_dir(spark)
    return totals.live_top_keywords(
        lines_df, stop_words_df, output_dir, limit
    ).catch_up()


def stream_exam_upload_stats(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Maintain score statistics per subject from a stream of exam result uploads."""
    lines_df = read_stream(spark, data, "exam_uploads", "line_no", "line")
    return totals.live_upload_statistics(
        lines_df, output or create_scratch_dir(spark)
    ).catch_up()


def stream_visit_totals(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Upsert each visitor's running total and name from a stream of visit counts."""
    visits_df = read_stream(spark, data, "site_visits")
    users_df = read_table(spark, data, "site_users")
    return totals.live_visit_totals(
        visits_df, users_df, output or create_scratch_dir(spark)
    ).catch_up()
