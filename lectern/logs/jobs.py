"""Log jobs. Each takes a Spark session and the location of the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import metrics
from lectern.logs import arrival, errors, forecast, loading, messages, months
from lectern.plans.lineage import checkpoint, create_scratch_dir
from lectern.sources.inputs import (
    InputSource,
    read_table_uncast,
    read_with_empty_as_null,
    read_table,
)
from lectern.sources.schemas import validate_schema


def _read_log_records(
    spark: SparkSession, data: InputSource, *columns: str
) -> DataFrame:
    return read_table(spark, data, "log_records", *columns, "datetime")


def log_month_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count log rows per level and month name, in calendar order."""
    return months.build_month_report(
        read_with_empty_as_null(spark, data, "log_records", "level", "datetime")
    )


def log_month_pivot(
    spark: SparkSession, data: InputSource, only_months_present: bool = False
) -> DataFrame:
    """Pivot log row counts to one row per level and one column per month."""
    records = read_with_empty_as_null(spark, data, "log_records", "level", "datetime")
    return months.pivot_by_month(records, only_months_present)


def log_month_totals_sql(spark: SparkSession, data: InputSource) -> DataFrame:
    """Validate the log against its schema, then count rows per level and month name in SQL.

    Rows with a null level or datetime fail validation; their count is logged.
    """
    validated_records = validate_schema(
        _read_log_records(spark, data, "level"), months.LOG_SCHEMA
    )
    totals = checkpoint(months.count_by_month_sql(validated_records))
    invalid_count = F.zeroifnull(F.sum("total")).alias("broken_rows")
    metrics.report("Log schema check", totals.filter("broken").agg(invalid_count))
    return totals.filter("NOT broken").drop("broken")


def log_level_counts_sql(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count rows with a non-null datetime per level in SQL, ordered by level."""
    return months.count_by_level_sql(_read_log_records(spark, data, "level"))


def log_month_labels(spark: SparkSession, data: InputSource) -> DataFrame:
    """Label every log row with the name and number of its month."""
    return months.with_month_labels(
        _read_log_records(spark, data, "record_id", "level")
    )


def log_calendar_rollup(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count records per level by month and by year, with subtotals and a grand total."""
    return months.build_calendar_rollup(
        _read_log_records(spark, data, "record_id", "level")
    )


def log_load_by_month(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Load the raw log into a typed table partitioned by month, quarantining invalid records."""
    records = read_table_uncast(spark, data, "log_records")
    return loading.load_by_month(records, output or create_scratch_dir(spark))


def log_month_counts_merge(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Merge one batch per arrival year into the stored monthly counts, skipping applied batches."""
    counts_table = loading.MonthlyCountsTable(
        spark, output or create_scratch_dir(spark)
    )
    records = _read_log_records(spark, data, "record_id", "level", "received_at")
    for batch_name, batch in loading.iter_yearly_batches(records):
        counts_table.merge(batch, batch_name)
    return counts_table.read()


def log_daily_error_rate(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the daily and rolling seven-day error rates."""
    return errors.compute_daily_error_rate(
        _read_log_records(spark, data, "record_id", "level")
    )


def log_error_bursts(
    spark: SparkSession,
    data: InputSource,
    gap_seconds: int = errors.BURST_GAP_SECONDS,
    min_errors: int = errors.MIN_BURST_ERRORS,
) -> DataFrame:
    """Group each source's errors into bursts."""
    records = _read_log_records(spark, data, "record_id", "source", "level")
    return errors.detect_error_bursts(records, gap_seconds, min_errors)


def log_error_spikes(
    spark: SparkSession, data: InputSource, min_errors: int = 5, factor: float = 5.0
) -> DataFrame:
    """Find hours with an error count far above the previous week's hourly mean."""
    return errors.detect_error_spikes(
        _read_log_records(spark, data, "record_id", "level"), min_errors, factor
    )


def log_fatal_context(
    spark: SparkSession, data: InputSource, lookback_seconds: int = 600
) -> DataFrame:
    """Find the last warning and count the recent errors before each fatal record."""
    return errors.get_fatal_context(
        _read_log_records(spark, data, "record_id", "source", "level"), lookback_seconds
    )


def log_arrival_delay(
    spark: SparkSession, data: InputSource, late_after_seconds: int = 60
) -> DataFrame:
    """Measure how late and out of order each source's records arrive."""
    records = _read_log_records(spark, data, "record_id", "source", "received_at")
    return arrival.compute_arrival_delay(records, late_after_seconds)


def log_source_silences(
    spark: SparkSession, data: InputSource, min_seconds: int = 3600, factor: float = 8.0
) -> DataFrame:
    """Find gaps between arrivals that are far longer than usual for their source."""
    records = read_table(
        spark, data, "log_records", "record_id", "source", "received_at"
    )
    return arrival.find_arrival_gaps(records, min_seconds, factor)


def log_volume_forecast(
    spark: SparkSession, data: InputSource, start: str = "2023-12-04", days: int = 28
) -> DataFrame:
    """Forecast daily record counts from ``start``, and log the forecast and baseline errors."""
    volume = forecast.compute_daily_volume(
        _read_log_records(spark, data, "record_id"), date.fromisoformat(start), days
    )
    predictions = forecast.forecast_volume(volume)
    metrics.report("Log volume forecast", forecast.evaluate_forecast(predictions))
    return predictions.drop("baseline")


def message_level_counts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count plain-text log messages per level."""
    return messages.count_by_level(read_table(spark, data, "log_messages", "message"))


def message_words(spark: SparkSession, data: InputSource) -> DataFrame:
    """Split log messages into words, keeping those longer than one character."""
    return messages.explode_message_words(read_table(spark, data, "log_messages"))


def message_weekday_hours(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count log messages by the level, weekday and hour in their headers."""
    return messages.count_by_weekday_hour(
        read_table(spark, data, "log_messages", "message")
    )


def message_top_patterns(
    spark: SparkSession, data: InputSource, limit: int = 20
) -> DataFrame:
    """Find the most frequent message patterns per level, with numbers masked."""
    return messages.get_top_patterns(read_table(spark, data, "log_messages"), limit)
