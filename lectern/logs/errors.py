"""Error reports over time: daily rates, hourly spikes, bursts, and context for fatal records.

All reports use event time, deduplicate redelivered records, and exclude records without a valid
timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import (
    DAY_SECONDS,
    from_epoch_hours,
    from_epoch_seconds,
    to_epoch_hours,
    to_epoch_seconds,
)
from lectern.logs.records import (
    filter_valid_timestamps,
    deduplicate_records,
    is_error,
    count_distinct_records,
)
from lectern.operators.counting import count_ids_by_bucket
from lectern.operators.joins import lookup_join
from lectern.operators.sequences import (
    merge_intervals,
    with_preceding_max,
    with_rolling_sums,
)
from lectern.plans.lineage import checkpoint

BURST_GAP_SECONDS = 300
MIN_BURST_ERRORS = 3
WEEK_HOURS = 168

_BLOCK_SECONDS = 16 * DAY_SECONDS


def compute_daily_error_rate(records: DataFrame) -> DataFrame:
    """Compute the daily and rolling seven-calendar-day error rates for each day with records."""
    day = F.unix_date(F.col("logged_at").cast("date")).alias("day")
    bucket_counts = count_ids_by_bucket(
        filter_valid_timestamps(records),
        [day, is_error().alias("is_error")],
        "record_id",
    )
    daily_counts = bucket_counts.groupBy("day").agg(
        F.sum("ids").alias("records"),
        F.sum(F.when(F.col("is_error"), F.col("ids")).otherwise(0)).alias("errors"),
    )
    weekly_sums = {"week_records": "records", "week_errors": "errors"}
    return with_rolling_sums(daily_counts, [], "day", (-6, 0), weekly_sums).select(
        F.date_from_unix_date("day").alias("log_date"),
        "records",
        "errors",
        (F.col("errors") / F.col("records")).alias("error_rate"),
        (F.col("week_errors") / F.col("week_records")).alias("error_rate_7d"),
    )


def detect_error_spikes(
    records: DataFrame, min_errors: int, factor: float
) -> DataFrame:
    """Find hours with at least ``min_errors`` and over ``factor`` times the prior week's mean."""
    hour = to_epoch_hours(F.col("logged_at")).alias("hour")
    hourly_counts = count_distinct_records(
        filter_valid_timestamps(records.filter(is_error())), [hour], "errors"
    )
    return (
        with_rolling_sums(
            hourly_counts, [], "hour", (-WEEK_HOURS, -1), {"week_errors": "errors"}
        )
        .filter(F.col("errors") >= min_errors)
        .filter(F.col("errors") * WEEK_HOURS > F.col("week_errors") * factor)
        .select(
            from_epoch_hours(F.col("hour")).alias("hour_start"), "errors", "week_errors"
        )
    )


def get_error_events(records: DataFrame) -> DataFrame:
    """Return ``record_id``, ``source``, epoch ``second`` and a ``fatal`` flag for each error.

    Errors with a null source are excluded. Redelivered records are not deduplicated.
    """
    errors = filter_valid_timestamps(
        records.filter(is_error() & F.col("source").isNotNull())
    )
    second = to_epoch_seconds(F.col("logged_at")).alias("second")
    return errors.select(
        "record_id", "source", second, (F.col("level") == "FATAL").alias("fatal")
    )


def errors_to_intervals(errors: DataFrame) -> DataFrame:
    """Convert :func:`get_error_events` rows to zero-length intervals for ``merge_intervals``."""
    return errors.select(
        "source",
        F.col("second").alias("start"),
        F.col("second").alias("end"),
        F.lit(1).cast("long").alias("errors"),
        F.col("fatal").cast("long").alias("fatals"),
    )


def intervals_to_bursts(intervals: DataFrame, min_errors: int) -> DataFrame:
    """Keep intervals with at least ``min_errors`` errors and convert their bounds to timestamps."""
    return intervals.filter(F.col("errors") >= min_errors).select(
        "source",
        from_epoch_seconds(F.col("start")).alias("started_at"),
        from_epoch_seconds(F.col("end")).alias("ended_at"),
        "errors",
        "fatals",
    )


def detect_error_bursts(
    records: DataFrame, gap_seconds: int, min_errors: int
) -> DataFrame:
    """Sessionize each source's errors into bursts with at most ``gap_seconds`` between errors."""
    intervals = errors_to_intervals(get_error_events(records).distinct())
    return intervals_to_bursts(
        merge_intervals(intervals, ["source"], gap_seconds), min_errors
    )


def get_fatal_context(records: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return each fatal record with its source's last preceding warning and recent ``ERROR`` count.

    Both come from a single timeline with one row per source and second, which avoids joining
    fatal records to individual warnings or errors.
    """
    level, second = F.col("level"), F.col("second")
    relevant_records = records.filter(
        level.isin("WARN", "ERROR", "FATAL") & F.col("source").isNotNull()
    )
    epoch_second = to_epoch_seconds(F.col("logged_at")).alias("second")
    events = checkpoint(
        deduplicate_records(
            filter_valid_timestamps(relevant_records), "source", "level", epoch_second
        )
    )
    timeline = events.groupBy("source", "second").agg(
        F.max(F.when(level == "WARN", F.col("record_id"))).alias("warn_id"),
        F.count_if(level == "ERROR").alias("errors"),
        F.bool_or(level == "FATAL").alias("has_fatal"),
    )
    with_last_warning = with_preceding_max(
        timeline,
        keys=["source"],
        clock="second",
        block=F.floor(second / _BLOCK_SECONDS),
        value=F.when(F.col("warn_id").isNotNull(), F.struct("second", "warn_id")),
        name="warning",
    ).filter(F.col("has_fatal") | (F.col("errors") > 0))
    with_recent_errors = with_rolling_sums(
        with_last_warning,
        ["source"],
        "second",
        (-lookback_seconds, -1),
        {"recent_errors": "errors"},
    )
    contexts = with_recent_errors.filter("has_fatal").select(
        "source",
        "second",
        F.col("warning.warn_id").alias("warn_record_id"),
        (second - F.col("warning.second")).alias("seconds_since_warn"),
        "recent_errors",
    )
    return lookup_join(
        events.filter(level == "FATAL"), contexts, ["source", "second"]
    ).select(
        "record_id",
        "source",
        from_epoch_seconds(second).alias("fatal_at"),
        "warn_record_id",
        "seconds_since_warn",
        "recent_errors",
    )
