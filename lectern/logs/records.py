"""Shared transformations for log reports: event time parsing and record deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import parse_time
from lectern.operators.counting import count_ids_by_bucket
from lectern.plans.lineage import prevent_pushdown

ERROR_LEVELS = ("ERROR", "FATAL")


def is_error() -> Column:
    """Check whether the record's ``level`` exactly matches one of :data:`ERROR_LEVELS`."""
    return F.col("level").isin(*ERROR_LEVELS)


def with_logged_at(records: DataFrame) -> DataFrame:
    """Parse ``datetime`` into a ``logged_at`` timestamp column, which is null if invalid."""
    return records.withColumn(
        "logged_at", prevent_pushdown(parse_time(F.col("datetime")))
    )


def filter_valid_timestamps(records: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp, replacing ``datetime`` with ``logged_at``."""
    return (
        with_logged_at(records).filter(F.col("logged_at").isNotNull()).drop("datetime")
    )


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``record_id`` and ``columns``, dropping duplicate deliveries.

    Duplicates are identical in every column, so only the columns a report needs are shuffled.
    """
    return records.select("record_id", *columns).distinct()


def count_distinct_records(
    records: DataFrame, keys: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Return the exact distinct record count for each combination of ``keys``."""
    bucket_counts = count_ids_by_bucket(records, keys, "record_id")
    return bucket_counts.groupBy(*bucket_counts.drop("ids").columns).agg(
        F.sum("ids").alias(output_column)
    )
