"""Streaming detection of error bursts, which late-arriving records can extend or merge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import DAY_SECONDS
from lectern.logs.errors import (
    intervals_to_bursts,
    errors_to_intervals,
    get_error_events,
)
from lectern.operators.sequences import merge_intervals
from lectern.plans.lineage import checkpoint
from lectern.sources.stored import PartitionedTable
from lectern.streaming.runner import LiveTable


def live_error_bursts(
    records_df: DataFrame,
    output_dir: str,
    gap_seconds: int,
    min_errors: int,
    period_days: int = 7,
) -> LiveTable:
    """Maintain error bursts per source, matching the result of a batch run over all records.

    ``<output_dir>/seen`` stores processed errors to deduplicate redeliveries by ID.
    ``<output_dir>/table`` stores every error interval, since a short one may still grow into a
    burst. Both are partitioned into periods of ``period_days``, and each micro-batch reads and
    writes only the partitions its errors fall in; the stream itself is stateless. Intervals that
    cross a partition boundary are stored separately per partition and merged on read.
    """

    def to_period(epoch_column: str) -> Column:
        return F.floor(F.col(epoch_column) / (period_days * DAY_SECONDS)).alias(
            "period"
        )

    spark = records_df.sparkSession
    errors_df = get_error_events(records_df)
    seen_schema = errors_df.withColumn("batch", F.lit("")).schema
    seen_table = PartitionedTable(spark, f"{output_dir}/seen", seen_schema, "period")
    interval_table = PartitionedTable(
        spark, f"{output_dir}/table", errors_to_intervals(errors_df).schema, "period"
    )

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = checkpoint(batch_df.distinct().select("*", to_period("second")))
        periods = batch_df.agg(F.collect_set("period")).first()[0]
        # Exclude errors tagged with this batch's label, so a replay treats the same errors as new.
        seen_df = seen_table.read(periods).filter(F.col("batch") != label)
        new_df = checkpoint(batch_df.join(seen_df, "record_id", "left_anti"))
        if not seen_table.versions.has(label):
            seen_table.append(new_df.withColumn("batch", F.lit(label)), periods, label)
        intervals_df = (
            interval_table.read(periods)
            .union(errors_to_intervals(new_df))
            .select("*", to_period("start"))
        )
        interval_table.replace(
            merge_intervals(intervals_df, ["source", "period"], gap_seconds),
            periods,
            label,
        )

    def read_bursts() -> DataFrame:
        return intervals_to_bursts(
            merge_intervals(interval_table.read(), ["source"], gap_seconds), min_errors
        )

    return LiveTable(
        errors_df,
        "append",
        output_dir,
        interval_table.versions,
        merge_batch,
        read_bursts,
    )
