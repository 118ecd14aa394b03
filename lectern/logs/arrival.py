"""Log ingestion metrics: arrival delay, out-of-order records and gaps between arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.times import seconds_between, to_epoch_seconds
from lectern.logs.records import filter_valid_timestamps, deduplicate_records
from lectern.operators.counting import count_ids_by_bucket
from lectern.operators.sequences import (
    compute_range_boundaries,
    with_block_id,
    with_preceding_max,
)
from lectern.operators.skew import find_hot_keys, isin_null_safe


def compute_arrival_delay(
    records_df: DataFrame, late_after_seconds: float
) -> DataFrame:
    """Return the total, late and early record counts and the maximum delay for each source.

    Only records with a valid timestamp are counted. A record is ``out_of_order`` if the same source
    sent a later timestamp with a lower ``record_id``. Sources too large for one task are
    range-partitioned by ``record_id``.
    """
    delay = seconds_between(F.col("logged_at"), F.col("received_at")).alias("delay")
    deduplicated_df = deduplicate_records(
        filter_valid_timestamps(records_df), "source", "logged_at", delay
    )
    hot_sources = find_hot_keys(records_df, F.col("source"))
    is_hot = isin_null_safe(F.col("source"), hot_sources)
    boundaries = (
        compute_range_boundaries(records_df.filter(is_hot), "record_id")
        if hot_sources
        else []
    )
    preceding_max_df = with_preceding_max(
        with_block_id(deduplicated_df, "record_id", boundaries, "block"),
        keys=["source"],
        clock="record_id",
        block=F.when(is_hot, F.col("block")),
        value=F.col("logged_at"),
        name="latest_before",
    )
    return preceding_max_df.groupBy("source").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late"),
        F.count_if(F.col("delay") < 0).alias("early"),
        F.max("delay").cast("double").alias("max_delay"),
        F.count_if(F.col("logged_at") < F.col("latest_before")).alias("out_of_order"),
    )


def find_arrival_gaps(
    records_df: DataFrame, min_seconds: int, factor: float
) -> DataFrame:
    """Return arrival gaps over both ``min_seconds`` and ``factor`` times the source's mean gap.

    Such a gap cannot fit within a time slot of ``min_seconds / 2``, so only each slot's first and
    last arrival are kept. This bounds the work per source by its time range, regardless of volume.
    """
    slot = F.floor(to_epoch_seconds(F.col("received_at")) * 2 / min_seconds).alias(
        "slot"
    )
    min_max_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    arrivals_df = records_df.filter(F.col("source").isNotNull()).withColumns(
        {"first": F.col("received_at"), "last": F.col("received_at")}
    )
    slots_df = (
        count_ids_by_bucket(arrivals_df, ["source", slot], "record_id", *min_max_aggs)
        .groupBy("source", "slot")
        .agg(*min_max_aggs, F.sum("ids").alias("records"))
    )
    source_window = Window.partitionBy("source").orderBy("slot")
    full_window = source_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_seconds = seconds_between(
        F.min("first").over(full_window), F.max("last").over(full_window)
    ).cast("double")
    prev_arrival = F.lag("last").over(source_window)
    gaps_df = slots_df.select(
        "source",
        prev_arrival.alias("silent_from"),
        F.col("first").alias("silent_until"),
        seconds_between(prev_arrival, F.col("first")).cast("double").alias("seconds"),
        F.try_divide(total_seconds, F.sum("records").over(full_window) - 1).alias(
            "mean_gap"
        ),
    )
    return gaps_df.filter(
        F.col("seconds") > F.greatest(F.lit(min_seconds), F.col("mean_gap") * factor)
    )
