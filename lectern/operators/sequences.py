"""Skew-resistant window operations over the preceding rows of an ordered sequence.

A plain window sorts all rows of a key in one task. These operators split each key's sequence into
blocks, process the blocks in parallel, and carry forward only the state that later blocks need.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.plans.sizes import get_shuffle_partitions

_BLOCKS_PER_PARTITION = 4
# Capped because each task's quantile sketch grows with the number of blocks.
_MAX_BLOCKS = 20_000
_WINDOWS_PER_BLOCK = 32


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    clock: str,
    block: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the maximum ``value`` over rows with the same key and a strictly lower ``clock``.

    ``clock`` is a non-null integer column, and ``block`` must be non-decreasing in ``clock``.
    Each block gets a seed row holding the maximum of all preceding blocks. With a struct of time
    and payload as ``value``, this is an as-of lookup. Null is treated as a regular key. A key
    small enough for one task may use a null ``block`` on all its rows, and needs no seed rows.
    """
    blocked = rows.withColumns({"_block": block, "_value": value})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        blocked.filter(F.col("_block").isNotNull())
        .groupBy(*keys, "_block")
        .agg(
            F.max("_value").alias("_value"),
            (F.min(clock).cast("long") - 1).alias("_clock"),
        )
        .withColumn("_value", F.max("_value").over(preceding_blocks))
        .filter(F.col("_value").isNotNull())
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_clock")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked.withColumn("_clock", F.col(clock).cast("long"))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(name, F.max("_value").over(preceding_rows))
        .filter(F.col(clock).isNotNull())
        .drop("_block", "_value", "_clock")
    )


def compute_range_boundaries(rows: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles that split a numeric column into a few ranges per task."""
    num_blocks = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), _MAX_BLOCKS
    )
    probabilities = [block / num_blocks for block in range(1, num_blocks)]
    return sorted(
        set(rows.approxQuantile(column, probabilities, relativeError=0.25 / num_blocks))
    )


def with_block_id(
    rows: DataFrame, column: str, boundaries: Sequence[float], name: str
) -> DataFrame:
    """Bucketize ``column`` by ``boundaries`` and add the bucket index as ``name``."""
    if not boundaries:
        return rows.withColumn(name, F.lit(0.0))
    splits = [float("-inf"), *boundaries, float("inf")]
    return Bucketizer(splits=splits, inputCol=column, outputCol=name).transform(rows)


def with_rolling_sums(
    rows: DataFrame,
    keys: Sequence[str],
    clock: str,
    span: tuple[int, int],
    sums: Mapping[str, str],
) -> DataFrame:
    """Add rolling sums per key over the range frame ``span`` on the integer ``clock`` column.

    ``span`` holds two inclusive offsets, so ``(-6, 0)`` is a week of daily data. ``sums`` maps
    output columns to input columns. An empty frame sums to 0. Pre-aggregate to one row per key
    and clock value to bound the block size. Rows near a block's end are replicated to the next.
    """
    frame_start, frame_end = span
    if not frame_start <= frame_end <= 0:
        raise ValueError(f"span must look backwards, not {span}.")
    block_width = _WINDOWS_PER_BLOCK * (1 - frame_start)
    block_id = F.floor(F.col(clock) / block_width)
    target_blocks = F.sequence(
        block_id, F.floor((F.col(clock) - frame_start) / block_width)
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(clock)
        .rangeBetween(frame_start, frame_end)
    )
    return (
        rows.withColumn("_block", F.explode(target_blocks))
        .withColumns(
            {n: F.coalesce(F.sum(c).over(window), F.lit(0)) for n, c in sums.items()}
        )
        .filter(F.col("_block") == block_id)
        .drop("_block")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart.

    Intervals have integer ``start`` and ``end`` columns, which are equal for a single event. All
    other non-key columns are summed. Intervals that start within ``gap`` of each other always
    merge, so they are pre-aggregated by time bucket before the shuffle. The work per key is then
    bounded by its time range rather than its event count.
    """
    measures = [
        column for column in intervals.columns if column not in (*keys, "start", "end")
    ]
    merge_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *[F.sum(column).alias(column) for column in measures],
    ]
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    interval_id = F.count_if("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.groupBy(*keys, F.floor(F.col("start") / (gap + 1)).alias("_slot"))
        .agg(*merge_aggs)
        .withColumn("_opens", F.col("start") - prev_max_end > gap)
        .withColumn("_run", interval_id)
        .groupBy(*keys, "_run")
        .agg(*merge_aggs)
        .drop("_run")
    )
