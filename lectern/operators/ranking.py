"""Top-k, row numbers and running totals without moving a whole table into one partition.

Every ``order`` must be a total ordering; otherwise ties are broken arbitrarily.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.plans.lineage import checkpoint
from lectern.plans.sizes import looks_small, get_num_partitions

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def desc_rounded(score: str, decimals: int = 9) -> Column:
    """Return a descending sort key, rounded to ``decimals`` to ignore floating-point noise."""
    return F.rint(F.col(score) * 10**decimals).desc()


def get_top_n(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows in order, with a 1-based ``position`` as the first column."""
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return rows.orderBy(*order).limit(limit).select(position, "*").orderBy("position")


def get_top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows, with ``group_cols`` and ``position`` first.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit``
    rows per group, however large the group is.
    """
    position = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order))
        .alias("position")
    )
    other_cols = [column for column in rows.columns if column not in group_cols]
    return rows.select(*group_cols, position, *other_cols).filter(
        F.col("position") <= limit
    )


def with_row_number(
    rows: DataFrame, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Sort the table globally and add a 1-based row number of type long."""
    partitioned = _partition_by_range(rows, order)
    offset = _compute_partition_offsets(partitioned, {name: F.lit(1)})[name]
    local_row_number = (
        F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) + 1
    )
    return (
        partitioned.sortWithinPartitions(*order)
        .withColumn(name, offset + local_row_number)
        .drop("_range")
    )


def build_numbered_report(
    rows: DataFrame, order: SortOrder, columns: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and select ``position`` and ``columns``, which may omit the sort keys."""
    return with_row_number(rows, order).select(F.col("position").cast("int"), *columns)


def with_running_totals(
    rows: DataFrame, order: SortOrder, **measures: Column
) -> DataFrame:
    """Add a global running total of each integer measure, including the current row."""
    partitioned = _partition_by_range(rows, order)
    measures = {
        name: F.coalesce(measure, F.lit(0)) for name, measure in measures.items()
    }
    offsets = _compute_partition_offsets(partitioned, measures)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: offsets[name] + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    return partitioned.withColumns(totals).drop("_range")


def _partition_by_range(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition ID as ``_range``.

    Spark picks the boundaries by random sampling, so the result is checkpointed before it is
    read twice. A small aggregate that is already in one partition is not repartitioned.
    """
    if looks_small(rows):
        rows = checkpoint(rows.withColumn("_range", F.spark_partition_id()))
        if get_num_partitions(rows) <= 1:
            return rows
    return checkpoint(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )


def _compute_partition_offsets(
    partitioned: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Sum each measure over all preceding partitions. Collects one row per partition."""
    if get_num_partitions(partitioned) <= 1:
        return dict.fromkeys(measures, F.lit(0))
    sums = partitioned.groupBy("_range").agg(
        *[F.sum(m).alias(name) for name, m in measures.items()]
    )
    sums_by_id = {row["_range"]: row for row in sums.collect()}
    partition_ids = range(max(sums_by_id, default=0))
    offsets = {}
    for name in measures:
        partition_sums = (
            sums_by_id[i][name] if i in sums_by_id else 0 for i in partition_ids
        )
        totals = ", ".join(
            f"{total}L" for total in accumulate(partition_sums, initial=0)
        )
        offsets[name] = F.expr(f"array({totals})[_range]")
    return offsets
