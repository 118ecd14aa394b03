"""Size statistics for choosing partition counts and join strategies."""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StructField

from lectern.plans.lineage import checkpoint

_FIELD_BYTES = 8
_MAX_HASH_TABLE_BYTES = 32 << 20
_MIN_PASS_BYTES = 64 << 20
_MAX_PASSES = 6
_UNIT_BYTES = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


@dataclass(frozen=True)
class Measured:
    """Materialized ``rows`` with their measured ``count``, ``size`` in bytes and any ``totals``."""

    rows: DataFrame
    count: int
    size: int
    totals: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the rows are within the session's broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the rows with a hint for the cheapest join strategy that is safe at their size."""
        if self.is_small:
            return F.broadcast(self.rows)
        task_bytes = self.size / get_shuffle_partitions(self.rows.sparkSession)
        return self.rows.hint(
            "shuffle_hash" if task_bytes <= _MAX_HASH_TABLE_BYTES else "merge"
        )

    def renamed(self, *names: str) -> "Measured":
        """Return a copy with the columns renamed to ``names``."""
        return replace(self, rows=self.rows.toDF(*names))


def materialize_with_stats(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
    **aggregates: Column
) -> Measured:
    """Materialize the rows with ``store``, then compute the result's size and named aggregates."""
    row_bytes = sum((_field_bytes(field) for field in rows.schema), F.lit(_FIELD_BYTES))
    aggregates |= {"_count": F.count("*"), "_size": F.sum(row_bytes)}
    materialized = store(rows)
    # An Observation would save this pass, but leaves the session unable to serialise MLlib models.
    (totals,) = materialized.agg(
        *[value.alias(name) for name, value in aggregates.items()]
    ).collect()
    totals = totals.asDict()
    return Measured(
        materialized, totals.pop("_count"), totals.pop("_size") or 0, totals
    )


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (NumericType, BooleanType, DateType)):
        return F.lit(_FIELD_BYTES)
    return (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        + _FIELD_BYTES
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(amount) * _UNIT_BYTES[unit]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the rows, based on their source files."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def looks_small(rows: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the broadcast threshold.

    This triggers no Spark job, so use it to skip safeguards that only pay off on large inputs.
    """
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(
    spark: SparkSession, rows: int, min_rows_per_task: int
) -> int:
    """Return the shuffle partition count, reduced if task startup overhead would dominate."""
    return max(
        1, min(math.ceil(rows / min_rows_per_task), get_shuffle_partitions(spark))
    )


def choose_num_passes(scan: DataFrame) -> int:
    """Choose the number of passes for work that shuffles several times the size of its scan."""
    return max(
        1, min(math.ceil(estimate_size_bytes(scan) / _MIN_PASS_BYTES), _MAX_PASSES)
    )


def get_num_partitions(materialized: DataFrame) -> int:
    """Return the number of partitions of a file scan or checkpoint."""
    return materialized.rdd.getNumPartitions()


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan of large rows if it has too few splits to use every core.

    A large input has many splits per core and is returned unchanged, without a shuffle.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if get_num_partitions(scan) > cores else scan.repartition(cores)
