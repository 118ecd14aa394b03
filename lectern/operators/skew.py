"""Hot key detection and salting for skewed data."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.plans.sizes import looks_small, get_shuffle_partitions

HotKeys = dict[Any, float]

_SAMPLE_FRACTION = 0.01


def find_hot_keys(rows: DataFrame, key: Column) -> HotKeys:
    """Find keys that each fill over half an average shuffle partition, most frequent first.

    Maps each value of ``key``, including None, to its share of the rows. The result is based on
    a sample, so use it only for partitioning, never to decide which rows are included. A small
    table has no hot keys, since one task can process all of it.
    """
    if looks_small(rows):
        return {}
    sample = rows.sample(_SAMPLE_FRACTION, seed=0).select(key.alias("key"))
    counts = sample.rollup("key").agg(
        F.count("*").alias("rows"), F.grouping("key").alias("all")
    )
    # Upper bound on the number of keys that can each fill half a partition.
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    top_counts = counts.sort(F.desc("all"), F.desc("rows")).take(1 + max_hot_keys)
    shares = {
        row.key: row.rows / top_counts[0].rows for row in top_counts[1:] if row.rows > 1
    }
    return {value: share for value, share in shares.items() if share > 1 / max_hot_keys}


def isin_null_safe(key: Column, values: Collection) -> Column:
    """Test if ``key`` is in ``values``. Unlike ``isin``, matches nulls and never returns null."""
    non_null_values = [value for value in values if value is not None]
    return F.when(key.isNull(), None in values).otherwise(key.isin(non_null_values))


def deterministic_salt(rows: DataFrame, num_salts: Column | int) -> Column:
    """Return a salt for each row that, unlike a random salt, is stable across task retries.

    The partition ID is included so that identical rows can still get different salts.
    """
    row_hash = F.hash(
        F.lit(0), *[name for name, dtype in rows.dtypes if "map<" not in dtype]
    )
    return F.pmod(
        row_hash.cast("long") + F.spark_partition_id(), F.lit(num_salts)
    ).cast("int")
