"""Skew-resistant joins for data where one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from lectern.operators.skew import (
    HotKeys,
    deterministic_salt,
    find_hot_keys,
    isin_null_safe,
)
from lectern.plans.sizes import (
    Measured,
    looks_small,
    materialize_with_stats,
    get_shuffle_partitions,
)

JOIN_TYPES = ("inner", "left", "right", "full")

# A hot key gets this many salts for each partition's worth of rows, to even out hash collisions.
_SALTS_PER_PARTITION = 16


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Return the result of ``left.join(right, key, how)``, salting hot keys on either side.

    Each hot key gets a number of salts proportional to its row count, and its rows on the other
    side are replicated to every salt. All other rows join as usual. Unlike Spark's adaptive skew
    join optimization, this works on both sides of every join type. The key columns are read
    twice, so pass stored or checkpointed tables. Null keys match only if ``null_safe`` is set.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}.")
    broadcast_candidates = {
        "inner": [left, right],
        "left": [right],
        "right": [left],
        "full": [],
    }[how]
    if any(map(looks_small, broadcast_candidates)):
        return _join(left, right, [key], how, {}, {}, null_safe)
    hot_left = find_hot_keys(left, F.col(key))
    hot_right = find_hot_keys(right, F.col(key))
    return _join(left, right, [key], how, hot_left, hot_right, null_safe)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a computed lookup table of unknown size with few rows per key.

    ``lookup`` is materialized once and measured. If it is small, it is broadcast and ``rows`` is
    not shuffled. Otherwise both sides are shuffled and the hot keys of ``rows`` are salted.

    Hot key detection scans ``rows`` again. If that would recompute an upstream join, pass the
    stored table that the keys come from as ``probe``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}.")
    if not isinstance(lookup, Measured):
        lookup = materialize_with_stats(lookup)
    if lookup.is_small:
        return rows.join(lookup.hinted(), list(keys), how)
    hot_keys = find_hot_keys(
        rows if probe is None else probe, _composite_key(rows, keys)
    )
    return _join(rows, lookup.hinted(), keys, how, hot_keys, {})


def prefilter_by_keys(
    rows: DataFrame, lookup: Measured, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to ``lookup`` if it can be broadcast; otherwise return all rows."""
    if not lookup.is_small:
        return rows
    return rows.join(F.broadcast(lookup.rows.select(*keys)), list(keys), "left_semi")


def cross_join(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``rows`` and ``other``.

    If ``other`` is small, it is sent to the tasks as a single array to avoid a shuffle.
    Otherwise both sides are bucketed and an equi-join covers every pair of buckets, so that no
    task needs more than a fraction of either side.
    """
    measured = materialize_with_stats(other)
    if measured.is_small:
        other_rows_array = measured.rows.agg(
            F.collect_list(F.struct(*other.columns))
        ).scalar()
        return rows.withColumn("_others", other_rows_array).select(
            *rows.columns, F.inline("_others")
        )

    num_buckets = math.isqrt(get_shuffle_partitions(rows.sparkSession)) + 1

    def bucket_and_replicate(
        df: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        all_buckets = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        return df.withColumn(salt_col, deterministic_salt(df, num_buckets)).withColumn(
            replica_col, all_buckets
        )

    joined = bucket_and_replicate(rows, "_x", "_y").join(
        bucket_and_replicate(measured.rows, "_y", "_x"), ["_x", "_y"]
    )
    return joined.drop("_x", "_y")


def _composite_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Combine the join keys into one column whose values can be expressed as literals."""
    needs_hash = isinstance(
        rows.schema[keys[0]].dataType, (ArrayType, BinaryType, StructType)
    )
    return F.xxhash64(*keys) if needs_hash or len(keys) > 1 else F.col(keys[0])


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_left: HotKeys,
    hot_right: HotKeys,
    null_safe: bool = False,
) -> DataFrame:
    key_pairs = {name: (F.col(f"l.{name}"), F.col(f"r.{name}")) for name in keys}
    conditions = [
        a.eqNullSafe(b) if null_safe else a == b for a, b in key_pairs.values()
    ]
    preserves_right = how in ("right", "full")
    columns = [
        *[
            (F.coalesce(a, b) if preserves_right else a).alias(name)
            for name, (a, b) in key_pairs.items()
        ],
        *[f"l.{name}" for name in left.columns if name not in keys],
        *[f"r.{name}" for name in right.columns if name not in keys],
    ]
    if not hot_left and not hot_right:
        return left.alias("l").join(right.alias("r"), conditions, how).select(*columns)

    def get_matchable_keys(hot_keys: HotKeys) -> HotKeys:
        return {
            value: share
            for value, share in hot_keys.items()
            if null_safe or value is not None
        }

    # Salt each key on one side only, except for null keys that cannot match and need no replicas.
    replicated_right = get_matchable_keys(hot_left)
    hot_right = {
        value: share
        for value, share in hot_right.items()
        if value not in replicated_right
    }
    key = _composite_key(left, keys)
    left = _with_salt(left, key, hot_left, get_matchable_keys(hot_right)).alias("l")
    right = _with_salt(right, key, hot_right, replicated_right).alias("r")
    joined = left.join(right, [*conditions, F.col("l._salt") == F.col("r._salt")], how)
    if how != "inner":
        # Drop unmatched replicas: their key does exist on the other side, under another salt.
        joined = joined.filter(~F.col("l._copied") | ~F.col("r._copied"))
    return joined.select(*columns)


def _with_salt(
    rows: DataFrame, key: Column, salted_keys: HotKeys, replicated_keys: HotKeys
) -> DataFrame:
    """Assign one salt per row for ``salted_keys``, every salt for ``replicated_keys``, else 0."""
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)

    def get_salt_count(hot_keys: HotKeys) -> Column:
        counts = {
            value: math.ceil(share * total_salts) for value, share in hot_keys.items()
        }
        null_case = F.when(key.isNull(), counts.pop(None, 1))
        if not counts:
            return null_case.otherwise(1)
        count_map = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))
        return null_case.when(
            key.isin(*counts), F.element_at(count_map, key)
        ).otherwise(1)

    salt = F.when(
        isin_null_safe(key, salted_keys),
        deterministic_salt(rows, get_salt_count(salted_keys)),
    ).otherwise(0)
    salted = rows.withColumns(
        {"_salt": salt, "_copied": isin_null_safe(key, replicated_keys)}
    )
    last_salt = F.col("_salt") + get_salt_count(replicated_keys) - 1
    return salted.withColumn("_salt", F.explode(F.sequence("_salt", last_salt)))
