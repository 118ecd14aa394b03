"""Tests that block-partitioned window operations match a window over the full sequence."""

import random

import pytest
from pyspark.sql import functions as F

from lectern.operators import sequences
from lectern.plans.settings import settings
from tests.support import (
    NO_COALESCING,
    assert_rows_equal,
    create_df,
    largest_task_share,
)

SCHEMA = "key string, clock long, value long"


@pytest.fixture(scope="module")
def events():
    """Return events with ties, null keys, null values, negative timestamps and a large gap."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["a", "a", None]),
            rng.randint(-400, 400),
            rng.choice([None, None, n]),
        )
        for n in range(600)
    ]
    return [*rows, ("a", 10**12, None), ("lone", 0, 1)]


def reference_preceding_max(events, key, timestamp):
    preceding_values = [
        v for k, ts, v in events if k == key and ts < timestamp and v is not None
    ]
    return max(preceding_values, default=None)


@pytest.mark.parametrize("width", [1, 16, 10**15])
def test_preceding_max_is_independent_of_block_width(spark, events, width):
    df = create_df(spark, SCHEMA, events)
    block_id = F.floor(F.col("clock") / width)
    result_df = sequences.with_preceding_max(
        df, ["key"], "clock", block_id, F.col("value"), "best"
    )
    assert_rows_equal(
        result_df,
        [(k, ts, v, reference_preceding_max(events, k, ts)) for k, ts, v in events],
    )


def test_hot_key_with_skewed_timestamps_is_distributed_across_tasks(spark):
    df = spark.range(20_000).select(
        F.lit("hot").alias("key"), (F.col("id") ** 4).cast("long")
    )
    df = df.toDF("key", "clock")
    with settings(spark, NO_COALESCING):
        blocked_df = sequences.with_block_id(
            df, "clock", sequences.compute_range_boundaries(df, "clock"), "block"
        )
        result_df = sequences.with_preceding_max(
            blocked_df, ["key"], "clock", F.col("block"), F.col("clock"), "best"
        )
        assert largest_task_share(result_df.filter("best < clock")) < 0.3


@pytest.mark.parametrize("span", [(-6, 0), (-3, -1), (0, 0)])
def test_rolling_sums_cross_block_boundaries(spark, events, span):
    def reference_rolling_sum(key, timestamp):
        return sum(
            v or 0
            for k, ts, v in events
            if k == key and span[0] <= ts - timestamp <= span[1]
        )

    df = create_df(spark, SCHEMA, events)
    result_df = sequences.with_rolling_sums(
        df, ["key"], "clock", span, {"sum": "value"}
    )
    assert_rows_equal(
        result_df, [(k, ts, v, reference_rolling_sum(k, ts)) for k, ts, v in events]
    )


def test_rolling_sums_reject_forward_looking_windows(spark):
    with pytest.raises(ValueError, match="backwards"):
        sequences.with_rolling_sums(
            create_df(spark, SCHEMA, []), [], "clock", (-1, 1), {}
        )


def test_intervals_merge_up_to_and_including_max_gap(spark):
    intervals = [(-10, -10), (0, 0), (11, 11), (100, 500)]
    intervals += [(120, 130), (300, 300), (510, 510), (521, 521)]
    df = create_df(
        spark,
        "key int, start long, end long, n long",
        [(1, *interval, 1) for interval in intervals],
    )
    expected = [(1, -10, 0, 2), (1, 11, 11, 1), (1, 100, 510, 4), (1, 521, 521, 1)]
    assert_rows_equal(sequences.merge_intervals(df, ["key"], gap=10), expected)
