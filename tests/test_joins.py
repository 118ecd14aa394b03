"""Tests that skew-safe joins match plain joins and distribute hot keys across tasks."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from lectern.operators.joins import (
    JOIN_TYPES,
    lookup_join,
    prefilter_by_keys,
    cross_join,
    salted_join,
)
from lectern.plans.inspection import get_explain_string
from lectern.plans.settings import settings
from lectern.plans.sizes import materialize_with_stats
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    create_df,
    largest_task_share,
    collect_tuples,
)

LEFT = [*[(1, 0)] * 900, *[(None, 1)] * 900, *[(8, 2)] * 900, (2, 3), (2, 4), (3, None)]
RIGHT = [(1, "a"), (1, "a"), (1, None), (2, "b"), (4, "c"), (None, "d")]


def nested_loop_join(left, right, how, null_safe):
    def keys_match(a, b):
        return a[0] == b[0] and (null_safe or a[0] is not None)

    rows = [(*a, b[1]) for a in left for b in right if keys_match(a, b)]
    if how in ("left", "full"):
        rows += [(*a, None) for a in left if not any(keys_match(a, b) for b in right)]
    if how in ("right", "full"):
        rows += [
            (b[0], None, b[1]) for b in right if not any(keys_match(a, b) for a in left)
        ]
    return rows


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_nested_loop_join(spark, how, null_safe):
    left_df = create_df(spark, "key long, n int", LEFT)
    right_df = create_df(spark, "key long, s string", RIGHT)
    with settings(spark, CLUSTER_LIKE_CONF):
        joined_df = salted_join(left_df, right_df, "key", how, null_safe)
        assert_rows_equal(joined_df, nested_loop_join(LEFT, RIGHT, how, null_safe))


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("hot_key", [5, None])
def test_salted_join_distributes_duplicate_rows_across_tasks(spark, how, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(hot_key).alias("key")
    left_df = spark.range(40_000, numPartitions=32).select(key)
    right_df = spark.range(40_000).select(F.col("id").alias("key"), "id")
    with settings(spark, CLUSTER_LIKE_CONF):
        assert largest_task_share(salted_join(left_df, right_df, "key", how)) < 0.25


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_hot_keys_on_both_sides(spark, how, null_safe):
    left = [*[(1, 0)] * 400, *[(None, 1)] * 400, *[(7, 2)] * 400, (2, 3), (3, 4)]
    right = [
        *[(2, "a")] * 400,
        *[(None, "b")] * 300,
        *[(8, "c")] * 400,
        (1, "d"),
        (4, "e"),
    ]
    input_dfs = create_df(spark, "key long, n int", left), create_df(
        spark, "key long, s string", right
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        actual = Counter(collect_tuples(salted_join(*input_dfs, "key", how, null_safe)))
    assert actual == Counter(nested_loop_join(left, right, how, null_safe))


def test_joins_reject_unsupported_join_types(spark):
    df = create_df(spark, "a int, b int", [])
    with pytest.raises(ValueError, match="how must be"):
        salted_join(df, df, "a", "cross")
    with pytest.raises(ValueError, match="inner or a left join"):
        lookup_join(df, df, ["a", "b"], "full")


@pytest.mark.parametrize(("text_length", "broadcast"), [(10, True), (5000, False)])
def test_lookup_is_broadcast_only_below_size_threshold(spark, text_length, broadcast):
    text = "x" * text_length
    df = spark.range(3000).select(
        F.lit(1).alias("a"), (F.col("id") % 2).cast("int").alias("b")
    )
    lookup_df = create_df(spark, "a int, b int, text string", [(1, 1, text)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = lookup_join(df, lookup_df, ["a", "b"], "left")
        assert ("_salt" not in get_explain_string(joined_df)) == broadcast
        assert_rows_equal(joined_df, [(1, 0, None), (1, 1, text)] * 1500)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_lookup_join_supports_self_join_with_aggregate(spark, adaptive):
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        df = spark.range(3).select(F.explode(F.array(F.col("id") % 2)).alias("key"))
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert_rows_equal(joined_df, [(0, 2), (0, 2), (1, 1)])


@pytest.mark.parametrize(
    ("chosen", "kept"), [({}, [1]), (CLUSTER_LIKE_CONF, [0, 1, 2])]
)
def test_prefilter_retains_matching_rows_without_shuffle(spark, chosen, kept):
    with settings(spark, chosen):
        filter_keys = materialize_with_stats(
            create_df(spark, "id long", [(1,), (1,), (9,)])
        )
        filtered_df = prefilter_by_keys(spark.range(3), filter_keys, ["id"])
        assert_rows_equal(filtered_df, [(n,) for n in kept])
        assert "hashpartitioning" not in get_explain_string(filtered_df)


@pytest.mark.parametrize("chosen", [{}, CLUSTER_LIKE_CONF], ids=["small", "large"])
@pytest.mark.parametrize("others", [[], [("x", 1), ("x", 1), (None, None)]], ids=len)
def test_cross_join_returns_all_row_pairs(spark, chosen, others):
    rows = [(1,), (1,), (2,), (None,)]
    with settings(spark, chosen):
        joined_df = cross_join(
            create_df(spark, "id int", rows),
            create_df(spark, "s string, n int", others),
        )
        assert_rows_equal(joined_df, [a + b for a, b in product(rows, others)])
        assert "Cartesian" not in get_explain_string(
            joined_df
        ) and "NestedLoop" not in get_explain_string(joined_df)
