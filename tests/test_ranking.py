"""Tests comparing top-N, row numbering and running totals with plain Python results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lectern.operators import ranking
from lectern.plans.settings import settings
from tests.support import NO_COALESCING, assert_rows_equal, create_df

SCHEMA = "id long, amount int"


def order_by_amount_desc():
    return [F.desc("amount"), "id"]


@pytest.fixture(params=[0, 3, 2000])
def ordered(request):
    """Return rows in the expected sort order, with about half tied on the same amount."""
    rng = random.Random(1)
    rows = [
        (n, rng.choice([7, rng.randint(-(2**31), 2**31 - 1)]))
        for n in range(request.param)
    ]
    return sorted(rows, key=lambda row: (-row[1], row[0]))


def test_row_numbers_are_consecutive_across_partitions(spark, ordered):
    with settings(spark, NO_COALESCING):
        numbered_df = ranking.with_row_number(
            create_df(spark, SCHEMA, sorted(ordered)), order_by_amount_desc()
        )
        assert_rows_equal(
            numbered_df, [(*row, n) for n, row in enumerate(ordered, start=1)]
        )


def test_running_totals_do_not_overflow_int32(spark, ordered):
    expected_totals = accumulate(amount for _, amount in ordered)
    with settings(spark, NO_COALESCING):
        df = create_df(spark, SCHEMA, sorted(ordered))
        totals_df = ranking.with_running_totals(
            df, order_by_amount_desc(), so_far=F.col("amount")
        )
        assert_rows_equal(
            totals_df, [(*row, total) for row, total in zip(ordered, expected_totals)]
        )


def test_running_totals_skip_nulls(spark):
    df = create_df(spark, SCHEMA, [(1, None), (2, 5), (3, None)])
    totals_df = ranking.with_running_totals(df, ["id"], so_far=F.col("amount"))
    assert_rows_equal(totals_df, [(1, None, 0), (2, 5, 5), (3, None, 5)])


def test_top_n_returns_rows_in_rank_order(spark, ordered):
    top_df = ranking.get_top_n(
        create_df(spark, SCHEMA, sorted(ordered)), order_by_amount_desc(), 5
    )
    assert_rows_equal(
        top_df, [(n, *row) for n, row in enumerate(ordered[:5], start=1)], ordered=True
    )


def test_top_n_per_group_treats_null_as_a_group(spark):
    df = create_df(
        spark, "kind string, id int", [("a", 3), ("a", 1), ("a", 2), (None, 9)]
    )
    top_df = ranking.get_top_n_per_group(df, ["kind"], ["id"], 2)
    assert_rows_equal(top_df, [("a", 1, 1), ("a", 2, 2), (None, 1, 9)])
