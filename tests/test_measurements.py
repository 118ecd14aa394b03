"""Tests for floating-point edge cases in sums, square roots and percentiles."""

from math import inf, nan

from lectern.measurements import statistics
from tests.support import assert_rows_equal, create_df, collect_tuples


def values(spark, *numbers):
    return create_df(spark, "value double", [(number,) for number in numbers])


def test_totals_follow_ieee_arithmetic(spark):
    assert_rows_equal(statistics.totals(values(spark, 1.0, inf, None)), [(inf, 3, 2)])
    assert_rows_equal(statistics.totals(values(spark, -inf, inf)), [(nan, 2, 2)])
    assert_rows_equal(statistics.totals(values(spark, None)), [(None, 1, 0)])


def test_total_with_fixed_decimals_is_exact(spark):
    assert collect_tuples(statistics.totals(values(spark, 0.1, 0.2), decimals=2)) == [
        (0.3, 2, 2)
    ]


def test_square_roots_handle_negative_non_finite_and_null_values(spark):
    roots_df = statistics.with_square_roots(values(spark, 2.25, -1.0, inf, nan, None))
    assert_rows_equal(
        roots_df, [(2.25, 1.5), (-1.0, nan), (inf, inf), (nan, nan), (None, None)]
    )


def test_percentiles_ignore_nan_but_not_infinity(spark):
    percentiles_df = statistics.estimate_percentiles(
        values(spark, nan, nan, 1.0, 2.0, inf, None), [50, 99]
    )
    assert_rows_equal(percentiles_df, [(50, 2.0, 3), (99, inf, 3)])
