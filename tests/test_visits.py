"""Tests for inner, left, right and full joins of visits and users on a small synthetic dataset."""

import pytest

from lectern.visits import matching
from tests.support import assert_rows_equal, create_df

VISITS = [(1, 10), (2, None), (3, 8), (None, 4)]
USERS = [(1, "Weiß ﬁ"), (2, None), (5, "Ida")]
EXPECTED_BY_JOIN_TYPE = {
    "inner": [(1, 10, "Weiß ﬁ"), (2, None, None)],
    "left": [
        (1, 10, "WEISS FI"),
        (2, None, "BLANK"),
        (3, 8, "BLANK"),
        (None, 4, "BLANK"),
    ],
    "right": [(1, 10, "Weiß ﬁ"), (2, 0, None), (5, 0, "Ida")],
    "full": [
        (1, 10, "WEISS FI"),
        (2, 0, "BLANK"),
        (3, 8, "BLANK"),
        (None, 4, "BLANK"),
        (5, 0, "IDA"),
    ],
}


@pytest.mark.parametrize("how", EXPECTED_BY_JOIN_TYPE)
def test_join_fills_nulls_and_matches_audit_row_count(spark, how):
    visits_df = create_df(spark, "user_id long, visits int", VISITS)
    users_df = create_df(spark, "site_users", USERS)
    assert_rows_equal(
        matching.join_visits_with_users(visits_df, users_df, how),
        EXPECTED_BY_JOIN_TYPE[how],
    )
    assert matching.audit_join(visits_df, users_df).first()[f"{how}_rows"] == len(
        EXPECTED_BY_JOIN_TYPE[how]
    )


def test_cartesian_row_count_is_exact_beyond_int64_range(spark):
    counts = [(1, 4_000_000_001, 0), (2, 0, 4_000_000_000)]
    key_counts_df = create_df(
        spark, "user_id long, visit_rows long, user_rows long", counts
    )
    assert (
        matching.audit_join_from_counts(key_counts_df).first().cartesian_rows
        == 16_000_000_004_000_000_000
    )
