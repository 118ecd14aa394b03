"""Test that ID bitmaps match set semantics, including at bucket boundaries and 64-bit limits."""

import pytest
from pyspark.sql import functions as F

from lectern.operators.counting import count_ids_by_bucket, exclude_ids
from lectern.plans.settings import settings
from tests.support import CLUSTER_LIKE_CONF, assert_rows_equal, create_df

IDS = [*range(-130, 130), -(2**63), 2**63 - 1, 2**32, 2**32 + 64]


def test_counts_distinct_ids_per_key(spark):
    rows = [*[("all", n) for n in IDS * 2], *[(None, n) for n in IDS[::3]]]
    counts_df = count_ids_by_bucket(
        create_df(spark, "key string, id long", rows), ["key"], "id"
    )
    assert_rows_equal(
        counts_df.groupBy("key").agg(F.sum("ids")),
        [("all", len(IDS)), (None, len(IDS[::3]))],
    )


@pytest.mark.parametrize("chosen", [{}, CLUSTER_LIKE_CONF], ids=["small", "large"])
@pytest.mark.parametrize("removed", [[], [*IDS[::3] * 2, 63, None]], ids=len)
def test_exclude_ids_matches_anti_join(spark, chosen, removed):
    df, excluded_df = (
        create_df(spark, "id long", [(n,) for n in ids])
        for ids in ([*IDS, None], removed)
    )
    with settings(spark, chosen):
        actual_df = exclude_ids(df, excluded_df, "id")
        assert_rows_equal(
            actual_df, [(None,), *[(n,) for n in IDS if n not in removed]]
        )
