"""Test pair coverage and row replication when an oversized bucket is split into tiles."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lectern.llm.tiles import TILE_KEYS, assign_tiles
from tests.support import collect_tuples

ROWS, BLOCK_ROWS = 400, 16


@pytest.mark.parametrize(
    ("outsiders", "copies"), [(0, 4), (5, 4), (40, 10), (ROWS, 25)]
)
def test_tiles_cover_required_pairs_with_bounded_replication(spark, outsiders, copies):
    df = spark.range(ROWS, numPartitions=2).withColumn("bucket", F.lit(7))
    tiles_df = assign_tiles(
        df, F.col("id"), F.lit(1 / BLOCK_ROWS), meets_all=F.col("id") < outsiders
    )
    ids_per_tile = [
        sorted(ids)
        for *_, ids in collect_tuples(
            tiles_df.groupBy(*TILE_KEYS).agg(F.collect_list("id"))
        )
    ]
    covered_pairs = {pair for ids in ids_per_tile for pair in combinations(ids, 2)}
    assert covered_pairs >= {
        pair for pair in combinations(range(ROWS), 2) if pair[0] < outsiders
    }
    assert set().union(*ids_per_tile) == set(range(ROWS))
    assert (
        sum(map(len, ids_per_tile)) <= copies * ROWS
        and max(map(len, ids_per_tile)) <= 5 * BLOCK_ROWS
    )
