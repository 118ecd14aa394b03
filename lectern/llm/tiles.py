"""Partition buckets of any size into bounded-size tiles for pairwise comparison."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.plans.lineage import settle
from lectern.plans.sizes import materialize_with_stats

TILE_KEYS = ["bucket", "tile"]


def assign_tiles(
    rows: DataFrame,
    row_key: Column,
    row_weight: Column,
    sizes_df: DataFrame | None = None,
    meets_all: Column | bool = True,
    hubs_only: bool = False,
) -> DataFrame:
    """Replicate rows so that every pair in a ``bucket`` shares a ``tile``, sorted by these columns.

    ``row_weight`` is the fraction of a block that a row occupies. A bucket that fits in one block
    is a single tile. Larger buckets are hash-partitioned into blocks by ``row_key``. Each block
    forms a tile with ``side`` 0, and each pair of blocks forms a tile with sides -1 and 1. A
    bucket's tiles are distributed across tasks. Pass ``sizes_df`` to sum the weights over a
    DataFrame that is cheaper to scan.

    Two rows are guaranteed to share a tile only if ``meets_all`` is true for at least one. Such
    rows go to the first few blocks, the hubs, and only hubs are paired with other blocks. A bucket
    has at least one hub, so with few such rows the tile count grows linearly with bucket size
    rather than quadratically. With ``hubs_only``, every tile includes a hub and each non-hub row is
    replicated only once per hub.

    Rows within a tile are sorted by ``row_key`` so that :func:`union_find` picks the same roots
    across tiles where possible, which reduces the iterations needed to merge components.
    """
    meets_all = F.lit(meets_all)
    by_bucket = (rows if sizes_df is None else sizes_df).groupBy("bucket")
    large_buckets_df = by_bucket.agg(
        F.ceil(F.sum(row_weight)).alias("blocks"),
        F.ceil(F.sum(F.when(meets_all, row_weight))).alias("hubs"),
    ).filter(F.col("blocks") > 1)
    num_blocks = F.coalesce("blocks", F.lit(1))
    num_hubs = F.coalesce("hubs", F.lit(1))
    block = F.pmod(
        F.xxhash64(row_key), F.when(meets_all, num_hubs).otherwise(num_blocks)
    )
    if hubs_only:
        is_non_hub = ~meets_all & (num_blocks > num_hubs)
        block = F.when(
            is_non_hub, num_hubs + F.pmod(F.xxhash64(row_key), num_blocks - num_hubs)
        ).otherwise(block)
    hub_blocks = F.sequence(F.lit(0), num_hubs - 1)
    paired_blocks = F.when(block < num_hubs, F.sequence(F.lit(0), num_blocks - 1))
    paired_blocks = paired_blocks.otherwise(
        hub_blocks if hubs_only else F.array_append(hub_blocks, block)
    )
    other_block = F.col("other")
    tile = F.least(block, other_block) * num_blocks + F.greatest(block, other_block)
    return (
        lookup_join(
            rows,
            materialize_with_stats(large_buckets_df, settle),
            ["bucket"],
            "left",
            sizes_df,
        )
        .withColumn("other", F.explode(paired_blocks))
        .select(
            *rows.columns,
            tile.alias("tile"),
            F.sign(block - other_block).cast("byte").alias("side"),
        )
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, row_key)
    )


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges with vectorized union-find and return the lowest index in each row's component."""
    roots = roots.copy()
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
