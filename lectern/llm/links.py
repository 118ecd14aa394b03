"""Compute link counts and clusters from candidate buckets without materializing all pairs.

Rows with identical content collapse into one *node*, identified by the earliest row's key and
weighted by the row count (``copies``). Nodes are compared within tiles (:mod:`.tiles`). Each tile
emits only its per-node link counts and a spanning forest of its links.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.batches import Batches, run_bounds, rebatch_by_group
from lectern.llm.documents import KEY_COLUMNS
from lectern.llm.tiles import TILE_KEYS, union_find
from lectern.operators.graphs import connected_components
from lectern.operators.joins import lookup_join
from lectern.plans.lineage import settle
from lectern.plans.sizes import materialize_with_stats

# Takes a tile and its left and right row indices, and returns a boolean matrix of similar pairs.
Verifier = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

_NODE_TYPE = "struct<rank: long, variant: long>"


def node_aggregates() -> list[Column]:
    """Return aggregates that collapse a group of keyed rows into a ``node`` and its ``copies``."""
    return [F.min(F.struct(*KEY_COLUMNS)).alias("node"), F.count("*").alias("copies")]


def compute_verified_links(tiles: DataFrame, verify: Verifier) -> DataFrame:
    """Return the per-tile ``links`` count and component ``root`` of each linked ``node``.

    Each input row must have a ``node``, its ``copies`` count and all of its ``buckets``. A pair
    that shares multiple buckets is counted only in the lowest one.
    """
    schema = f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long"
    return settle(tiles.mapInArrow(partial(_link_tiles, verify=verify), schema))


def with_clusters(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each keyed row's link count (``n_links``) and its cluster's earliest key (``head``).

    Rows are joined to nodes on ``digest``. A row with a null digest forms a singleton cluster.
    """
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "root"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    clusters = (
        nodes.select("digest", "node", "copies")
        .join(degrees.join(components, "node"), "node", "left")
        .select(
            "digest",
            n_links.alias("n_links"),
            F.coalesce("component", "node").alias("head"),
        )
        .filter(F.col("n_links") > 0)
    )
    return lookup_join(
        rows, materialize_with_stats(clusters, settle), ["digest"], "left"
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "head": F.coalesce("head", F.struct(*KEY_COLUMNS)),
        }
    )


def _link_tiles(batches: Batches, verify: Verifier) -> Batches:
    for batch, bounds in rebatch_by_group(batches, *TILE_KEYS):
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for start, end in pairwise(bounds):
            if end - start > 1:
                left, right = _find_similar_pairs(
                    batch.slice(start, end - start), verify
                )
                np.add.at(link_counts, start + left, copies[start + right])
                np.add.at(link_counts, start + right, copies[start + left])
                roots[start:end] = start + union_find(
                    np.arange(end - start), left, right
                )
        linked = np.flatnonzero(link_counts)
        nodes = batch["node"]
        yield pa.record_batch(
            {
                "node": nodes.take(linked),
                "root": nodes.take(roots[linked]),
                "links": link_counts[linked],
            }
        )


def _find_similar_pairs(
    tile: pa.RecordBatch, verify: Verifier
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of the tile's similar pairs, excluding pairs that share a lower bucket."""
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    is_similar = np.zeros((len(tile), len(tile)), bool)
    is_similar[np.ix_(left, right)] = verify(tile, left, right)
    if not sides.any():
        is_similar = np.triu(is_similar, 1)

    buckets = tile["buckets"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["buckets"]).to_numpy()
    )
    has_links = is_similar.any(axis=0) | is_similar.any(axis=1)
    lower_bucket_indices = np.flatnonzero(
        (buckets < tile["bucket"][0].as_py()) & has_links[row_indices]
    )
    lower_bucket_indices = lower_bucket_indices[
        np.argsort(buckets[lower_bucket_indices])
    ]
    for start, end in pairwise(run_bounds(buckets[lower_bucket_indices])):
        if end - start > 1:
            bucket_rows = row_indices[lower_bucket_indices[start:end]]
            is_similar[np.ix_(bucket_rows, bucket_rows)] = False
    return np.nonzero(is_similar)
