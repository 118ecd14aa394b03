"""Find near-duplicate embeddings using a forest of random-projection spill trees."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.batches import Batches, append_columns, run_bounds
from lectern.llm.documents import rank_to_id, build_key_columns
from lectern.llm.links import node_aggregates, compute_verified_links, with_clusters
from lectern.llm.spill_trees import ForestConfig, plan_forest
from lectern.llm.tiles import assign_tiles
from lectern.plans.lineage import scratch_tables

SAMPLE_SIZE = 500

_BLOCK_VECTORS = 1024
_ROUTING_BATCH_SIZE = 2048


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    leaf_size: int = 512,
    spill: float = 0.08,
    seed: int = 0,
    block_vectors: int = _BLOCK_VECTORS,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if their ``embedding`` vectors share a leaf in any tree and their
    double-precision cosine similarity is at least ``threshold``. The forest is sized to find a
    pair at the threshold with probability ``recall``, and closer pairs with higher probability.
    Every vector is indexed; a sample of ``SAMPLE_SIZE`` is used only to choose the tree depth.
    ``n_links`` counts the other directly linked rows. ``component_id`` is the lowest id in the
    row's connected component, and a row is kept if it has that id.

    Vectors that are null, empty, all zero or contain null or non-finite values are never linked,
    nor are pairs with different dimensions. Identical vectors are compared once and linked to each
    other, even if they share an id. Null ids sort last. Other columns are dropped. Leaves with
    more than ``block_vectors`` vectors, as dense clusters produce, are compared in tiles.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 <= spill < 1):
        raise ValueError("threshold, recall and spill must lie between 0 and 1.")
    vec_id = F.col("vec_id")
    vector = F.col("embedding")
    hashes = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    digest = F.when(_is_finite_nonzero(vector), hashes).alias("digest")
    rows = vectors.select(*build_key_columns(vec_id, vector), vec_id, vector, digest)
    valid_rows = rows.filter(F.col("digest").isNotNull())
    with scratch_tables(vectors.sparkSession) as store:
        nodes = store(
            valid_rows.groupBy("digest").agg(
                *node_aggregates(), F.first(vector).alias("embedding")
            )
        )
        cosines = _sample_cosines(nodes)
        forest = plan_forest(
            nodes.count(), cosines, threshold, recall, leaf_size, spill, seed
        )
        node_vectors = nodes.drop("digest")
        schema = node_vectors.withColumn(
            "buckets", F.lit(None).cast("array<long>")
        ).schema
        routed = store(
            node_vectors.mapInArrow(partial(_route_to_leaves, forest=forest), schema)
        )
        members = routed.withColumn("bucket", F.explode("buckets"))
        tiles = assign_tiles(members, F.col("node"), F.lit(1 / block_vectors))
        links = compute_verified_links(
            tiles, partial(_meets_cosine_threshold, threshold=threshold)
        )
        clustered = with_clusters(rows.drop("embedding"), nodes, links)
    component_id = rank_to_id(F.col("head.rank"))
    is_representative = vec_id.eqNullSafe(component_id).alias("kept")
    return clustered.select(
        vec_id, "n_links", component_id.alias("component_id"), is_representative
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares stay in range."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norms = [np.einsum("ij,ij->i", matrix, matrix) for matrix in (left, right)]
    return left @ right.T / np.sqrt(np.outer(*squared_norms))


def _rebatch_by_dimension(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield small batches in which all vectors have the same dimension."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in dimensions.unique():
            group = batch.filter(pc.equal(dimensions, dimension))
            for start in range(0, len(group), _ROUTING_BATCH_SIZE):
                yield group.slice(start, _ROUTING_BATCH_SIZE)


def _sample_cosines(nodes: DataFrame) -> np.ndarray:
    """Return pairwise cosine similarities for a pseudo-random sample chosen by lowest digest."""
    sample = nodes.sort("digest").limit(SAMPLE_SIZE).select("embedding").toArrow()
    cosines = [np.zeros(0)]
    for batch in _rebatch_by_dimension(sample.combine_chunks().to_batches()):
        matrix = _to_scaled_matrix(batch["embedding"])
        cosines.append(
            _cosine_similarities(matrix, matrix)[np.triu_indices(len(matrix), 1)]
        )
    return np.concatenate(cosines)


def _route_to_leaves(batches: Batches, forest: ForestConfig) -> Batches:
    for batch in _rebatch_by_dimension(batches):
        matrix = _to_scaled_matrix(batch["embedding"])
        row_indices, leaves = forest.leaves(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        )
        yield append_columns(
            batch, buckets=pa.ListArray.from_arrays(run_bounds(row_indices), leaves)
        )


def _meets_cosine_threshold(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    matrix = _to_scaled_matrix(tile["embedding"])
    return _cosine_similarities(matrix[left], matrix[right]) >= threshold
