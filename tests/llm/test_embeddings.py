"""Test the spill tree forest against a brute-force pairwise comparison."""

import numpy as np
import pytest

from lectern.llm.embeddings import find_near_duplicate_vectors
from lectern.llm.spill_trees import plan_forest
from tests.llm.corpora import find_connected_components
from tests.support import assert_rows_equal, create_df, collect_tuples

SCHEMA = "vec_id long, embedding array<double>, digest string, bucket int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, rows):
    return create_df(spark, SCHEMA, [(*row, "extra", 0) for row in rows]).repartition(3)


@pytest.mark.parametrize("count", [20_000, 3_000_000])
def test_planned_forest_meets_target_recall_at_threshold(count):
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(1000, 32)))
    forest = plan_forest(count, base[1:] @ base[0], 0.9, 0.95, 256, 0.08, seed=0)
    base_leaves, rotated_leaves = (
        set(zip(*forest.leaves(vectors)))
        for vectors in (base, rotate_to_cosine(base, 0.9, rng))
    )
    assert len(base_leaves) > 1.3 * forest.trees * len(base)
    assert (
        0.93 < len({row for row, _ in base_leaves & rotated_leaves}) / len(base) < 0.99
    )


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(900, 48)))
    dense_cluster = rotate_to_cosine(np.repeat(base[:1], 400, axis=0), 0.98, rng)
    near_duplicates = rotate_to_cosine(base[1:101], 0.93, rng)
    groups = [
        base,
        dense_cluster,
        near_duplicates,
        rotate_to_cosine(near_duplicates, 0.93, rng),
        rotate_to_cosine(base[101:201], 0.899, rng),
    ]
    vectors = rng.permutation(np.vstack([*groups, base[:50], 3 * base[:50]]))
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = find_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), component, component == vec_id)
        for vec_id, component in enumerate(components)
    ]
    embeddings = table(spark, enumerate(vectors.tolist()))
    actual = find_near_duplicate_vectors(
        embeddings, recall=0.99999, leaf_size=32, block_vectors=100
    )
    assert_rows_equal(actual, expected)


def test_recall_just_above_threshold_with_default_parameters(spark):
    rng = np.random.default_rng(3)
    base = normalize(rng.normal(size=(3000, 64)))
    vectors = np.vstack([base, rotate_to_cosine(base, 0.9001, rng)]).tolist()
    actual = collect_tuples(
        find_near_duplicate_vectors(table(spark, enumerate(vectors)))
    )
    assert all(
        (degree, component) in ((0, vec_id), (1, vec_id % 3000))
        for vec_id, degree, component, _ in actual
    )
    assert sum(row[1] for row in actual) / len(vectors) > 0.99


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, -float("inf")],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (None, [1e-320, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(23, [0.0, 1.0]), (23, [0.0, 1.0]), (23, [0.0, -1.0]), (None, [-1.0, 0.0])]
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 0, 22, True),
    ]
    expected += [
        (23, 1, 23, True),
        (23, 1, 23, True),
        (23, 0, 23, True),
        (None, 0, None, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert_rows_equal(
        find_near_duplicate_vectors(table(spark, [*enumerate(invalid_vectors), *rows])),
        expected,
    )
