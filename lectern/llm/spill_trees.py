"""Random-projection spill trees (Dasgupta and Sinha, 2013) for cosine similarity search.

Each node splits its vectors on a random hyperplane through the origin and routes those near the
plane to both children. A node's hyperplane and child ids are derived from its id, so the forest is
never stored and any task can route any vector.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from lectern.llm.hashing import mix64, random_uint64

_MAX_DEPTH = 48
_QUANTILE_BITS = 12
# Equally likely values of the standard normal distribution.
_QUANTILES = np.array(NormalDist().quantiles((1 << _QUANTILE_BITS) + 1))


@dataclass(frozen=True)
class ForestConfig:
    """Spill forest parameters. Unit vectors within ``margin`` of a plane go to both children."""

    trees: int
    depth: int
    margin: float
    seed: int

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors to leaves and return aligned row indices and leaf ids, sorted by row."""
        salts = random_uint64(unit_vectors.shape[1], seed=1)
        rows_per_tree, leaves_per_tree = [], []
        for root in mix64(random_uint64(self.trees, self.seed) + np.uint64(len(salts))):
            rows = np.arange(len(unit_vectors))
            nodes = np.full(len(unit_vectors), root)
            for _ in range(self.depth):
                unique_nodes, inverse = np.unique(nodes, return_inverse=True)
                planes = _QUANTILES[
                    mix64(unique_nodes[:, None] ^ salts) >> (64 - _QUANTILE_BITS)
                ]
                projections = np.einsum("ij,ij->i", unit_vectors[rows], planes[inverse])
                below = projections <= self.margin
                above = projections > -self.margin
                rows = np.concatenate([rows[below], rows[above]])
                nodes = mix64(np.concatenate([nodes[below], ~nodes[above]]))
            rows_per_tree.append(rows)
            leaves_per_tree.append(nodes.view(np.int64))
        rows = np.concatenate(rows_per_tree)
        leaves = np.concatenate(leaves_per_tree)
        order = np.argsort(rows, kind="stable")
        return rows[order], leaves[order]


def plan_forest(
    num_vectors: int,
    sample_cosines: np.ndarray,
    threshold: float,
    recall: float,
    leaf_size: int,
    spill_fraction: float,
    seed: int,
) -> ForestConfig:
    """Return the smallest forest that finds a pair at ``threshold`` with probability ``recall``.

    The depth is chosen so that each vector shares its leaves in a tree with about ``leaf_size``
    dissimilar vectors, estimated from the cosines of sampled pairs. Recall does not depend on the
    data. ``spill_fraction`` is the fraction of vectors that a split routes to both children.
    """
    margin = NormalDist().inv_cdf((1 + spill_fraction) / 2)
    dissimilar_cosines = sample_cosines[sample_cosines < threshold]
    cosines, pair_counts = np.unique(dissimilar_cosines.round(2), return_counts=True)
    pair_fractions = pair_counts / max(1, len(sample_cosines))
    collision_probs = np.array(
        [collision_probability(cosine, margin) for cosine in cosines]
    )
    depth = 0
    while (
        depth < _MAX_DEPTH
        and num_vectors * (pair_fractions @ collision_probs**depth) > leaf_size
    ):
        depth += 1
    miss_prob = 1 - collision_probability(threshold, margin) ** depth
    num_trees = (
        math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob > 0 else 1
    )
    return ForestConfig(num_trees, depth, margin, seed)


def collision_probability(cosine: float, margin: float) -> float:
    """Return the probability that two vectors with this cosine share a child of a random split.

    Their projections onto the plane's normal are standard normal with correlation ``cosine``.
    """
    normal = NormalDist()
    upper_tail = _QUANTILES[_QUANTILES > margin]
    conditional_std = math.sqrt(max(1 - cosine**2, 1e-12))
    separation_probs = map(
        normal.cdf, ((-margin - cosine * upper_tail) / conditional_std).tolist()
    )
    return 1 - 2 * sum(separation_probs) / len(_QUANTILES)
