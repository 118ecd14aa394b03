"""Exact Levenshtein distances and distance threshold checks."""

import math
from collections import defaultdict, deque
from itertools import chain

import numpy as np

from lectern.llm.batches import concat_ranges
from lectern.llm.interval_tree import common_prefix

COLUMN_BITS = 64

_SEED_LENGTH = 12


def max_edit_distance(length: int, min_similarity: float) -> int:
    """Return the largest distance that meets ``min_similarity``, given the longer string length."""
    return math.floor(round((1 - min_similarity) * length, 9))


def is_within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``limit``.

    A cheap upper bound accepts near duplicates. The exact distance is computed only as a fallback.
    """
    if abs(len(first) - len(second)) > limit:
        return False
    first, second = _strip_common_affixes(first, second)
    return (
        _is_upper_bound_within_limit(first, second, limit)
        or edit_distance(first, second) <= limit
    )


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance using Myers' bit-parallel algorithm.

    Each column of the distance matrix is encoded as bit vectors: ``vp``/``vn`` and ``hp``/``hn``
    mark positive/negative vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    second, first = sorted((first, second), key=len)
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(first):
        char_masks[char] |= 1 << position
    column_mask = (1 << len(first)) - 1
    vp, vn = column_mask, 0
    for char in second:
        matches = char_masks[char]
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp = ((vn | column_mask ^ (d0 | vp)) << 1) | 1
        hn = (vp & d0) << 1
        vp = (hn | column_mask ^ (d0 | hp)) & column_mask
        vn = hp & d0 & column_mask
    return len(second) + vp.bit_count() - vn.bit_count()


def edit_distances(
    code_points: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute :func:`edit_distance` for a batch of string pairs indexed by ``left`` and ``right``.

    String i is ``code_points[bounds[i]:bounds[i + 1]]``. There should be few distinct ``left``
    strings, and each must have at most ``COLUMN_BITS`` characters.
    """
    distances = bounds[right + 1] - bounds[right]
    one = np.uint64(1)
    order = np.argsort(-distances, kind="stable")
    unique_left, left_inverse = np.unique(left[order], return_inverse=True)
    left_lengths = bounds[unique_left + 1] - bounds[unique_left]
    right_starts = bounds[right[order]]
    offsets = concat_ranges(left_lengths)
    left_chars = code_points[np.repeat(bounds[unique_left], left_lengths) + offsets]
    alphabet, codes = np.unique(left_chars, return_inverse=True)
    char_to_code = np.full(alphabet.max(initial=0) + 2, len(alphabet))
    char_to_code[alphabet] = np.arange(len(alphabet))
    char_masks = np.zeros((len(unique_left), len(alphabet) + 1), np.uint64)
    bits = one << offsets.astype(np.uint64)
    np.bitwise_or.at(
        char_masks, (np.repeat(np.arange(len(unique_left)), left_lengths), codes), bits
    )
    column_masks = np.bitwise_or.reduce(char_masks, axis=1)[left_inverse]
    mask_offsets = left_inverse * char_masks.shape[1]
    all_vp = column_masks.copy()
    all_vn = np.zeros_like(column_masks)
    for position, n_active in enumerate(
        len(order) - np.cumsum(np.bincount(distances))[:-1]
    ):
        vp, vn = all_vp[:n_active], all_vn[:n_active]
        codes = char_to_code.take(
            code_points.take(right_starts[:n_active] + position), mode="clip"
        )
        matches = char_masks.take(mask_offsets[:n_active] + codes)
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp = ((vn | ~(d0 | vp)) << one) | one
        vp[:], vn[:] = (vp & d0) << one | ~(d0 | hp), hp & d0
    distances[order] += np.bitwise_count(all_vp & column_masks)
    distances[order] -= np.bitwise_count(all_vn & column_masks)
    return distances


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Strip the common prefix, then the common suffix. Neither affects the edit distance."""
    for _ in range(2):
        if first[:1] == second[:1]:
            encoded = first.encode()
            # The common byte prefix may end inside a multibyte character; exclude that character.
            prefix_length = len(
                encoded[: common_prefix(encoded, second.encode())].decode(
                    errors="ignore"
                )
            )
            first = first[prefix_length:]
            second = second[prefix_length:]
        first, second = first[::-1], second[::-1]
    return first, second


def _is_upper_bound_within_limit(first: str, second: str, limit: int) -> bool:
    """Return whether aligning on shared substrings and rewriting the gaps fits within ``limit``."""
    cost = max(len(first), len(second))
    gaps = deque([(first, second)])
    while gaps and cost > limit:
        source, target = gaps.popleft()
        starts = range(0, len(source) - _SEED_LENGTH + 1, _SEED_LENGTH // 2)
        for start in chain(starts[len(starts) // 2 :], starts[: len(starts) // 2]):
            before, seed, after = target.partition(source[start : start + _SEED_LENGTH])
            if seed:
                new_gaps = _strip_common_affixes(
                    source[:start], before
                ), _strip_common_affixes(source[start + len(seed) :], after)
                gaps += new_gaps
                cost += sum(max(map(len, gap)) for gap in new_gaps) - max(
                    len(source), len(target)
                )
                break
    return cost <= limit
