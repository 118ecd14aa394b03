"""Exact near-duplicate search for lines that have too few words to fingerprint.

Each short line is compared with every line of a compatible length. One edit changes at most two
character bigrams (Ukkonen, 1992), so filtering on the shared bigram count prunes nearly all
candidates with no false negatives. The cost is proportional to the number of short lines times the
number of lines of similar length.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise, product
from operator import or_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.batches import concat_ranges, run_bounds
from lectern.llm.edit_distance import (
    COLUMN_BITS,
    max_edit_distance,
    edit_distances,
    is_within_edit_distance,
)
from lectern.llm.hashing import mix64
from lectern.llm.tiles import union_find

_BAND_RATIO = 1.25
_CHARACTER_BITS = 21
_SLOTS_PER_BIGRAM = 4
_MAX_SLOTS = 1 << 18
_LINES_PER_BATCH = 256
_CANDIDATES_PER_BATCH = 8192
_SLOTS_PER_BATCH = 1 << 21
_PAIRS_PER_BATCH = 1 << 15


def assign_length_bands(lines_df: DataFrame, min_similarity: float) -> DataFrame:
    """Keep lines whose ``length`` could match a ``short`` line and add their candidate ``bands``.

    A short line belongs to one ``home`` band. It skips lower bands because their lines are
    replicated to its band instead. Lengths are 32-bit, so fewer than 100 bands are collected.
    """
    length = F.col("length")
    home_band = F.when(F.col("short"), F.floor(F.log(_BAND_RATIO, length)))
    band_ranges = (
        lines_df.filter("short")
        .groupBy(home_band)
        .agg(F.min(length), F.max(length))
        .collect()
    )
    band_filters = {
        band: (length >= math.floor(min_similarity * min_len))
        & (min_similarity * length < max_len + 1)
        for band, min_len, max_len in band_ranges
    }
    min_band = F.coalesce("home", F.lit(0))
    candidate_bands = [
        F.when(in_range & (min_band <= band), band)
        for band, in_range in band_filters.items()
    ]
    return (
        lines_df.filter(reduce(or_, band_filters.values(), F.lit(False)))
        .withColumn("home", home_band)
        .withColumn(
            "bands", F.array_compact(F.array(*candidate_bands).cast("array<long>"))
        )
    )


def find_component_roots(
    lines: Sequence[str],
    in_home_band: np.ndarray,
    sides: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Return the lowest row index in each row's connected component.

    Edges are similar pairs across a tile in which at least one line is ``in_home_band``.
    """
    lengths = np.array([len(line) for line in lines])
    unique_lengths, inverse = np.unique(lengths, return_inverse=True)
    max_edits = np.array(
        [
            max_edit_distance(length, min_similarity)
            for length in unique_lengths.tolist()
        ]
    )[inverse]
    code_points = _code_points("".join(lines))
    offsets = np.append(0, np.cumsum(lengths))
    roots = np.arange(len(lines))
    for left, right in _iter_candidate_pairs(
        lines, lengths, max_edits, in_home_band, sides
    ):
        disconnected = roots[left] != roots[right]
        if not disconnected.any():
            continue
        left, right = left[disconnected], right[disconnected]
        limits = np.maximum(max_edits[left], max_edits[right])
        if lengths[left[0]] <= COLUMN_BITS:
            is_similar = edit_distances(code_points, offsets, left, right) <= limits
        else:
            is_similar = [
                is_within_edit_distance(lines[a], lines[b], n)
                for a, b, n in zip(left, right, limits)
            ]
        if np.any(is_similar):
            roots = union_find(roots, left[is_similar], right[is_similar])
    return roots


def _iter_candidate_pairs(
    lines: Sequence[str],
    lengths: np.ndarray,
    max_edits: np.ndarray,
    in_home_band: np.ndarray,
    sides: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for a superset of the similar pairs.

    All left lines in a batch have the same length. When both lines are in their home band, the
    longer one is the query. Memory use is independent of the number of pairs.
    """
    order = np.argsort(lengths, kind="stable")
    min_shared = (lengths + 1 - 2 * max_edits).astype(np.float32)
    num_slots = min(_SLOTS_PER_BIGRAM * int(lengths[in_home_band].max()), _MAX_SLOTS)
    batch_size = min(_SLOTS_PER_BATCH // num_slots, _CANDIDATES_PER_BATCH)
    counts = np.vstack(
        [_bigram_counts(batch, num_slots) for batch in _iter_slices(lines, batch_size)]
    )
    for side, targets_in_home in product(np.unique(sides[in_home_band]), (True, False)):
        queries = order[(in_home_band & (sides == side))[order]]
        targets = order[((in_home_band == targets_in_home) & (sides == -side))[order]]
        target_lengths = lengths[targets]
        min_match_lengths = (lengths - max_edits)[targets]
        for start, end in pairwise(run_bounds(lengths[queries])):
            query = queries[start]
            lower = np.searchsorted(target_lengths, lengths[query] - max_edits[query])
            upper = np.searchsorted(
                target_lengths if targets_in_home else min_match_lengths,
                lengths[query],
                "right",
            )
            if targets_in_home and side < 0:
                upper = np.searchsorted(target_lengths, lengths[query])
            for candidates in _iter_slices(targets[lower:upper], batch_size):
                present = (counts[candidates] > 0).astype(np.float32).T
                thresholds = np.where(
                    lengths[candidates] < lengths[query],
                    min_shared[query],
                    min_shared[candidates],
                )
                # Long lines are expensive to verify; small batches let matches prune pairs sooner.
                pair_batch_size = (
                    _PAIRS_PER_BATCH
                    if lengths[query] <= COLUMN_BITS
                    else _LINES_PER_BATCH
                )
                for rows in _iter_slices(
                    queries[start:end], min(batch_size, _LINES_PER_BATCH)
                ):
                    shared_counts = counts[rows].astype(np.float32) @ present
                    for matches in _iter_slices(
                        np.flatnonzero(shared_counts >= thresholds), pair_batch_size
                    ):
                        yield rows[matches // len(candidates)], candidates[
                            matches % len(candidates)
                        ]


def _iter_slices(values: Sequence, size: int) -> Iterator[Sequence]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _bigram_counts(lines: Sequence[str], num_slots: int) -> np.ndarray:
    """Count each line's bigrams per hash slot, including the bigrams at the line boundaries.

    Repeated bigrams are hashed with their occurrence number. Hash collisions can only overestimate
    similarity.
    """
    code_points = _code_points("\n".join(["", *lines, ""])).astype(np.int64)
    bigram_bits = 2 * _CHARACTER_BITS
    rows = np.repeat(np.arange(len(lines)), [len(line) + 1 for line in lines])
    sorted_bigrams = np.sort(
        rows << bigram_bits | code_points[:-1] << _CHARACTER_BITS | code_points[1:]
    )
    occurrence_keys = concat_ranges(
        np.diff(run_bounds(sorted_bigrams))
    ) << bigram_bits | sorted_bigrams & ((1 << bigram_bits) - 1)
    slots = (mix64(occurrence_keys.astype(np.uint64)) % num_slots).astype(np.int64)
    counts = np.bincount(rows * num_slots + slots, minlength=len(lines) * num_slots)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, num_slots)
