"""SimHash line fingerprints (Charikar, 2002) and block-based near-duplicate search.

A fingerprint is a row of 16-bit blocks. By the pigeonhole principle, two fingerprints with a Hamming
distance below ``blocks - 1`` must match in two whole blocks (Manku, Jain and Das Sarma, 2007).
Many pairs at a greater distance do too.

In a short line, changing one word flips so many bits that two blocks would rarely match by chance.
Each pair of blocks therefore excludes one segment of the line, so lines that differ only in that
segment are guaranteed to match in those blocks.
"""

from collections.abc import Iterator

import numpy as np

from lectern.llm.batches import run_bounds
from lectern.llm.hashing import mix64, random_uint64
from lectern.llm.words import Words

BLOCK_BYTES = 2
# Unrelated lines differ in half their bits. Pairs that differ in over a quarter are not similar.
MAX_BITS_PER_BLOCK = 4
FAN_OUT = 256
MAX_LEVELS = 3
# Excluding a word from a shorter line would make it match too many dissimilar lines.
# Near duplicates of such lines are found at the character level in lectern.llm.short_lines.
MIN_WORDS_FOR_SEGMENTS = 6

_BLOCK_VALUES = 1 << (8 * BLOCK_BYTES)
# A feature is a word hash with its weight in the low bits. A tagged feature appends a segment id.
_FEATURE_BITS = 29
_MAX_WEIGHT = 15
_SEGMENT_BITS = 6
_NO_SEGMENT = (1 << _SEGMENT_BITS) - 1
# This many maximum-weight votes fit in a byte, so one 64-bit addition updates eight bit counters.
_VOTES_PER_BYTE = 17
_BYTE_LSB_MASK = 0x0101010101010101


def compute_fingerprints(words: Words, line_ids: np.ndarray, blocks: int) -> np.ndarray:
    """Return one fingerprint per line, where ``line_ids`` maps each word to its line.

    Each distinct word in a line votes for the bits of its hash, weighted by its length. A word that
    occurs in only one segment does not contribute to the two blocks that exclude that segment.
    """
    word_counts = np.diff(run_bounds(line_ids))
    num_pairs = -(-blocks // 2)
    tagged_features, column_counts = _pack_features(
        *_extract_features(words, word_counts, blocks // 2)
    )
    features = (tagged_features >> _SEGMENT_BITS) & ((1 << _FEATURE_BITS) - 1)
    weights = features.astype(np.uint8) & _MAX_WEIGHT
    segments = tagged_features.astype(np.uint8) & _NO_SEGMENT
    votes = np.empty((4 * num_pairs, column_counts.sum()), np.uint64)
    thresholds = []
    line_offsets = np.cumsum(column_counts) - column_counts
    masked_bits = np.empty_like(features)
    for pair, salt in enumerate(
        np.repeat(random_uint64(num_pairs, seed=4), 2)[:num_pairs]
    ):
        if pair % 2 == 0:
            bits = mix64(features ^ salt)
        pair_weights = weights * (segments != pair)
        thresholds.append(pair_weights.sum(axis=0, dtype=np.uint8))
        pair_weights = pair_weights.astype(np.uint64)
        for row in votes[4 * pair : 4 * pair + 4]:
            np.einsum(
                "ij,ij->j",
                np.bitwise_and(bits, _BYTE_LSB_MASK, out=masked_bits),
                pair_weights,
                out=row,
            )
            bits >>= 1
    counter_dtype = np.min_scalar_type(_MAX_WEIGHT * word_counts.max(initial=0))
    votes = np.ascontiguousarray(votes.T).view(np.uint8).astype(counter_dtype)
    totals = np.add.reduceat(votes.view(np.uint64), line_offsets).view(counter_dtype)
    thresholds = (
        np.add.reduceat(np.column_stack(thresholds), line_offsets, dtype=counter_dtype)
        // 2
    )
    majority = totals.reshape(-1, num_pairs, 32) > thresholds[:, :, None]
    return np.packbits(majority).view(np.uint16).reshape(-1, 2 * num_pairs)[:, :blocks]


def _extract_features(
    words: Words, word_counts: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's deduplicated features and the feature count per line.

    Lines with enough words are split into ``num_segments`` segments. A feature that occurs in
    exactly one segment is tagged with that segment, and any other with ``_NO_SEGMENT``.
    """
    line_prefixes = np.arange(len(word_counts) + 1, dtype=np.uint64) << (
        _FEATURE_BITS + _SEGMENT_BITS
    )
    is_segmented = (word_counts >= MIN_WORDS_FOR_SEGMENTS) & (num_segments > 1)
    segments = np.where(
        is_segmented[:, None], np.arange(num_segments, dtype=np.uint64), _NO_SEGMENT
    )
    segment_offsets = -(
        -word_counts[:, None] * np.arange(num_segments + 1) // num_segments
    )
    features = (words.hashes >> (64 - _FEATURE_BITS)) & ~np.uint64(_MAX_WEIGHT)
    features |= np.minimum(words.lengths, _MAX_WEIGHT).view(np.uint64)
    features <<= _SEGMENT_BITS
    features |= np.repeat(
        line_prefixes[:-1, None] | segments, np.diff(segment_offsets).ravel()
    )
    features.sort()
    changed_bits = features[1:] ^ features[:-1]
    is_new = np.ones(len(features), bool)
    is_new[1:] = changed_bits > _NO_SEGMENT
    duplicates = np.flatnonzero(~is_new) - 1
    features = features[is_new]
    features[
        (duplicates - np.arange(len(duplicates)))[changed_bits[duplicates] > 0]
    ] |= _NO_SEGMENT
    return features, np.diff(np.searchsorted(features, line_prefixes))


def _pack_features(
    features: np.ndarray, feature_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features in zero-padded columns of fixed height, and the column count per line.

    Summing the rows of this matrix is much faster than summing many short runs individually.
    """
    column_counts = -(-feature_counts // _VOTES_PER_BYTE)
    run_lengths = np.column_stack(
        [feature_counts, column_counts * _VOTES_PER_BYTE - feature_counts]
    ).ravel()
    padded = np.zeros(run_lengths.sum(), np.uint64)
    padded[np.repeat(np.tile([True, False], len(feature_counts)), run_lengths)] = (
        features
    )
    return np.ascontiguousarray(padded.reshape(-1, _VOTES_PER_BYTE).T), column_counts


def split_buckets(
    fingerprints: np.ndarray, buckets: np.ndarray, level: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split buckets without losing any pair, yielding fingerprints and their new bucket ids.

    Level 0 splits on the low byte of each block that could be a pair's first matching block, and
    level 1 on that block's high byte. Level 2 splits on the low byte of each possible second block.
    A bucket id encodes the bytes used so far, the second block (0 while unset) and the first block.
    """
    blocks = fingerprints.shape[1]
    prefixes = buckets // blocks**2
    first_blocks = buckets % blocks
    for block, values in enumerate(fingerprints.T):
        high = values // FAN_OUT
        low = values & (FAN_OUT - 1)
        if level == 0:
            mask = np.full(len(fingerprints), block < blocks - 1)
            split_byte = low
            second = 0
            first = block
        elif level == 1:
            mask = first_blocks == block
            split_byte = high
            second = 0
            first = block
        else:
            mask = first_blocks < block
            split_byte = low
            second = block
            first = first_blocks
        new_buckets = (
            (prefixes * FAN_OUT + split_byte) * blocks + second
        ) * blocks + first
        yield fingerprints.compress(mask, axis=0), new_buckets[mask]


def find_similar_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, groups: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the pairs within a group that match in two blocks and in most bits.

    Each group belongs to one bucket and emits only the pairs whose first matching blocks are those
    encoded in the bucket id. Batch size is bounded by the row count, so memory use is independent
    of the number of pairs.
    """
    for second_block, rows, keys in _group_by_block_pair(fingerprints, buckets, groups):
        yield from _find_similar_pairs_by_key(fingerprints, second_block, rows, keys)


def get_candidate_mask(
    fingerprints: np.ndarray, buckets: np.ndarray, groups: np.ndarray, crowd: int
) -> np.ndarray:
    """Return a mask for a superset of the rows from :func:`find_similar_pairs`, in linear time.

    When more than ``crowd`` rows match in two blocks, all of them are included without comparison.
    """
    is_candidate = np.zeros(len(fingerprints), bool)
    for second_block, rows, keys in _group_by_block_pair(fingerprints, buckets, groups):
        group_sizes = np.diff(run_bounds(keys))
        in_small_group = np.repeat(group_sizes <= crowd, group_sizes)
        is_candidate[rows[~in_small_group]] = True
        for left, right in _find_similar_pairs_by_key(
            fingerprints, second_block, rows[in_small_group], keys[in_small_group]
        ):
            is_candidate[left] = is_candidate[right] = True
    return is_candidate


def _group_by_block_pair(
    fingerprints: np.ndarray, buckets: np.ndarray, groups: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each second block, yield the rows that share a (group, first block, second block) key.

    Rows are sorted by key. Nearly all rows have a unique key and are dropped.
    """
    num_rows, blocks = fingerprints.shape
    second_blocks, first_blocks = np.divmod(
        (buckets % blocks**2).astype(np.int16), blocks
    )
    prefixes = groups * _BLOCK_VALUES + fingerprints[np.arange(num_rows), first_blocks]
    prefixes = np.unique(prefixes, return_inverse=True)[1] * _BLOCK_VALUES
    row_bits = num_rows.bit_length()
    is_second_unset = second_blocks == 0
    indexed_prefixes = prefixes << row_bits | np.arange(num_rows)
    for second_block in range(1, blocks):
        sort_keys = np.left_shift(
            fingerprints[:, second_block], row_bits, dtype=np.int64
        )
        sort_keys |= indexed_prefixes
        sort_keys = sort_keys[
            (second_blocks == second_block)
            | (is_second_unset & (first_blocks < second_block))
        ]
        sort_keys.sort()
        is_duplicate = np.zeros(len(sort_keys) + 1, bool)
        is_duplicate[1:-1] = sort_keys[1:] ^ sort_keys[:-1] < 1 << row_bits
        sort_keys = sort_keys[is_duplicate[1:] | is_duplicate[:-1]]
        yield second_block, sort_keys & ((1 << row_bits) - 1), sort_keys >> row_bits


def _find_similar_pairs_by_key(
    fingerprints: np.ndarray, second_block: int, rows: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    keys = np.append(keys, -1)
    max_distance = MAX_BITS_PER_BLOCK * fingerprints.shape[1]
    starts = np.flatnonzero(keys[:-1] == keys[1:])
    offset = 1
    while len(starts):
        left, right = rows[starts], rows[starts + offset]
        diff_bits = fingerprints.take(left, axis=0) ^ fingerprints.take(right, axis=0)
        is_first_match = (diff_bits[:, :second_block] == 0).sum(axis=1) == 1
        is_similar = np.bitwise_count(diff_bits).sum(axis=1) <= max_distance
        if (mask := is_first_match & is_similar).any():
            yield left[mask], right[mask]
        offset += 1
        starts = starts[keys[starts] == keys[starts + offset]]
