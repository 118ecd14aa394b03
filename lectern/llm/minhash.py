"""MinHash banding (Broder, 1997) and exact Jaccard similarity for sets of word n-grams."""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lectern.llm.batches import slice_by_text_size
from lectern.llm.hashing import mix64, random_uint64, rolling_hashes
from lectern.llm.words import Words

_MAX_CELLS_PER_BATCH = 1 << 22


class Banding(NamedTuple):
    """LSH banding parameters for a signature of ``bands * rows`` MinHash values."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def plan_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding that achieves ``recall`` at ``threshold``.

    The signature uses at most ``max_hashes`` values. More rows per band reduce false positives but
    require more bands to maintain recall.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1.")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    required_hashes = math.ceil(math.log(1 - recall) / math.log(1 - threshold))
    raise ValueError(
        f"This recall at this threshold takes at least {required_hashes} hashes."
    )


def hash_ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams.

    If a text has fewer than ``ngram_size`` words, all of its words are hashed as one n-gram.
    """
    sets = []
    for batch in slice_by_text_size([pa.record_batch({"text": texts})]):
        words = Words.of(batch["text"])
        ngram_hashes = mix64(rolling_hashes(words.hashes, ngram_size))
        for start, end in pairwise(
            np.searchsorted(words.starts, words.texts.bounds).tolist()
        ):
            if end - start < ngram_size:
                sets.append(
                    mix64(rolling_hashes(words.hashes[start:end], max(1, end - start)))
                )
            else:
                ngrams = np.sort(ngram_hashes[start : end - ngram_size + 1])
                sets.append(
                    np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
                )
    return sets


def band_hashes(sets: Sequence[np.ndarray], banding: Banding) -> np.ndarray:
    """Return a non-negative hash for each band of each set's MinHash signature."""
    n_hashes = banding.bands * banding.rows
    sizes = np.array([len(ngrams) for ngrams in sets])
    ngrams = np.concatenate(sets).astype(np.uint32)
    offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = random_uint64(n_hashes, seed=2).astype(np.uint32) | np.uint32(1)
    minhashes = [
        np.minimum.reduceat(ngrams * multiplier, offsets) for multiplier in multipliers
    ]
    signatures = np.zeros((len(sets), n_hashes), np.uint64)
    signatures[sizes > 0] = np.array(minhashes).T
    salted = mix64(signatures ^ random_uint64(n_hashes, seed=3)).reshape(
        len(sets), *banding
    )
    return (salted.sum(axis=2) >> np.uint64(1)).view(np.int64)


def jaccard_matrix(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return exact Jaccard similarities between the sets indexed by ``left`` and ``right``.

    Intersection sizes are computed as products of an incidence matrix. It covers only n-grams that
    occur in more than one set, so entries comparing a set with itself are not meaningful.
    """
    sizes = np.array([len(ngrams) for ngrams in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    adjacent_equal = np.diff(ngrams[order]) == 0
    equals_prev = np.r_[False, adjacent_equal]
    equals_next = np.r_[adjacent_equal, False]
    is_shared = equals_prev | equals_next
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    n_columns = int(columns.max(initial=-1)) + 1
    chunk_size = _MAX_CELLS_PER_BATCH // len(sets)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
