"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984) with a static model.

A *gram* is a byte and its preceding context, packed into an integer with the most recent byte in
the lowest bits. Each byte is stored as its value plus 1 in nine bits, reserving 0 for positions
before the start of the text.
"""

from typing import NamedTuple

import numpy as np

from lectern.llm.batches import Texts

MAX_ORDER = 6

_SYMBOL_BITS = 9
_ALPHABET_SIZE = 256


class ContextLevel(NamedTuple):
    """One level of a context tree: all contexts of one length and the bytes that follow them."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # Number of distinct bytes that follow each context, which is also its escape count.
    kinds: np.ndarray
    # Total count of those same bytes in the next lower-order context.
    excluded: np.ndarray


def byte_grams(texts: Texts, order: int) -> np.ndarray:
    """Return each byte's gram with ``order`` bytes of context, never crossing text boundaries."""
    symbols = texts.data.astype(np.int64) + 1
    grams = symbols.copy()
    for lag in range(1, order + 1):
        grams[lag:] |= symbols[:-lag] << (_SYMBOL_BITS * lag)
    for offset in range(order):
        positions = texts.bounds[:-1] + offset
        grams[positions[positions < texts.bounds[1:]]] &= _mask(offset)
    return grams


def build_context_tree(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build context tree levels 0 to ``order`` from the counts of the highest-order grams."""
    levels: list[ContextLevel] = []
    for depth in range(order + 1):
        level_grams, gram_indices = np.unique(grams & _mask(depth), return_inverse=True)
        level_counts = np.bincount(gram_indices, counts)
        contexts, context_indices, escape_counts = np.unique(
            level_grams >> _SYMBOL_BITS, return_inverse=True, return_counts=True
        )
        lower_order_counts = np.zeros(len(level_grams))
        if levels:
            lower_order_counts = levels[-1].counts[
                np.searchsorted(levels[-1].grams, level_grams & _mask(depth - 1))
            ]
        totals = np.bincount(context_indices, level_counts)
        excluded_counts = np.bincount(context_indices, lower_order_counts)
        levels.append(
            ContextLevel(
                level_grams,
                level_counts,
                contexts,
                totals,
                escape_counts,
                excluded_counts,
            )
        )
    return levels


def code_lengths(tree: list[ContextLevel], grams: np.ndarray) -> np.ndarray:
    """Return the exact code length, in bits, of the last byte of each gram under the model.

    Coding starts in the longest known context and escapes to shorter ones until one has seen the
    byte. Escape probabilities use method C (Moffat, 1990), and bytes that a longer context would
    have coded are excluded from shorter ones. Below order 0, the distribution is uniform.
    """
    probabilities = np.ones(len(grams))
    uncoded = np.ones(len(grams), bool)
    excluded_counts = np.zeros(len(grams))
    num_excluded_symbols = np.zeros(len(grams))
    for depth, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(uncoded)
        context_indices, context_found = _search_sorted(
            level.contexts, (grams[rows] & _mask(depth)) >> _SYMBOL_BITS
        )
        rows = rows[context_found]
        context_indices = context_indices[context_found]
        gram_indices, gram_found = _search_sorted(
            level.grams, grams[rows] & _mask(depth)
        )
        escape_counts = level.kinds[context_indices]
        weights = np.where(gram_found, level.counts[gram_indices], escape_counts)
        probabilities[rows] *= weights / (
            level.totals[context_indices] - excluded_counts[rows] + escape_counts
        )
        excluded_counts[rows], num_excluded_symbols[rows], uncoded[rows] = (
            level.excluded[context_indices],
            escape_counts,
            ~gram_found,
        )
    probabilities[uncoded] /= _ALPHABET_SIZE - num_excluded_symbols[uncoded]
    return -np.log2(probabilities)


def _mask(depth: int) -> int:
    return (1 << (_SYMBOL_BITS * (depth + 1))) - 1


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
