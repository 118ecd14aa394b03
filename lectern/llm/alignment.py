"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]
Words = Sequence[Hashable]


def patience_alignment(text: Words, template: Words) -> list[Pair]:
    """Return (text, template) index pairs of matching words, increasing in both indices.

    Words that occur once on each side are candidate anchors, and their longest increasing
    subsequence is kept. Each gap between anchors is then aligned in the same way, with uniqueness
    re-evaluated within the gap. Gaps without unique words fall back to the rarest shared words.
    """
    matches: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        left_anchor, right_anchor = gaps.pop()
        text_positions = _index_word_positions(
            text, left_anchor[0] + 1, right_anchor[0]
        )
        template_positions = _index_word_positions(
            template, left_anchor[1] + 1, right_anchor[1]
        )
        if anchors := longest_increasing_subsequence(
            _rarest_pairs(text_positions, template_positions)
        ):
            matches += anchors
            gaps += pairwise([left_anchor, *anchors, right_anchor])
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest chain of pairs strictly increasing in both indices, using patience sorting."""
    pile_tops: list[Pair] = []
    predecessors: dict[Pair, Pair | None] = {}
    for pair in sorted(pairs, key=lambda pair: (pair[0], -pair[1])):
        pile_index = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile_index - 1] if pile_index else None
        pile_tops[pile_index : pile_index + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and (predecessor := predecessors[subsequence[-1]]):
        subsequence.append(predecessor)
    return subsequence[::-1]


def _index_word_positions(
    words: Words, start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for index in range(start, end):
        positions[words[index]].append(index)
    return positions


def _rarest_pairs(
    text_positions: dict[Hashable, list[int]],
    template_positions: dict[Hashable, list[int]],
) -> list[Pair]:
    shared_words = text_positions.keys() & template_positions.keys()
    pair_counts = {
        word: len(text_positions[word]) * len(template_positions[word])
        for word in shared_words
    }
    min_count = min(pair_counts.values(), default=0)
    rarest_words = [word for word in shared_words if pair_counts[word] == min_count]
    return [
        (i, j)
        for word in rarest_words
        for i in text_positions[word]
        for j in template_positions[word]
    ]
