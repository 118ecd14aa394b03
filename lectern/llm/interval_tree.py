"""The LCP interval tree of an enhanced suffix array (Abouelhoda et al., 2004)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class RepeatGroup(NamedTuple):
    """All suffixes that share ``left`` preceding bytes and a prefix of ``right`` bytes."""

    left: int
    right: int
    members: list[int]


def common_prefix(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    size = min(len(first), len(second))
    difference = int.from_bytes(first[:size], "big") ^ int.from_bytes(
        second[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8


def prefix_intervals(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield the internal nodes of the LCP interval tree in post-order, as (depth, start, end).

    ``sorted_strings[start:end]`` is a maximal range whose longest common prefix is exactly
    ``depth`` bytes. Nodes are found in a single scan of the LCP array, using a stack of open
    intervals.
    """
    stack = [(-1, 0)]
    for end, depth in enumerate(
        [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1], 1
    ):
        start = end - 1
        while stack[-1][0] > depth:
            closed_depth, start = stack.pop()
            yield closed_depth, start, end
        if stack[-1][0] < depth:
            stack.append((depth, start))


def find_maximal_repeats(
    suffixes: Sequence[bytes], left_contexts: Sequence[bytes], min_length: int
) -> Iterator[RepeatGroup]:
    """Yield repeats of at least ``min_length`` bytes that cannot be extended in either direction.

    ``left_contexts`` holds the bytes before each suffix in reverse order. Each LCP interval of the
    suffix array is a right-maximal repeat, which is then checked for left diversity. Every subset
    whose left contexts share a prefix and then diverge forms a group, unless its members also
    match further to the right and so belong to a deeper interval.
    """
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    sorted_suffixes = [suffixes[index] for index in suffix_array]
    contexts_by_rank = [left_contexts[index] for index in suffix_array]
    for right, start, end in prefix_intervals(sorted_suffixes):
        ranks_by_context = sorted(range(start, end), key=contexts_by_rank.__getitem__)
        for left, group_start, group_end in prefix_intervals(
            [contexts_by_rank[rank] for rank in ranks_by_context]
        ):
            if left + right >= min_length:
                ranks = ranks_by_context[group_start:group_end]
                if (
                    common_prefix(
                        sorted_suffixes[min(ranks)], sorted_suffixes[max(ranks)]
                    )
                    == right
                ):
                    yield RepeatGroup(
                        left, right, [suffix_array[rank] for rank in ranks]
                    )
