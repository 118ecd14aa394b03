"""Column expressions that detect email addresses, IP addresses, card numbers and phone numbers.

The regexes never backtrack into a run of characters or start in the middle of one. They match the
same text as their naive equivalents, but in linear time and without recursion on very long runs.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_BLOCK_SIZE = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how it is referenced."""
    return F.transform(F.array(value), func)[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as ``start``, ``end`` (code points) and ``value``."""

    def add_offsets(values: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.zip_with(
            values,
            accumulate_array(offset_deltas, operator.add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    matches_and_gaps = F.array(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern)
    )
    return bind_once(matches_and_gaps, lambda pair: add_offsets(pair[0], pair[1]))


def extract_substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Extract the substring for each start and end, in code points; empty if ``end <= start``.

    ``substring`` scans from the start of its input, so each call gets only the blocks it spans.
    """

    def extract_from_blocks(blocks: Column) -> Column:
        def extract_substring(start: Column, end: Column) -> Column:
            offset = start % _BLOCK_SIZE
            length = F.greatest(end - start, F.lit(0))
            first_block = (start / _BLOCK_SIZE).cast("int")
            extra_blocks = ((offset + length) / _BLOCK_SIZE).cast("int")
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, extra_blocks + 1), ""
            )
            return F.substring(block_text, offset + 1, length)

        return F.zip_with(starts, ends, extract_substring)

    return bind_once(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0),
        extract_from_blocks,
    )


def accumulate_array(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the inclusive prefix scan of an integer array using ``combine``, starting from 0.

    Appending copies the array, so results are built in blocks rather than element by element.
    """

    def scan_element(acc: Column, number: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), number))

    def scan_in_blocks(values: Column) -> Column:
        def scan_block(acc: Column, block_start: Column) -> Column:
            block = F.slice(values, block_start + 1, _BLOCK_SIZE)
            carry = F.slice(acc, -1, 1)
            return F.concat(
                acc, F.slice(F.aggregate(block, carry, scan_element), 2, _BLOCK_SIZE)
            )

        block_starts = F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK_SIZE))
        results = F.aggregate(
            block_starts, F.array(F.lit(0)).cast("array<int>"), scan_block
        )
        return F.slice(results, 2, F.size(values))

    return bind_once(numbers, scan_in_blocks)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$")


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), luhn_sum % 10 == 0
    ).otherwise(False)


class _PiiDetector(NamedTuple):
    pattern: str
    # Prefilter: a character class that every match requires and that is much faster to search for.
    sign: str
    is_valid: Callable[[Column], Column]
    # Normalises different formats of the same address or number to one canonical value.
    identity: Callable[[Column], Column]


_PII_DETECTORS = {
    "email": _PiiDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
        F.lower,
    ),
    "ip": _PiiDetector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", _is_ip, F.lower
    ),
    "card": _PiiDetector(r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card, _extract_digits),
    "phone": _PiiDetector(
        r"\+[0-9][ ().0-9-]+[0-9]", "[+]", _is_phone, _extract_digits
    ),
}

PII_KINDS = list(_PII_DETECTORS)


def find_pii_mentions(text: Column) -> Column:
    """Return all valid PII matches as ``start``, ``end``, ``kind`` and ``entity``.

    Detectors run independently, so their matches may overlap. Invalid matches are dropped without
    retrying their substrings. IP octets must be at most 255, cards need 12 to 19 digits that pass
    the Luhn check, and phone numbers need 9 to 15 digits. Null text has no mentions.
    """

    def run_detector(kind: str, detector: _PiiDetector) -> Column:
        def to_mention(match: Column) -> Column:
            entity = F.concat(F.lit(f"{kind}:"), detector.identity(match["value"]))
            mention = match.dropFields("value").withField("kind", F.lit(kind))
            return mention.withField("entity", entity)

        valid_matches = F.filter(
            find_matches(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        return F.when(
            text.rlike(detector.sign), F.transform(valid_matches, to_mention)
        ).otherwise(F.array())

    return F.concat(
        *[run_detector(kind, detector) for kind, detector in _PII_DETECTORS.items()]
    )
