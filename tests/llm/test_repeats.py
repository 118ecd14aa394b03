"""Test suffix-array deduplication against a brute-force substring search."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.llm.interval_tree import find_maximal_repeats
from lectern.llm.jobs import suffix_array_dedup
from lectern.llm.repeats import remove_repeats, find_repeat_groups
from lectern.plans.settings import settings as spark_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    distinct_in_corpus_order,
    random_text,
)
from tests.support import (
    NO_COALESCING,
    assert_rows_equal,
    read_table_rows,
    collect_tuples,
)


def reference_remove_repeats(ordered_rows, length):
    """Return the size in bytes, removed spans and remaining bytes of each document."""
    seen, results = set(), {}
    for doc_id, text in ordered_rows:
        data = (text or "").encode()
        keep_mask = bytearray([1] * len(data))
        for start in range(len(data) - length + 1):
            if (substring := data[start : start + length]) in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(substring)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\0+", keep_mask)
        ]
        results[doc_id, text] = (len(data), spans, bytes(compress(data, keep_mask)))
    return results


def maximal_repeats(texts, min_length):
    """Map each maximal repeat to its occurrences, treating text boundaries as unique sentinels."""
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((text_index, start))
    return {
        repeat: positions
        for repeat, positions in occurrences.items()
        if len({texts[n][start - 1 : start] or n for n, start in positions}) > 1
        and len({texts[n][start + len(repeat) :][:1] or n for n, start in positions})
        > 1
    }


def generate_overlapping_texts(seed, count, max_fragments):
    """Generate texts from substrings of one short source, so that repeats overlap and nest."""
    rng = random.Random(seed)
    source = "".join(rng.choices("abé", k=150))
    fragments = [source[start : start + rng.randint(1, 40)] for start in range(150)]
    return [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, max_fragments))))
        for n in range(count)
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=12).map(str.encode), max_size=4), st.integers(1, 4)
)
def test_interval_tree_finds_maximal_repeats_with_all_occurrences(texts, min_length):
    positions = [
        (n, start) for n, text in enumerate(texts) for start in range(len(text) + 1)
    ]
    suffixes = [texts[n][start:] for n, start in positions]
    reversed_prefixes = [texts[n][:start][::-1] for n, start in positions]
    expected = maximal_repeats(texts, min_length)
    actual = set()
    for left, right, members in find_maximal_repeats(
        suffixes, reversed_prefixes, min_length
    ):
        text_index, start = positions[members[0]]
        actual.add(repeat := texts[text_index][start - left : start + right])
        assert {(positions[m][0], positions[m][1] - left) for m in members} == expected[
            repeat
        ]
    assert actual == expected.keys()


@pytest.mark.parametrize(
    ("length", "max_bucket_bytes"), [(20, 1 << 20), (11, 200), (3, 1 << 20)]
)
def test_removes_overlapping_repeats_regardless_of_bucket_size(
    spark, length, max_bucket_bytes
):
    rows = generate_overlapping_texts(length, 150, 12)
    expected = reference_remove_repeats(rows, length)
    actual = remove_repeats(create_documents_df(spark, rows), length, max_bucket_bytes)
    assert_rows_equal(actual, [(row[0], *expected[row]) for row in rows])


def test_handles_duplicate_documents_shared_passages_runs_and_edge_cases(spark):
    passage = random_text("passage", 60)
    base = random_text("base", 300)
    rows = [
        (n, f"{random_text(n, n)}|{passage}|{random_text(-n, 20)}")
        for n in range(1, 30)
    ]
    rows += [
        (40, base),
        (41, base),
        (42, replace_random_words(base, 1, 5)),
        (43, "z" * 5000),
        (44, "ab" * 50),
    ]
    rows += [
        (50, "<" + base[::-1][:100]),
        (51, base[::-1][:100] + ">"),
        (52, base[::-1][:99]),
    ]
    rows += EDGE_CASE_ROWS
    docs = create_documents_df(spark, rows)
    expected = reference_remove_repeats(distinct_in_corpus_order(docs), 100)
    assert (
        expected[43, "z" * 5000][2] == b"z"
        and expected[51, base[::-1][:100] + ">"][2] == b">"
    )
    assert_rows_equal(remove_repeats(docs), [(row[0], *expected[row]) for row in rows])


def test_text_with_periodic_prefix_keeps_first_period(spark):
    periods = [*"-=é", "ab", *(random_text(n, 9)[: n + 2] for n in range(40))]
    rows = [
        (n, random_text(~n, n % 3) + period * 150 + random_text(n, 5))
        for n, period in enumerate(periods)
    ]
    expected = reference_remove_repeats(rows, 100)
    with spark_settings(spark, NO_COALESCING):
        actual = remove_repeats(create_documents_df(spark, rows))
        assert_rows_equal(actual, [(row[0], *expected[row]) for row in rows])


def test_repeat_groups_match_maximal_repeats(spark):
    rows = [*generate_overlapping_texts(1, 14, 5), (14, "ab" * 20), (15, "ab" * 20)]
    expected = [
        (hashlib.md5(repeat).hexdigest(), len(repeat), *position)
        for repeat, positions in maximal_repeats(
            [text.encode() for _, text in rows], 15
        ).items()
        for position in positions
    ]
    assert_rows_equal(
        find_repeat_groups(
            create_documents_df(spark, [*rows, rows[3], (None, None)]), 15
        ),
        expected,
    )


def test_repeat_groups_in_oversized_bucket_cover_every_repeated_byte(spark):
    passage = random_text("crowd", 8)
    rows = [(n, f"{chr(65 + n)}{passage}{chr(65 + n)}") for n in range(20)]
    actual = collect_tuples(
        find_repeat_groups(create_documents_df(spark, rows), 15, max_bucket_bytes=100)
    )
    covered = {
        (doc_id, start + offset)
        for _, length, doc_id, start in actual
        for offset in range(length)
    }
    assert covered == {
        (n, 1 + offset) for n in range(20) for offset in range(len(passage))
    }


def test_job_matches_reference_on_sample(spark, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (doc_id, _), (size, spans, remaining_bytes) in reference_remove_repeats(
            sorted(read_table_rows(sample, "documents", "doc_id", "text")), 100
        ).items()
    ]
    assert_rows_equal(suffix_array_dedup(spark, sample), expected)
