"""Test that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import islice, product
from string import ascii_lowercase

import pytest

from lectern.measurements.jobs import approx_measurement_quantiles
from lectern.subtitles import sketches
from lectern.subtitles.jobs import approx_course_vocabulary, approx_frequent_words
from lectern.visits.jobs import approx_monthly_visitors
from tests.support import create_df, read_table_rows, collect_tuples, tokenize_line


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_frequent_words(actual_df, lines):
    counts = Counter(word for (line,) in lines for word in tokenize_line(line))
    rows = collect_tuples(actual_df)
    total_words = counts.total()
    assert {word for word, n in counts.items() if n * 1000 >= total_words} <= {
        r[0] for r in rows
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total_words
        assert (
            0.0008 * total_words
            <= counts[word]
            <= estimate
            <= counts[word] + 0.0002 * total_words
        )


def test_course_vocabulary(spark, data):
    words_by_course = defaultdict(list, {None: []})
    for course_id, line in read_table_rows(data, "subtitle_lines", "course_id", "line"):
        if course_id is not None:
            words_by_course[course_id] += tokenize_line(line)
            words_by_course[None] += tokenize_line(line)
    rows = collect_tuples(approx_course_vocabulary(spark, data))
    assert len(rows) == len(words_by_course)
    assert {row[0]: row[1:] for row in rows} == {
        course_id: (len(words), approx_count(len(set(words))))
        for course_id, words in words_by_course.items()
    }


def test_frequent_words(spark, data):
    lines = read_table_rows(data, "subtitle_lines", "line")
    assert_frequent_words(approx_frequent_words(spark, data), lines)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    rare_words = map("".join, product(ascii_lowercase, repeat=5))
    lines = [
        (
            " ".join(
                ["borderline", "usual" if n % 5 else "seldom", *islice(rare_words, 998)]
            ),
        )
        for n in range(600)
    ]
    actual_df = sketches.estimate_frequent_words(
        create_df(spark, "line string", lines), share=0.001
    )
    assert_frequent_words(actual_df, lines)


def test_percentiles(spark, data):
    values = sorted(
        v for (v,) in read_table_rows(data, "measurements", "value") if v is not None
    )
    rows = collect_tuples(approx_measurement_quantiles(spark, data))
    n = len(values)
    assert [(pct, count) for pct, _, count in rows] == [
        (p, n) for p in (1, 5, 25, 50, 75, 95, 99)
    ]
    for pct, estimate, _ in rows:
        min_rank = max(math.floor((pct / 100 - 0.001) * n), 1)
        max_rank = min(math.ceil((pct / 100 + 0.001) * n + 1), n)
        assert (
            values[min_rank - 1] <= estimate <= values[max_rank - 1]
            if n
            else estimate is None
        )


def test_monthly_visitors(spark, data):
    users_by_month = defaultdict(list)
    for user_id, visits, counted_at in read_table_rows(
        data, "site_visits", "user_id", "visits", "counted_at"
    ):
        if None not in (user_id, visits, counted_at) and visits > 0:
            users_by_month[counted_at.date().replace(day=1)].append(user_id)
    expected, cumulative_users = [], set()
    for month, users in sorted(users_by_month.items()):
        cumulative_users |= set(users)
        expected.append(
            (
                month,
                len(users),
                approx_count(len(set(users))),
                approx_count(len(cumulative_users)),
            )
        )
    assert sorted(collect_tuples(approx_monthly_visitors(spark, data))) == expected
