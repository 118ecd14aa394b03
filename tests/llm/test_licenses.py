"""Test patience alignment against a reference LCS, and license scanning on embedded notices."""

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.llm.alignment import patience_alignment
from lectern.llm.jobs import license_scan
from lectern.llm.license_notices import STANDARD_NOTICES
from lectern.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import assert_rows_equal, read_table_rows, collect_tuples


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 15), unique=True), st.lists(st.integers(0, 15), unique=True)
)
def test_alignment_of_unique_words_matches_lcs_length(text, template):
    assert len(patience_alignment(text, template)) == lcs_length(text, template)


@settings(deadline=None)
@given(st.text("abcd", max_size=25), st.text("abcd", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(patience_alignment(text, text)) == len(text)


def test_alignment_anchors_on_unique_words_before_filling_gaps():
    assert patience_alignment("aaaX", "Xaaa") == [(3, 0)]
    assert patience_alignment("aXbaYa", "aXaYca") == [
        (0, 0),
        (1, 1),
        (3, 2),
        (4, 3),
        (5, 5),
    ]


def test_distinguishes_each_standard_notice_from_similar_licenses(spark):
    notices = [
        (name, text) for name, texts in STANDARD_NOTICES.items() for text in texts
    ]
    rows = [
        (
            n,
            f"The {random_text(n, 50)} of the\n{text.upper()}.\nThe license {random_text(~n, 9)}",
        )
        for n, (_, text) in enumerate(notices)
    ]
    expected = [(n, name, 1.0, 1) for n, (name, _) in enumerate(notices)]
    expected += [(doc_id, None, 0.0, 0) for doc_id, _ in EDGE_CASE_ROWS]
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, rows + EDGE_CASE_ROWS)).drop(
            "notices"
        ),
        expected,
    )


def test_detects_edited_repeated_and_trailing_notices_but_not_scattered_words(spark):
    mit_notice = STANDARD_NOTICES["MIT"][-1]
    long_text = random_text(0, 40_000)
    rows = [
        (
            1,
            replace_random_words(mit_notice, 4, changes=3).replace(
                "software", "software, as amended,"
            ),
        ),
        (
            2,
            "İ😀 All rights reserved. All rights reserved. Released under the MIT license",
        ),
        (3, f"{long_text} all rights reserved"),
        (4, f" {random_text(4, 30)} ".join(["all", "rights", "reserved"])),
        (5, " ".join(reversed(mit_notice.split()))),
    ]
    by_id = {
        row[0]: row[1:]
        for row in collect_tuples(scan_licenses(create_documents_df(spark, rows)))
    }
    assert by_id[1][0] == "MIT" and 0.9 < by_id[1][1] < 1
    assert [(notice["start"], notice["end"]) for notice in by_id[2][3]] == [
        (45, 75),
        (3, 22),
        (24, 43),
    ]
    assert by_id[3][3][0]["start"] == len(long_text) + 1
    assert by_id[4] == by_id[5] == (None, 0.0, 0, [])


def test_rejects_altered_conditions_and_distinguishes_gnu_headers(spark):
    mit_notice = STANDARD_NOTICES["MIT"][-1]
    gpl_header = STANDARD_NOTICES["GPL-3.0"][-1]
    # The replacement conditions are synthetic test data.
    altered_notice = (
        mit_notice.partition(", and to permit")[0] + ", but only for teaching."
    )
    texts = [
        mit_notice,
        altered_notice,
        *[gpl_header.replace("GNU", f"GNU {k}") for k in ("Affero", "Lesser")],
    ]
    actual = scan_licenses(create_documents_df(spark, list(enumerate(texts))))
    expected = [
        (0, "MIT", 1.0),
        (1, None, 0.0),
        (2, "AGPL-3.0", 1.0),
        (3, "LGPL-3.0", 1.0),
    ]
    assert_rows_equal(actual.select("doc_id", "license", "coverage"), expected)


def test_job_detects_only_expected_licenses_in_sample(spark, sample):
    markers = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
    }
    markers |= {
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = [
        (
            doc_id,
            next((name for marker, name in markers.items() if marker in text), None),
        )
        for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text")
    ]
    assert_rows_equal(license_scan(spark, sample).select("doc_id", "license"), expected)
