"""Test PII sanitisation against reference regexes and hand-computed disclosure scores.

All names, addresses and numbers in this module are synthetic test data.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from lectern.llm import personal_data
from lectern.llm.jobs import personal_data_scan
from lectern.llm.personal_data import find_disclosures, sanitise
from lectern.plans.settings import settings
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, random_text
from tests.support import (
    NO_BROADCASTS,
    assert_rows_equal,
    read_table_rows,
    collect_tuples,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10)) for pos, digit in enumerate(digits)
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        *"..--  @+()_é😀\n",
        "a",
        "Bc",
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "+49 30",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 555-0100",
        "000000000000",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for n in range(1500)
    ]
    rows += [
        (2000, "a@b.c_d@e.f"),
        (2001, "é 10.0.0.1; 12;" * 700),
        (2002, "1 " * 40_000),
    ]
    actual = [
        (
            doc_id,
            [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != "term"],
        )
        for doc_id, _, spans in collect_tuples(
            sanitise(create_documents_df(spark, rows + EDGE_CASE_ROWS))
        )
    ]
    expected = [
        (doc_id, reference_pii_spans(text)) for doc_id, text in rows + EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


CLINIC_ROWS = [
    (1, "Write to Zörblat at ann@example.org in Marktown"),
    (2, "ZÖRBLAT, Marktown: ANN@example.org"),
    (3, "Write to the market at 10.0.0.1 in Quuxville"),
    (4, "Write to the market at 10.0.0.1 in Quuxville"),
    *[
        (n, "Write to the market at noon in March, for example, ann org")
        for n in range(5, 41)
    ],
]


def test_disclosure_is_pmi_normalised_by_entity_information_content(spark):
    actual = find_disclosures(
        create_documents_df(spark, [*CLINIC_ROWS[:-1], (41, "Marktown")]),
        max_disclosure=0.5,
    )
    marktown_score = math.log((2 / 3) / (2 / 40)) / -math.log(2 / 40)
    email_terms = [("zörblat", 1.0), ("zör*", 1.0), ("marktown", marktown_score)]
    ip_disclosures = [
        ("ip:10.0.0.1", term, 1.0) for term in ("quuxville", "quu*", "10", "0", "1")
    ]
    assert_rows_equal(
        actual,
        [("email:ann@example.org", *term) for term in email_terms] + ip_disclosures,
    )


def test_redacts_name_that_cooccurs_with_entity_only_once(spark):
    rows = [
        (41, "Write to Yxwald at bo@example.org"),
        (42, "Write to Vrimm at ann@example.org"),
    ]
    actual = (
        sanitise(create_documents_df(spark, CLINIC_ROWS + rows))
        .filter("doc_id > 40")
        .select("text")
    )
    assert collect_tuples(actual) == [("Write to [TERM] at [EMAIL]",)] * 2


def test_smoothing_shrinks_rare_term_estimate_towards_prior(spark):
    actual = find_disclosures(
        create_documents_df(spark, CLINIC_ROWS), 0.5, smoothing=1
    ).filter("term = 'quuxville'")
    expected_score = math.log((2 + 2 / 40) / 3 / (2 / 40)) / -math.log(2 / 40)
    assert_rows_equal(actual, [("ip:10.0.0.1", "quuxville", expected_score)])


def test_generalises_or_redacts_identifying_terms_and_preserves_clean_texts(spark):
    long_run_rows = [
        (50, "x" * 200_000 + " @"),
        (51, "7" * 200_000),
        (52, "a@b" + ".c" * 50_000),
    ]
    rows = [*CLINIC_ROWS, *EDGE_CASE_ROWS, *long_run_rows, (53, "é +1.2.3.4 555 0100!")]
    redacted_by_id = {
        1: "Write to [TERM] at [EMAIL] in mar*",
        2: "[TERM], mar*: [EMAIL]",
        3: "Write to the market at [IP] in [TERM]",
        4: "Write to the market at [IP] in [TERM]",
        52: "[EMAIL]",
        53: "[TERM] [PHONE]!",
    }
    actual = sanitise(create_documents_df(spark, rows)).select("doc_id", "text")
    assert_rows_equal(
        actual, [(doc_id, redacted_by_id.get(doc_id, text)) for doc_id, text in rows]
    )


def test_masks_every_email_in_long_list(spark):
    separators = [
        f" {'é😀' * (n % 7)}{'.' * 600 * (n % 999 == 0)}\r\n" for n in range(20_000)
    ]
    actual = sanitise(
        create_documents_df(spark, [(1, "ann@example.org".join(separators))])
    )
    assert collect_tuples(actual.select("text")) == [("[EMAIL]".join(separators),)]


@pytest.fixture
def lookups(monkeypatch):
    """Record the input rows, lookup table and join keys of every `lookup_join` call."""
    calls = []
    original_join = personal_data.lookup_join

    def spy_lookup_join(rows, lookup, keys, *args, **kwargs):
        calls.append((rows, lookup, keys))
        return original_join(rows, lookup, keys, *args, **kwargs)

    monkeypatch.setattr(personal_data, "lookup_join", spy_lookup_join)
    return calls


def test_term_lookup_only_includes_texts_that_share_an_entity(spark, lookups):
    rows = [(41, "Write to Yxwald at bo@example.org")] * 2 + [
        (41, "Vrimm at cy@example.org")
    ]
    rows += [
        (None, "Zörblat at ann@example.org, Plugh at di@example.org"),
        (None, None),
        (42, ""),
    ]
    expected = [(41, "Write to [TERM] at [EMAIL]")] * 2 + [(41, "[TERM] at [EMAIL]")]
    expected += [(None, "[TERM] at [EMAIL], [TERM] at [EMAIL]"), (None, None), (42, "")]
    expected += [
        (1, "Write to [TERM] at [EMAIL] in mar*"),
        (2, "[TERM], mar*: [EMAIL]"),
    ]
    with settings(spark, NO_BROADCASTS):
        actual = sanitise(
            create_documents_df(spark, [*CLINIC_ROWS[:2], *CLINIC_ROWS[4:], *rows])
        )
        assert_rows_equal(
            actual.select("doc_id", "text"), [*CLINIC_ROWS[4:], *expected]
        )
    (join_input_df,) = [
        terms for terms, _, keys in lookups if keys == ["group", "term"]
    ]
    assert join_input_df.select("variant", "group").distinct().count() == 3


def test_frequency_join_does_not_shuffle_common_or_singleton_terms(spark, lookups):
    greeting = random_text("greeting", 20)
    filler = random_text("filler", 6000)
    rows = [(n, f"{greeting} name{n}@example.org") for n in range(10)]
    rows += [
        (10, f"{filler} name10@example.org"),
        (11, filler),
        (11, filler),
        (None, None),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        actual = find_disclosures(create_documents_df(spark, rows), -1).filter(
            "term NOT LIKE '%*'"
        )
        word_sets = [set(re.findall(r"\w+", text or "")) for _, text in rows]
        doc_frequencies = Counter(word for words in word_sets for word in words)
        expected = [
            (
                f"email:name{n}@example.org",
                word,
                1 - math.log(doc_frequencies[word], len(rows)),
            )
            for n in range(11)
            for word in word_sets[n]
        ]
        assert_rows_equal(actual, expected)
        term_joins = [
            (pairs, lookup) for pairs, lookup, keys in lookups if keys == ["term"]
        ]
        ((pairs, counts),) = [
            (pairs, lookup) for pairs, lookup in term_joins if not lookup.is_small
        ]
    assert pairs.filter(pairs.term.isin(greeting.split())).isEmpty()
    assert counts.rows.filter("with_term = 1").isEmpty()


def test_job_matches_reference_on_sample(spark, sample):
    by_id = {
        row[0]: row[1:] for row in collect_tuples(personal_data_scan(spark, sample))
    }
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    assert len(by_id) == len(rows)
    for doc_id, text in rows:
        *counts, digest, actual_spans = by_id[doc_id]
        spans = reference_pii_spans(text)
        expected_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert counts == [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert digest == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(span for span in actual_spans.split(",") if span[:4] != "term")
            == expected_spans
        )
        assert bool(actual_spans) == bool(expected_spans)
