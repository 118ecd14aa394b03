"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.llm import lines, simhash
from lectern.llm.edit_distance import edit_distance, is_within_edit_distance
from lectern.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    distinct_in_corpus_order,
    find_connected_components,
    random_text,
)
from tests.support import assert_rows_equal


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def normalised(line):
    return " ".join(
        re.findall(r"[a-z0\x80-\U0010ffff]+", re.sub("[1-9]", "0", line.lower()))
    )


def fingerprints(texts, blocks):
    words = Words.of(pa.array(texts))
    return simhash.compute_fingerprints(words, words.texts.owners(words.starts), blocks)


def are_candidates(left, right):
    within_hamming_limit = (
        np.bitwise_count(left ^ right).sum(axis=-1) <= 4 * left.shape[-1]
    )
    return within_hamming_limit & ((left == right).sum(axis=-1) >= 2)


def reference_duplicate_lines(ordered_rows):
    """Return each document's duplicate line numbers, excluding the first line of each cluster."""
    lines_by_doc = {
        row: list(map(normalised, (row[1] or "").split("\n"))) for row in ordered_rows
    }
    texts = sorted(
        {line for doc_lines in lines_by_doc.values() for line in doc_lines} - {""}
    )
    hashes = fingerprints(texts, 12)
    links = [
        (a, b)
        for a, b in np.argwhere(np.triu(are_candidates(hashes[:, None], hashes), 1))
        if 5 * edit_distance(texts[a], texts[b]) <= max(len(texts[a]), len(texts[b]))
    ]
    cluster_by_line = dict(zip(texts, find_connected_components(len(texts), links)))
    seen = set()
    removed = {row: [] for row in ordered_rows}
    for row in ordered_rows:
        for line_no, line in enumerate(lines_by_doc[row]):
            if line and cluster_by_line[line] in seen:
                removed[row].append(line_no)
            seen.add(cluster_by_line.get(line))
    return removed


PIECES = st.lists(
    st.sampled_from(["a", "é", "ab", "the same long piece"]), max_size=8
).map("".join)
WORDS = st.sampled_from(random_text("few words", 12).split())


@settings(deadline=None)
@given(PIECES, PIECES)
def test_edit_distance_matches_reference(left, right):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)


def test_simhash_bits_are_majority_votes_weighted_by_word_length():
    line = f"apart {random_text(1, 700)} {'w' * 40} twice twice apart"
    vocabulary = sorted(set(line.split()))
    signs = (
        2
        * np.unpackbits(fingerprints(vocabulary, 5).view(np.uint8), axis=1).astype(int)
        - 1
    )
    words = line.split()
    weights = np.zeros_like(signs)
    for bit in range(signs.shape[1]):
        included_words = {
            word for n, word in enumerate(words) if 2 * n // len(words) != bit // 32
        }
        weights[:, bit] = [
            min(len(word), 15) * (word in included_words) for word in vocabulary
        ]
    votes = (weights * signs).sum(axis=0)
    actual = fingerprints(["before", line, "after it"], 5)[1]
    assert np.array_equal(np.unpackbits(actual.view(np.uint8)), votes > 0)


@settings(deadline=None)
@given(
    st.lists(WORDS, min_size=6, max_size=40), st.integers(0), WORDS, st.integers(4, 64)
)
def test_lines_differing_by_one_word_share_at_least_two_blocks(
    words, pos, replacement, blocks
):
    edited_words = [
        replacement if n == pos % len(words) else word for n, word in enumerate(words)
    ]
    left, right = fingerprints([" ".join(words), " ".join(edited_words)], blocks)
    assert len(left) == blocks and (left == right).sum() >= 2


def test_texts_without_words_have_no_fingerprints():
    assert fingerprints(["", "?!"], 12).shape == (0, 12)


@pytest.mark.parametrize(
    ("words", "recall"), [(6, 0.95), (10, 0.99), (20, 0.999), (150, 0.999)]
)
def test_candidate_recall_for_single_word_substitutions(words, recall):
    originals = [random_text(n, words) for n in range(600)]
    original_hashes = fingerprints(originals, 12)
    edited_hashes = fingerprints(
        [replace_random_words(line, n) for n, line in enumerate(originals)], 12
    )
    assert are_candidates(original_hashes, edited_hashes).mean() > recall
    assert not are_candidates(original_hashes[1:], edited_hashes[:-1]).any()


def test_every_bucket_level_yields_each_similar_pair_once():
    hashes = fingerprints(
        [replace_random_words(random_text(n % 4, 20), n) for n in range(40)], 12
    )
    similar_pairs = np.argwhere(np.triu(are_candidates(hashes[:, None], hashes), 1))
    expected = sorted(sorted(hashes[pair].tolist()) for pair in similar_pairs)
    buckets = np.zeros(len(hashes), np.int64)
    for level in range(simhash.MAX_LEVELS):
        hashes, buckets = map(
            np.concatenate, zip(*simhash.split_buckets(hashes, buckets, level))
        )
        actual = np.hstack(list(simhash.find_similar_pairs(hashes, buckets, buckets))).T
        assert (
            len(actual) > 30
            and sorted(sorted(hashes[p].tolist()) for p in actual) == expected
        )


def test_candidate_mask_keeps_oversized_groups_and_all_matching_lines():
    texts = [replace_random_words(random_text(n % 4, 20), n) for n in range(40)] + [
        random_text(~n, 20) for n in range(9)
    ]
    hashes = np.vstack(
        [fingerprints(texts, 12), *[fingerprints(["a crowd"], 12)] * 100_000]
    )
    buckets = np.zeros(len(hashes), np.int64)
    unskewed = slice(len(texts))
    exact_pairs = np.hstack(
        list(
            simhash.find_similar_pairs(
                hashes[unskewed], buckets[unskewed], buckets[unskewed]
            )
        )
    )
    mask = simhash.get_candidate_mask(hashes, buckets, buckets, crowd=100)
    assert np.array_equal(np.flatnonzero(mask[unskewed]), np.unique(exact_pairs))
    assert mask[len(texts) :].all()


@pytest.mark.parametrize("crowded", [False, True])
def test_keeps_one_line_per_connected_component(spark, monkeypatch, crowded):
    footer = random_text("footer", 50)
    edit_chain = [random_text("drift", 60)]
    for step in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], step))
    rows = [
        (n, f"{random_text(n, 9)}\n\n{replace_random_words(footer, n)}\nPage {n + 10}.")
        for n in range(60)
    ]
    rows += [(100, "\n".join(edit_chain)), (101, " ".join(reversed(footer.split())))]
    rows += [
        (102, "Hello, World\r\n---\r\nHELLO world!\r\n---"),
        (103, "\nhello world"),
        *EDGE_CASE_ROWS,
    ]
    docs = create_documents_df(spark, rows)
    removed_by_doc = reference_duplicate_lines(distinct_in_corpus_order(docs))
    assert [removed_by_doc[row] for row in rows[:60]] == [[]] + [[2, 3]] * 59
    assert [len(removed_by_doc[row]) for row in rows[60:64]] == [30, 0, 1, 1]

    def build_expected_row(doc_id, text):
        removed = removed_by_doc[doc_id, text]
        doc_lines = text.split("\n") if text else []
        deduplicated_text = text and "\n".join(
            line for line_no, line in enumerate(doc_lines) if line_no not in removed
        )
        return doc_id, len(doc_lines), removed, deduplicated_text

    if crowded:
        monkeypatch.setattr(lines, "_TILE_LINES", 8)
    duplicates_df = lines.find_duplicate_lines(docs, tile_prints=1 if crowded else 1000)
    expected = [build_expected_row(*row) for row in rows]
    assert_rows_equal(lines.summarise_line_removals(docs, duplicates_df), expected)
    deduplicated_df = lines.drop_lines(docs, duplicates_df)
    assert deduplicated_df.columns == docs.columns
    expected_docs = [
        (doc_id, text)
        for doc_id, _, removed, text in expected
        if not removed or text.strip()
    ]
    assert (
        103 not in dict(expected_docs)
        and {9001, 9002, 9003} <= dict(expected_docs).keys()
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected_docs)


@pytest.mark.parametrize(("tile_lines", "percent"), [(2048, 80), (16, 70)])
def test_short_and_unspaced_line_clusters_match_pairwise_edit_distance(
    spark, monkeypatch, tile_lines, percent
):
    # The lines and their typos are synthetic test data.
    rng = random.Random(3)
    originals = [normalised(random_text(n, 1 + n % 5)) for n in range(40)]
    originals += [
        "".join(map(chr, rng.sample(range(0x4E00, 0x5000), n))) for n in (5, 20, 300)
    ]
    texts = [
        *originals,
        "one two three four five",
        "one two three four fi ve",
        "a" * 20,
        "a" * 25,
    ]
    for line in originals * 3:
        for _ in range(rng.randint(1, 1 + len(line) // 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", "x", "é"])
                + line[pos + rng.randint(0, 1) :]
            )
        texts.append(normalised(line))
    texts = list(filter(None, texts))
    links = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(texts), 2)
        if 100 * edit_distance(left, right)
        <= (100 - percent) * max(len(left), len(right))
    ]
    roots = find_connected_components(len(texts), links)
    expected = [
        (line_no, root) for line_no, root in enumerate(roots) if line_no != root
    ]
    monkeypatch.setattr(lines, "_TILE_LINES", tile_lines)
    actual = lines.find_duplicate_lines(
        create_documents_df(spark, [(1, "\n".join(texts))]), percent / 100
    )
    assert len(expected) > 60
    assert_rows_equal(actual.select("line_no", "kept_line_no"), expected)
