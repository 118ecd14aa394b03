"""Test the MinHash join against a brute-force pairwise comparison of n-gram sets."""

import re
from itertools import combinations

import pyarrow as pa
import pytest

from lectern.llm.jaccard import keep_one_per_cluster, find_near_duplicate_documents
from lectern.llm.jobs import jaccard_join
from lectern.llm.minhash import Banding, band_hashes, hash_ngram_sets, plan_banding
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    distinct_in_corpus_order,
    find_connected_components,
    random_text,
)
from tests.support import assert_rows_equal, read_table_rows


def word_ngrams(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {
        " ".join(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {""}


def reference_duplicate_clusters(ordered_rows):
    """Return (doc_id, class_id, n_links, kept) for each row. Rows must be in corpus order."""
    ngram_sets = [word_ngrams(text) for _, text in ordered_rows]
    links = [
        (a, b)
        for a, b in combinations(range(len(ngram_sets)), 2)
        if (overlap := len(ngram_sets[a] & ngram_sets[b]))
        and 5 * overlap >= 4 * len(ngram_sets[a] | ngram_sets[b])
    ]
    endpoints = [node for link in links for node in link]
    return [
        (
            ordered_rows[n][0],
            ordered_rows[root][0],
            endpoints.count(n),
            ordered_rows[n] == ordered_rows[root],
        )
        for n, root in enumerate(find_connected_components(len(ngram_sets), links))
    ]


def test_plans_most_selective_banding_that_meets_target_recall():
    assert plan_banding(0.8, 0.9999, 192) == Banding(31, 6)
    assert max(Banding(30, 6).recall(0.8), Banding(192 // 7, 7).recall(0.8)) < 0.9999
    with pytest.raises(ValueError, match="at least 6 hashes"):
        plan_banding(0.8, 0.9999, 5)


def test_band_collision_rate_matches_expected_probability():
    texts = [random_text(n, 100).split() for n in range(400)]
    sides = [
        [" ".join(words[window]) for words in texts]
        for window in (slice(90), slice(10, None))
    ]
    left, right = (
        band_hashes(hash_ngram_sets(pa.array(side), 1), Banding(31, 6))
        for side in sides
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.015)


@pytest.mark.parametrize("block_texts", [512, 16])
def test_deduplicates_large_clusters_chains_threshold_ties_and_edge_cases(
    spark, block_texts
):
    base = random_text("crowd", 150)
    chain = random_text("chain", 400).split()
    tie = random_text("tie", 14).split()
    rows = [(n, replace_random_words(base, n // 2, changes=n % 5)) for n in range(120)]
    rows += [(300 - n, " ".join(chain[8 * n : 8 * n + 100])) for n in range(35)]
    rows += [(400, " ".join(tie)), (401, " ".join(tie[:12])), (402, " ".join(tie[3:]))]
    rows += [
        (403, base.upper().replace(" ", ",\n")),
        (404, "Two words"),
        (405, "two words!"),
    ]
    docs = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    ordered_rows = sorted(
        rows + EDGE_CASE_ROWS, key=distinct_in_corpus_order(docs).index
    )
    expected = reference_duplicate_clusters(ordered_rows)
    assert {(401, 400, 1, False), (402, 402, 0, True), (300, 266, 1, False)} <= set(
        expected
    )

    clusters_df = find_near_duplicate_documents(docs, block_texts=block_texts)
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id", "n_links", "kept"), expected
    )
    deduplicated_df = keep_one_per_cluster(docs, clusters_df)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        row for row, (*_, is_kept) in zip(ordered_rows, expected) if is_kept
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), representatives)


def test_job_matches_reference_on_sample(spark, sample):
    rows = sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    assert_rows_equal(jaccard_join(spark, sample), reference_duplicate_clusters(rows))
