"""Test inverted-index decontamination against a brute-force scan of every document."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from lectern.llm import phrase_index
from lectern.llm.decontamination import (
    find_benchmark_matches,
    measure_contamination,
    drop_contaminated,
)
from lectern.llm.jobs import benchmark_decontamination
from lectern.llm.phrase_index import build_index, search_phrases
from lectern.plans.settings import settings
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
)
from tests.support import NO_BROADCASTS, assert_rows_equal, create_df, read_table_rows


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(rows, items):
    """Yield each document's id, word count, matched word count and matching benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(1, len(words) - 9)):
                item_ids_by_ngram[words[start : start + 10]].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def test_detects_and_drops_contaminated_documents_with_edge_cases(spark):
    question = random_text("question", 25)
    question_words = question.split()
    items = [
        (1, question),
        (1, question),
        (10, " ".join(question_words[5:17])),
        (2, "Été À Paris"),
    ]
    items += [
        (3, "ha " * 12),
        (4, None),
        (5, "..."),
        (None, "nameless item"),
        (6, "solo"),
    ]
    items += [
        (7, random_text("repeated row", 40)),
        (8, random_text("no id either", 30)),
        (9, "not there"),
    ]
    rows = [
        (1, f"Before. {question.upper().replace(' ', ', ')}! After"),
        (2, " ".join(question_words[:9])),
    ]
    rows += [
        (3, "\n".join(question_words[15:])),
        (4, "Été À PARIS"),
        (5, "été à paris"),
        (6, "ha " * 3000),
    ]
    rows += [
        (7, "a_nameless-item"),
        (8, "solos solo solo"),
        (9, "ha " * 9),
        *EDGE_CASE_ROWS,
    ]
    docs = create_documents_df(spark, rows)
    expected = list(reference_contamination(rows, items))
    assert [row[2] for row in expected[:9]] == [25, 0, 10, 3, 0, 3000, 2, 2, 0]

    matches = find_benchmark_matches(
        docs, create_df(spark, "item_id long, text string", items)
    )
    assert_rows_equal(measure_contamination(docs, matches), expected)
    extra_values = ("extra",) * len(CONFLICTING_COLUMNS)
    clean_rows = [
        (*row, *extra_values) for row, stats in zip(rows, expected) if not stats[2]
    ]
    assert_rows_equal(drop_contaminated(docs, matches), clean_rows)


def test_stored_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "red fox jumps high",
        "red quick fox jumps so high",
        "red a b c fox jumps high",
    ]
    docs = create_documents_df(
        spark, enumerate([*texts, "high jumps fox red", "x red red fox jumps high"])
    )
    build_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert index.count() == 27

    phrases = create_df(
        spark, "words array<string>", [(texts[0].split(),), ([],), (None,)]
    )
    exact_matches = [(0, [0, 1, 2, 3]), (4, [2, 3, 4, 5])]
    assert_rows_equal(
        search_phrases(index, docs, phrases, probes=1).select("doc_id", "positions"),
        exact_matches,
    )
    proximity_matches = search_phrases(index, docs, phrases, slop=2, probes=4).select(
        "doc_id", "positions"
    )
    assert_rows_equal(
        proximity_matches, [*exact_matches, (1, [0, 2, 3, 5]), (4, [1, 3, 4, 5])]
    )


def test_reordered_words_are_mostly_pruned_before_join(spark, monkeypatch):
    words = random_text("question", 200).split()
    rows = [
        (n, " ".join(random.Random(n).sample(words, len(words)))) for n in range(100)
    ]
    rows += [(100, " ".join(words[50:61]))]
    posting_counts = []
    original_join = phrase_index.lookup_join

    def join_and_count_postings(*args):
        result = original_join(*args)
        if "position" in result.columns:
            posting_counts.append(result.count())
        return result

    monkeypatch.setattr(phrase_index, "lookup_join", join_and_count_postings)
    benchmark = create_df(spark, "item_id long, text string", [(1, " ".join(words))])
    matches = find_benchmark_matches(create_documents_df(spark, rows), benchmark)
    assert_rows_equal(
        matches.selectExpr("doc_id", "positions[0]"), [(100, 0), (100, 1)]
    )
    assert max(posting_counts) < len(rows) * len(words) / 20


@pytest.mark.parametrize("options", [{}, NO_BROADCASTS], ids=["by pairs", "by words"])
def test_short_items_match_at_boundaries_of_edge_case_documents(spark, options):
    items = [
        (1, "fox"),
        (2, "red fox"),
        (2, "red fox"),
        (3, "fox fox"),
        (None, "ab c"),
        (4, None),
    ]
    rows = [
        (1, "fox"),
        (2, "Red fox"),
        (2, "Red fox"),
        (2, "fox red"),
        (None, "fox fox fox"),
    ]
    rows += [
        (3, "a bc"),
        (4, "ab c red"),
        (5, "redfox"),
        (6, ""),
        (7, None),
        (None, None),
    ]
    docs = create_documents_df(spark, rows)
    with settings(spark, options):
        matches = find_benchmark_matches(
            docs, create_df(spark, "item_id long, text string", items)
        )
        assert_rows_equal(
            measure_contamination(docs, matches), reference_contamination(rows, items)
        )


def test_slop_and_stored_indexes_use_unigram_lookups(spark):
    docs = create_documents_df(
        spark, [(1, "red fox jumps"), (2, "red quick fox never jumps")]
    )
    benchmark = create_df(spark, "item_id long, text string", [(1, "red fox jumps")])
    proximity_matches = find_benchmark_matches(docs, benchmark, slop=2)
    assert_rows_equal(
        proximity_matches.select("doc_id", "positions"),
        [(1, [0, 1, 2]), (2, [0, 2, 4])],
    )
    exact_matches = find_benchmark_matches(docs, benchmark, index=build_index(docs))
    assert_rows_equal(exact_matches.select("doc_id", "positions"), [(1, [0, 1, 2])])

    phrases = create_df(spark, "words array<string>", [(["red", "fox"],)])
    with pytest.raises(ValueError, match="slop"):
        search_phrases(
            build_index(docs, paired=True), docs, phrases, slop=1, paired=True
        )


def test_job_matches_reference_on_sample_data(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    expected = []
    for *doc_stats, item_ids in reference_contamination(
        rows, read_table_rows(sample, "benchmark", "item_id", "text")
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((*doc_stats, len(item_ids), digest, bool(item_ids)))
    assert_rows_equal(benchmark_decontamination(spark, sample), expected)
