"""Test PPM code lengths against a reference coder, and language identification on held-out data."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.llm.batches import Texts
from lectern.llm.jobs import language_id
from lectern.llm.languages import (
    fit_languages,
    identify_languages,
    filter_by_language_confidence,
)
from lectern.llm.ppm import byte_grams, code_lengths, build_context_tree
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, random_text
from tests.support import assert_rows_equal, create_df, read_table_rows, collect_tuples

LATIN_TO_GREEK = str.maketrans(
    "abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψωάέ"
)


def iter_byte_contexts(data, order):
    padded = (None,) * order + tuple(data)
    for pos, byte in enumerate(data):
        yield [padded[pos + skip : pos + order] for skip in range(order + 1)], byte


def reference_code_length(training_texts, data, order):
    counts_by_context = defaultdict(Counter)
    for text in training_texts:
        for contexts, byte in iter_byte_contexts(text, order):
            for context in contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_byte_contexts(data, order):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / (total + len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def extract_byte_ngrams(texts, order):
    return byte_grams(Texts.of(pa.array(texts, pa.binary())), order)


def tree_of(training_texts, order):
    return build_context_tree(
        *np.unique(extract_byte_ngrams(training_texts, order), return_counts=True),
        order,
    )


SAMPLES = st.text("ab\0é", min_size=1, max_size=30).map(str.encode)


@settings(deadline=None)
@given(
    st.lists(SAMPLES, min_size=1, max_size=3), SAMPLES | st.binary(), st.integers(0, 6)
)
def test_code_lengths_match_reference(training_texts, data, order):
    actual = code_lengths(
        tree_of(training_texts, order), extract_byte_ngrams([data], order)
    ).sum()
    assert actual == pytest.approx(reference_code_length(training_texts, data, order))


@pytest.mark.parametrize("context", [b"abr", b"xra", b"zzz"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = extract_byte_ngrams([context + bytes([byte]) for byte in range(256)], 3)[
        3::4
    ]
    assert (
        0.5 ** code_lengths(tree_of([b"abracadabra"], 3), ngrams)
    ).sum() == pytest.approx(1)


def test_scores_full_text_and_handles_ties_and_edge_cases(spark):
    latin = random_text(1, 3000)
    greek = random_text(2, 3000).translate(LATIN_TO_GREEK)
    training_rows = [
        ("la", latin),
        ("el", greek),
        ("grc", greek),
        (None, "中文"),
        ("xx", None),
    ]
    model = fit_languages(create_df(spark, "lang string, text string", training_rows))
    assert list(model.trees) == ["el", "grc", "la"]

    mixed_text = random_text(3, 500).translate(LATIN_TO_GREEK) + random_text(4, 5000)
    rows = [
        (1, random_text(5, 20)),
        (2, random_text(6, 20).translate(LATIN_TO_GREEK)),
        (3, mixed_text),
        (4, "中文" * 9),
    ]
    docs = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    predictions = collect_tuples(identify_languages(docs, model))
    by_id = {row[0]: row[1:] for row in predictions}
    bits = reference_code_length([latin.encode()], rows[0][1].encode(), 3)
    assert len(predictions) == len(rows + EDGE_CASE_ROWS)
    assert by_id[1] == ("la", 1.0, pytest.approx(bits / len(rows[0][1])))
    assert by_id[2][:2] == ("el", 0.5) and by_id[3][0] == by_id[2**62][0] == "la"
    assert {by_id[doc_id] for doc_id in range(9001, 9005)} == {("und", 0.0, None)}

    filtered_df = filter_by_language_confidence(docs, model)
    id_counts = Counter(row[0] for row in collect_tuples(filtered_df))
    assert filtered_df.columns == docs.columns and (id_counts[1], id_counts[9005]) == (
        1,
        3,
    )
    assert not id_counts.keys() & {2, 4, 9001, 9002, 9003, 9004}


def test_training_sample_is_bounded_and_keeps_rare_languages(spark):
    training_rows = [("big", random_text(n, 50)) for n in range(400)] + [
        ("rare", "una frase")
    ]
    model = fit_languages(
        create_df(spark, "lang string, text string", training_rows), 2, 20_000
    )
    assert 10_000 <= model.trees["big"][0].totals[0] < 10_400
    assert model.trees["rare"][0].totals[0] == 9


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    model = fit_languages(
        create_df(spark, "lang string, text string", [(None, "words")])
    )
    docs = create_documents_df(spark, [(1, "words"), (2, "123")])
    assert_rows_equal(
        identify_languages(docs, model), [(1, "und", 0.0, None), (2, "und", 0.0, None)]
    )
    assert_rows_equal(
        filter_by_language_confidence(docs, model).select("doc_id"), [(1,)]
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    labels = ["secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "open" for n in range(20)]
    rows = [(n, label * 5, label) for n, label in enumerate(labels)]
    docs = create_df(spark, "doc_id long, text string, lang string", rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = language_id(spark, str(tmp_path)).select("doc_id", "held_out", "lang_pred")
    assert_rows_equal(
        actual, [(n, label == "secret", "open") for n, label in enumerate(labels)]
    )


def test_held_out_accuracy_on_sample(spark, sample):
    true_labels = dict(read_table_rows(sample, "documents", "doc_id", "lang"))
    predictions = collect_tuples(language_id(spark, sample))
    correct = [
        true_labels[doc_id] == language
        for doc_id, held_out, language, *_ in predictions
        if held_out
    ]
    assert len(predictions) == len(true_labels) and sum(correct) / len(correct) > 0.97
    assert all(0 <= row[3] <= 1 for row in predictions)
