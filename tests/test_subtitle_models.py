"""Tests for subtitle models, evaluated on held-out lessons and synthetic data with known topics."""

import logging
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from lectern.subtitles import filing, jobs
from tests.support import read_table_rows, collect_tuples, tokenize_line, write_tables

TOPICS = ("cook", "code", "sail")


def synthetic_word(number):
    return "word" + str(number).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.fixture(scope="module")
def themed(tmp_path_factory):
    """Write 60 lessons across 12 courses, each mixing topic-specific and common words."""
    rng = random.Random(5)
    lines = [(99, 1, None, "12")]
    for lesson in range(60):
        topic_words = [TOPICS[lesson % 3] + letter for letter in "abcdefghijklmno"]
        for line_no in range(20):
            words = [
                *rng.sample(topic_words, 3),
                "filler",
                rng.choice(["always", "often"]),
            ]
            lines.append((lesson, line_no, lesson % 12, " ".join(rng.sample(words, 5))))
    data_dir = tmp_path_factory.mktemp("themed")
    return write_tables(data_dir, subtitle_lines=lines, boring_words=[("filler",)])


def test_classifier_is_accurate_on_held_out_lessons(spark, sample, caplog):
    courses = dict(read_table_rows(sample, "subtitle_lines", "file_id", "course_id"))
    held_out = {
        file: course for file, course in courses.items() if not (course and file % 5)
    }
    training_courses = {
        course for file, course in courses.items() if file not in held_out
    }
    with caplog.at_level(logging.INFO, "lectern"):
        rows = collect_tuples(jobs.lesson_course_prediction(spark, sample))
    assert sorted(row[:2] for row in rows) == sorted(held_out.items())
    assert {predicted for _, _, predicted in rows} <= training_courses
    is_correct = [
        actual == predicted
        for _, actual, predicted in rows
        if actual in training_courses
    ]
    assert sum(is_correct) / len(is_correct) > 0.85
    assert f"accuracy={sum(is_correct) / len(is_correct)}" in caplog.text


def test_classifier_excludes_held_out_lessons_from_training(spark, tmp_path):
    lines = [
        (1, 1, 7, "apple"),
        (2, 1, 8, "berry"),
        (3, 1, 8, "berry"),
        (3, 2, 9, "berry"),
    ]
    lines += [(5, 1, 8, "apple secret"), (10, 1, 7, ""), (11, 1, None, "secret apple")]
    result_df = jobs.lesson_course_prediction(
        spark, write_tables(tmp_path, subtitle_lines=lines)
    )
    assert sorted(collect_tuples(result_df)) == [(5, 8, 7), (10, 7, 8), (11, None, 7)]


def test_classifier_predicts_null_without_training_data(spark, tmp_path):
    data = write_tables(tmp_path, subtitle_lines=[(5, 1, 1, "alone")])
    assert collect_tuples(jobs.lesson_course_prediction(spark, data)) == [(5, 1, None)]


def test_classifier_prunes_candidates_when_many_courses_share_vocabulary(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(9)
    vocabulary = [synthetic_word(n) for n in range(500)]
    texts = [" ".join(rng.sample(vocabulary, 10)) for _ in range(2000)]
    lines = [
        (5 * n + offset, 1, n, line)
        for n, line in enumerate(texts)
        for offset in (0, 1)
    ]
    candidates = []
    original_candidate_courses = filing.candidate_courses

    def spy_candidate_courses(lessons, model):
        candidates.append(original_candidate_courses(lessons, model))
        return candidates[0]

    monkeypatch.setattr(filing, "candidate_courses", spy_candidate_courses)
    data = write_tables(tmp_path, subtitle_lines=lines)
    rows = collect_tuples(jobs.lesson_course_prediction(spark, data))
    assert sorted(rows) == [(5 * n, n, n) for n in range(2000)]
    assert candidates[0].count() < 10 * 2000


def test_topics_use_words_with_low_document_frequency(spark, tmp_path):
    texts = [
        " ".join(synthetic_word(100 * course + n) for n in range(100))
        for course in range(500)
    ]
    lines = [(lesson, 1, None, texts[lesson // 4]) for lesson in range(2000)]
    data = write_tables(tmp_path, subtitle_lines=lines, boring_words=[])
    rows = sorted(
        collect_tuples(
            jobs.lesson_topics(spark, data, topic_count=4).drop("topic_words")
        )
    )
    shares = np.array([share for _, _, share in rows]).reshape(500, 4, 4)
    within, between = (
        np.abs(shares - np.roll(shares, 1, axis)).mean() for axis in (1, 0)
    )
    assert shares.sum(axis=2) == pytest.approx(1) and within < between / 3


def test_topic_model_recovers_synthetic_topics(spark, themed):
    distributions = defaultdict(list)
    for lesson, _, share, words in collect_tuples(
        jobs.lesson_topics(spark, themed, topic_count=3)
    ):
        distributions[lesson].append((share, words))
    assert [share for share, _ in distributions.pop(99)] == pytest.approx([1 / 3] * 3)
    assert len(distributions) == 60
    for lesson, distribution in distributions.items():
        share, words = max(distribution)
        assert sum(share for share, _ in distribution) == pytest.approx(1)
        assert share > 0.8 and all(
            word.startswith(TOPICS[lesson % 3]) for word in words
        )


def test_unsupervised_topic_distributions_are_similar_within_a_course(spark, sample):
    courses = dict(read_table_rows(sample, "subtitle_lines", "file_id", "course_id"))
    distributions = defaultdict(list)
    for lesson, _, share, _ in sorted(
        collect_tuples(jobs.lesson_topics(spark, sample))
    ):
        distributions[lesson].append(share)
    assert distributions.keys() == courses.keys()
    overlaps = defaultdict(list)
    for a, b in combinations(
        [lesson for lesson in distributions if courses[lesson]], 2
    ):
        overlaps[courses[a] == courses[b]].append(
            sum(map(min, distributions[a], distributions[b]))
        )
    assert fmean(overlaps[True]) > 3 * fmean(overlaps[False])


def test_models_handle_empty_and_edge_case_subtitles(spark, odd, empty):
    for job in (jobs.lesson_topics, jobs.keyword_neighbours):
        empty_df = job(spark, empty)
        edge_case_df = job(spark, odd)
        assert empty_df.isEmpty() and not edge_case_df.isEmpty()
        assert empty_df.dtypes == edge_case_df.dtypes


def test_neighbours_belong_to_the_same_topic(spark, themed):
    rows = [
        row
        for row in collect_tuples(jobs.keyword_neighbours(spark, themed))
        if row[0][:4] in TOPICS
    ]
    assert set(Counter(word for word, *_ in rows).values()) == {10} and len(rows) == 450
    assert all(
        word[:4] == neighbour[:4] and word != neighbour
        for word, _, neighbour, _ in rows
    )


def test_every_sample_keyword_has_ten_neighbours(spark, sample):
    stop_words = {word for (word,) in read_table_rows(sample, "boring_words", "word")}
    lines = read_table_rows(sample, "subtitle_lines", "line")
    neighbours = defaultdict(set)
    for word, _, neighbour, _ in collect_tuples(jobs.keyword_neighbours(spark, sample)):
        neighbours[word].add(neighbour)
    assert (
        neighbours.keys()
        == {word for (line,) in lines for word in tokenize_line(line)} - stop_words
    )
    assert {len(others - {word}) for word, others in neighbours.items()} == {10}


def test_neighbours_of_isolated_words_use_lesson_cooccurrence(spark, tmp_path):
    lesson_words = [(1, "alpha"), (1, "beta"), (2, "gamma"), (2, "delta")]
    lines = [
        (lesson, line_no, 1, word)
        for line_no, (lesson, word) in enumerate(lesson_words)
    ]
    data = write_tables(tmp_path, subtitle_lines=lines, boring_words=[])
    nearest = {
        row[0]: row[2]
        for row in collect_tuples(jobs.keyword_neighbours(spark, data, limit=1))
    }
    assert nearest == {
        "alpha": "beta",
        "beta": "alpha",
        "gamma": "delta",
        "delta": "gamma",
    }
