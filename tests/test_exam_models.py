"""Test subject difficulty against a direct solver, and evaluate predictions on the holdout set."""

import logging
import random
import re

import numpy as np
import pytest

from lectern.exams import difficulty, jobs
from tests.odd_tables import EXAM_RESULTS
from tests.support import (
    create_df,
    sample_data_path,
    read_table_rows,
    collect_tuples,
    write_tables,
)

PREDICTIONS = (jobs.exam_score_prediction, jobs.exam_pass_prediction)


def parse_valid_score(score):
    match = re.fullmatch(r" *[+-]?[0-9]{1,9} *", score or "")
    return int(score) if match and 0 <= int(score) <= 100 else None


def assert_difficulty(actual_df, results):
    """Compare against a direct solution of the normal equations over all subjects and students."""
    records = [
        (student_id, subject, parse_valid_score(score))
        for student_id, subject, score in results
    ]
    records = [record for record in records if None not in record]
    coef_index = {
        name: i
        for i, name in enumerate({name for record in records for name in record[:2]})
    }
    matrix = np.diag([float(isinstance(name, int)) for name in coef_index])
    score_sums = np.zeros(len(coef_index))
    for student_id, subject, score in records:
        indices = [coef_index[student_id], coef_index[subject]]
        matrix[np.ix_(indices, indices)] += 1
        score_sums[indices] += score
    solution = np.linalg.solve(matrix, score_sums)
    assert {row[0]: row[1:] for row in collect_tuples(actual_df)} == {
        name: pytest.approx(
            (matrix[i, i], score_sums[i] / matrix[i, i], solution[i]), rel=1e-8
        )
        for name, i in coef_index.items()
        if isinstance(name, str)
    }


def test_subject_difficulty(spark, data):
    results = read_table_rows(data, "exam_results", "student_id", "subject", "score")
    assert_difficulty(jobs.subject_difficulty(spark, data), results)


def test_difficulty_is_independent_of_tile_size(spark):
    rng = random.Random(7)
    student_ids = [*range(30), *[999] * 15]
    results = [
        (rng.choice(student_ids), rng.choice("abc"), str(n % 101)) for n in range(150)
    ]
    results += [(999, "only one student", "12")] * 40
    df = create_df(spark, "student_id long, subject string, score string", results)
    assert_difficulty(difficulty.subject_difficulty(df, tile_subjects=2), results)


def test_difficulty_with_hundreds_of_subjects(spark):
    rng = random.Random(8)
    results = [
        (rng.randrange(500), f"s{n % 300}", str(rng.randrange(101)))
        for n in range(3000)
    ]
    df = create_df(spark, "student_id long, subject string, score string", results)
    assert_difficulty(difficulty.subject_difficulty(df), results)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_score_predictions_outperform_mean_baseline(spark, scale, caplog):
    folder = sample_data_path(scale)
    scores = {
        n: parse_valid_score(s)
        for n, s in read_table_rows(folder, "exam_results", "result_id", "score")
    }
    train_mean = np.mean(
        [score for n, score in scores.items() if n % 5 and score is not None]
    )
    with caplog.at_level(logging.INFO, "lectern"):
        rows = sorted(collect_tuples(jobs.exam_score_prediction(spark, folder)))
    assert [row[:2] for row in rows] == sorted(
        item for item in scores.items() if item[0] % 5 == 0
    )
    assert all(0 <= predicted <= 100 for _, _, predicted in rows)
    actual, predicted = np.array([row[1:] for row in rows if row[1] is not None]).T
    assert np.linalg.norm(predicted - actual) < 0.8 * np.linalg.norm(
        train_mean - actual
    )
    assert "baseline_rmse=" in caplog.text


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_top_grade_probabilities_have_high_auc_and_are_calibrated(spark, scale, caplog):
    folder = sample_data_path(scale)
    grades = read_table_rows(folder, "exam_results", "result_id", "grade")
    with caplog.at_level(logging.INFO, "lectern"):
        rows = sorted(collect_tuples(jobs.exam_pass_prediction(spark, folder)))
    holdout = [
        (n, None if grade is None else grade == "A+")
        for n, grade in grades
        if n % 5 == 0
    ]
    assert [row[:2] for row in rows] == sorted(holdout)
    pos_probs, neg_probs = (
        np.array([p for _, actual, p in rows if actual is label])
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(pos_probs, neg_probs)).mean() + 1) / 2
    assert auc > 0.8
    labeled_probs = np.concatenate([pos_probs, neg_probs])
    assert labeled_probs.mean() == pytest.approx(
        len(pos_probs) / len(labeled_probs), abs=0.03
    )
    logged_auc = re.search(r"area_under_roc=([\d.]+)", caplog.text)[1]
    assert float(logged_auc) == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize("job", PREDICTIONS, ids=lambda job: job.__name__)
def test_holdout_labels_do_not_leak_into_predictions(spark, odd, tmp_path, job):
    relabeled = [row if row[0] % 5 else (*row[:4], "100", "A+") for row in EXAM_RESULTS]
    before, after = (
        {row[0]: row[2] for row in collect_tuples(job(spark, folder))}
        for folder in (odd, write_tables(tmp_path, exam_results=relabeled))
    )
    assert before.keys() == {row[0] for row in EXAM_RESULTS if row[0] % 5 == 0}
    assert None not in before.values() and after == pytest.approx(before)


@pytest.mark.parametrize(
    ("training", "answers"),
    [([], (50, 0.5)), ([(1, 1, "Art", "2004", "70", "B")], (70, 0))],
)
def test_predictions_with_insufficient_training_data(
    spark, tmp_path, training, answers
):
    data = write_tables(
        tmp_path, exam_results=[*training, (5, None, None, None, None, None)]
    )
    for job, expected in zip(PREDICTIONS, answers):
        assert collect_tuples(job(spark, data)) == [(5, None, expected)]
