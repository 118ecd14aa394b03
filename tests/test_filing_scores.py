"""Test lesson classification with a large number of candidate courses."""

import numpy as np

from lectern.plans.sizes import materialize_with_stats
from lectern.subtitles import filing
from tests.support import assert_rows_equal, create_df


def test_scores_all_candidates_without_replicating_lessons(spark, disk, monkeypatch):
    def matrix_to_rows(matrix):
        return [
            (row, f"word{col}", value.item())
            for (row, col), value in np.ndenumerate(matrix)
        ]

    rng = np.random.default_rng(3)
    term_counts = rng.integers(1, 4, (100, 200)) ** 5
    weights = rng.random((100, 200))
    weights /= weights.sum(axis=1, keepdims=True)
    idf_df = create_df(
        spark, "word string, rarity double", [(f"word{n}", 1.0) for n in range(200)]
    )
    weights_df = create_df(
        spark, "course_id long, word string, weight double", matrix_to_rows(weights)
    )
    candidates_df = create_df(
        spark, "file_id long, course_id long", np.ndindex(100, 100)
    )
    monkeypatch.setattr(
        filing, "candidate_courses", lambda lessons, model: candidates_df
    )
    counts_df = create_df(
        spark, "file_id long, word string, total long", matrix_to_rows(term_counts)
    )
    actual_df = filing.classify(
        counts_df, filing.CourseModel(materialize_with_stats(idf_df), weights_df)
    )
    assert_rows_equal(
        actual_df,
        enumerate((np.log1p(term_counts) @ weights.T).argmax(axis=1).tolist()),
    )
    assert disk.peak() < 2 * term_counts.size * len(weights)
