"""Tests for the topic model's shuffle size and agreement with a reference implementation."""

import numpy as np
from pyspark.sql import functions as F

from lectern.plans.settings import settings
from lectern.subtitles import topic_tiles, topics
from tests.support import NO_BROADCASTS, assert_rows_equal, create_df
from tests.test_subtitle_models import synthetic_word


def test_tiled_model_matches_reference_implementation(spark, monkeypatch):
    totals = np.random.default_rng(1).poisson(0.3, (30, 50)) + np.eye(30, 50, dtype=int)
    totals[0] += 1
    rows = [(i, f"w{j}", int(totals[i, j])) for i, j in np.argwhere(totals).tolist()]
    weights = 1.0 + np.arange(30)[:, None, None] % np.array([2, 3, 5])
    for _ in range(8):
        counts = totals[:, :, None] * weights / weights.sum(axis=2, keepdims=True)
        lesson_counts, word_counts, topic_totals = (
            counts.sum(1),
            counts.sum(0),
            counts.sum((0, 1)),
        )
        weights = (lesson_counts[:, None] + 1e-3) * (word_counts + 1e-3) / topic_totals
    expected = [
        (i, None, topic, count) for (i, topic), count in np.ndenumerate(lesson_counts)
    ]
    expected += [
        (None, f"w{j}", topic, count)
        for (j, topic), count in np.ndenumerate(word_counts)
    ]
    expected += [(None, None, topic, count) for topic, count in enumerate(topic_totals)]

    monkeypatch.setattr(topic_tiles, "_MAX_COUNTS_PER_SIDE", 60)
    monkeypatch.setattr(topic_tiles, "_PACK_CELLS", 25)
    initial_weights = F.array(*[1.0 + F.col("file_id") % n for n in (2, 3, 5)])
    term_counts_df = create_df(spark, "file_id long, word string, total long", rows)
    model_df = topic_tiles.compute_expected_counts(
        term_counts_df, initial_weights, topics=3, passes=7
    )
    assert_rows_equal(
        model_df.select("file_id", "word", F.posexplode("counts")), expected
    )


def test_iterations_do_not_shuffle_a_model_copy_per_term_count(spark, disk):
    rng = np.random.default_rng(2)
    vocabulary = [synthetic_word(n) for n in range(500)]
    rows = [
        (n, " ".join(rng.choice(vocabulary, 300, replace=False))) for n in range(300)
    ]
    lines_df = create_df(spark, "file_id long, line string", rows)
    stop_words_df = create_df(spark, "word string", [])
    with settings(spark, NO_BROADCASTS):
        assert (
            topics.compute_topic_distributions(
                lines_df, stop_words_df, topics=20, passes=3
            ).count()
            == 300 * 20
        )
    assert disk.peak() < 40 * 300 * 300
