"""Tests for subtitle jobs: raw file input, word list output, and cases the SQL does not cover."""

import random
from itertools import combinations
from pathlib import Path

import pytest

from lectern.plans.settings import settings
from lectern.sources.inputs import Inputs, MissingInputError
from lectern.sources.stored import SnapshotTable
from lectern.subtitles import cues, duckdb_sql, jobs, similarity
from tests.odd_tables import SUBTITLE_LINES
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    read_table_rows,
    collect_tuples,
    write_tables,
)

SIGNATURE_SCHEMA = "course_id long, signature array<string>"


def read_output_lines(output_dir):
    return sorted(
        line
        for part in Path(output_dir).glob("v*/*.txt")
        for line in part.read_text().splitlines()
    )


def test_words_and_keywords_from_plain_text_files(spark, tmp_path):
    subtitles = "1\r\n00:00:01,000 --> 00:00:02,000\r\nThis loop, THIS array\r\nand this loop!\r\n"
    (tmp_path / "subtitle_lines.txt").write_bytes(subtitles.encode())
    expected = [(1, "this", 3), (2, "loop", 2)]
    assert_rows_equal(
        jobs.subtitle_top_words(spark, str(tmp_path), limit=2), expected, ordered=True
    )

    with pytest.raises(MissingInputError, match="boring_words"):
        jobs.subtitle_keywords(spark, str(tmp_path))
    (tmp_path / "boring_words.txt").write_text("this\nthis\nLoop\n array\n")
    assert_rows_equal(
        jobs.subtitle_keywords(spark, str(tmp_path)), [("loop", 2), ("array", 1)]
    )
    (tmp_path / "boring_words.txt").write_text("")
    assert jobs.subtitle_keywords(spark, str(tmp_path)).count() == 3


def test_derived_stop_words_are_written_one_per_line(spark, odd, tmp_path):
    jobs.boring_words_derive(spark, odd, str(tmp_path))
    assert read_output_lines(tmp_path) == ["common"]


def test_course_without_words_still_counts_as_a_course(spark, tmp_path):
    data = write_tables(tmp_path, subtitle_lines=[(1, 1, 1, "common"), (2, 1, 2, "12")])
    assert_rows_equal(jobs.boring_words_derive(spark, data), [])
    assert_rows_equal(jobs.course_families(spark, data), [(1, 1, 1), (2, 2, 1)])
    assert_rows_equal(
        jobs.approx_course_vocabulary(spark, data), [(1, 1, 1), (2, 0, 0), (None, 1, 1)]
    )


def test_stop_word_refresh_is_idempotent(spark, sample, tmp_path):
    original_words = read_table_rows(sample, "boring_words", "word")
    actions = collect_tuples(jobs.boring_list_refresh(spark, sample, str(tmp_path)))
    retained = [
        (word, courses, "keep") for word, courses, action in actions if action != "drop"
    ]
    assert read_output_lines(tmp_path) == sorted(word for word, _, _ in retained)
    assert read_table_rows(sample, "boring_words", "word") == original_words

    refreshed = Inputs(
        sample, {"boring_words": SnapshotTable(spark, str(tmp_path)).current().path}
    )
    assert_rows_equal(jobs.boring_list_refresh(spark, refreshed), retained)


def test_keyword_index_is_written_as_a_snapshot_table(spark, odd, tmp_path):
    index_df = jobs.keyword_index(spark, odd, str(tmp_path))
    assert_rows_equal(
        SnapshotTable(spark, str(tmp_path)).read(), collect_tuples(index_df)
    )


@pytest.mark.parametrize("block_lines", [1, 5])
def test_cue_parsing_is_independent_of_block_boundaries(spark, odd, block_lines):
    result_df = cues.parse_cues(
        create_df(spark, "subtitle_lines", SUBTITLE_LINES), block_lines
    )
    assert_matches_sql(result_df, duckdb_sql.CUES, odd)


def test_related_pairs_match_brute_force_comparison(spark):
    rng = random.Random(4)
    vocabulary = [f"word{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    signatures = [sorted(rng.sample(vocabulary, rng.randint(1, 10))) for _ in range(40)]
    courses = list(enumerate([*signatures, *[vocabulary[:10]] * 20]))
    pairs = [(a, b, sorted({*x} & {*y})) for (a, x), (b, y) in combinations(courses, 2)]
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = similarity.find_related_pairs(
            create_df(spark, SIGNATURE_SCHEMA, courses)
        )
        assert_rows_equal(
            result_df,
            [(a, b, len(shared), shared) for a, b, shared in pairs if len(shared) >= 3],
        )


def test_course_clustering_is_transitive(spark):
    letters = "abcdefghijklmnop"
    chain = [(30 - n, list(letters[n : n + 4])) for n in range(12)]
    signatures_df = create_df(spark, SIGNATURE_SCHEMA, [*chain, (1, ["a", "b", "z"])])
    result_df = similarity.cluster_courses(signatures_df, signatures_df)
    assert_rows_equal(
        result_df, [(1, 1, 1), *[(course, 19, 12) for course, _ in chain]]
    )
